"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table cuts space by random projections ``floor((a . x + b) / width)``. A neighbour's
projection differs from the query's by a normally distributed amount that depends on their
distance only, so it lies in the query's bucket or in one beside it, and the likelier ones are
those whose boundaries are near. Each table is asked for the query's bucket and perturbed ones
in estimated order of success. What all tables find is merged and ranked by exact distance.

The width of a table's buckets follows the distance of the k-th neighbour, which is estimated
for each query on a sample of about ``SAMPLE`` rows; queries in dense and in sparse regions use
tables of different widths. The distance is over- rather than underestimated, which costs time,
not recall. The number of buckets to visit follows from the wanted recall.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kestrel.llm.vector_blocks import finite, matrix, search_blocks, usual_length

TABLES = 10
FUNCTIONS = 8
WIDTH = 1.5  # in distances of the k-th neighbour
SAMPLE = 4_000
MOST_PROBES = 2_000
SEED = 11

_FOUND = "query_id bigint, vec_id bigint, score double"


def perturbations(functions: int, count: int) -> np.ndarray:
    """The likeliest sets of moves across bucket boundaries, best first, starting with none.

    A row is a set and a column a move; 1 marks the moves of a set.

    Move j crosses the j-th nearest of a query's ``2 * functions`` boundaries. Distances to
    sorted boundaries have known expected squares; a set's cost is their sum. Moves j and
    ``2 * functions - 1 - j`` are the two sides of one function and exclude each other.
    """
    m, last = functions, 2 * functions - 1
    rank = np.arange(1, m + 1)
    near = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
    far = 1 - rank[::-1] / (m + 1) + near[::-1]
    cost = np.concatenate([near, far])
    sets: list[tuple[int, ...]] = [()]
    waiting = [(cost[0], (0,))]
    while waiting and len(sets) < count:
        total, moves = heapq.heappop(waiting)
        if not any(last - move in moves for move in moves):
            sets.append(moves)
        top = moves[-1]
        if top < last:
            heapq.heappush(waiting, (total + cost[top + 1], (*moves, top + 1)))
            heapq.heappush(waiting, (total - cost[top] + cost[top + 1], (*moves[:-1], top + 1)))
    table = np.zeros((len(sets), 2 * m), np.int64)
    for row, moves in zip(table, sets):
        row[list(moves)] = 1
    return table


def _moves(inside: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """What crossing each boundary adds to a query's bucket, the nearest boundary first.

    ``inside`` is each query's place in its bucket (0 to 1 for each function); one step of
    function f adds ``worth[f]``.
    """
    functions = inside.shape[1]
    side = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1, kind="stable")
    function = side % functions
    return np.where(side < functions, -1, 1).reshape(*side.shape, *[1] * (worth.ndim - 1)) * worth[function]


def probes_for(recall: float) -> int:
    """Buckets to visit in each table so that this share of pairs at the assumed distance is found."""
    draw = np.random.default_rng(SEED)
    sets = perturbations(FUNCTIONS, MOST_PROBES)
    found_at = []
    for _ in range(400):
        inside = draw.random((TABLES, FUNCTIONS))
        wanted = np.floor(inside + draw.standard_normal((TABLES, FUNCTIONS)) / WIDTH)
        hit = (sets @ _moves(inside, np.eye(FUNCTIONS)) == wanted[:, None, :]).all(axis=2)
        found_at.append(np.where(hit.any(axis=1), hit.argmax(axis=1), len(sets)).min())
    return min(len(sets), int(np.quantile(found_at, recall)) + 1)


def neighbour_distances(queries: np.ndarray, sample: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """About the distance of each query's k-th nearest of ``n_rows`` rows, rounded to a power of 1.1."""
    squares = np.square(queries).sum(1)[:, None] + np.square(sample).sum(1) - 2 * queries @ sample.T
    # One place further, as the sample may hold the query itself.
    rank = min(len(sample) - 1, -(-k * len(sample) // n_rows))
    distances = np.sqrt(np.maximum(np.partition(squares, rank, axis=1)[:, rank], 1e-12))
    return 1.1 ** np.round(np.log(distances) / np.log(1.1))


class _Index:
    """The hash tables of one block of vectors, for neighbours at about ``distance``."""

    def __init__(self, vectors: np.ndarray, distance: float, probes: int):
        draw = np.random.default_rng(SEED)
        self.width = WIDTH * distance
        self.sets = perturbations(FUNCTIONS, probes)
        self.ways = draw.standard_normal((TABLES, vectors.shape[1], FUNCTIONS))
        self.shifts = draw.random((TABLES, 1, FUNCTIONS)) * self.width
        self.mix = draw.integers(1, 2**62, FUNCTIONS) | 1
        codes = [self._buckets(vectors, table)[0] @ self.mix for table in range(TABLES)]
        self.tables = [np.unique(code, return_inverse=True) for code in codes]

    def _buckets(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        places = (vectors @ self.ways[table] + self.shifts[table]) / self.width
        places = np.clip(places, -(2.0**52), 2.0**52)
        whole = np.floor(places)
        return whole.astype(np.int64), places - whole

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query, which rows lie in a visited bucket of any table."""
        found = np.zeros((len(queries), len(self.tables[0][1])), bool)
        for table, (codes, bucket_of) in enumerate(self.tables):
            own, inside = self._buckets(queries, table)
            asked = (own @ self.mix)[:, None] + _moves(inside, self.mix) @ self.sets.T
            place = np.minimum(np.searchsorted(codes, asked), len(codes) - 1)
            visited = np.zeros((len(queries), len(codes)), bool)
            query, probe = np.nonzero(codes[place] == asked)
            visited[query, place[query, probe]] = True
            found |= visited[:, bucket_of]
        return found


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.96, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query its ``k`` nearest vectors found: query_id, rank (from 1), vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. A
    query's own id is no candidate. With fewer than ``k`` others all found are returned.
    Vectors that are null or zero, hold null or non-finite components, or differ in length from
    most, and rows without an id, take no part. Of queries that share an id the smallest vector counts.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias(name), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col(name).isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    rows = usable(vectors, "vec_id")
    length, n_rows = usual_length(rows, "vector")
    rows = rows.filter(F.size("vector") == length)
    asked = usable(queries, "query_id").filter(F.size("vector") == length).groupBy("query_id").agg(F.min("vector").alias("vector"))
    # A hash of the id picks about SAMPLE rows, wherever they lie; the limit only guards against repeated ids.
    share = int(2**31 * min(1.0, SAMPLE / max(n_rows, 1)))
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(2**31)) < share).limit(2 * SAMPLE).select("vector").collect()
    sample = np.array([row.vector for row in sample], np.float64).reshape(len(sample), length)
    probes = probes_for(recall)

    def search(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(query_table) and len(row_table):
            ids, query_ids = row_table["vec_id"].to_numpy(), query_table["query_id"].to_numpy()
            held, wanted = matrix(row_table, "vector"), matrix(query_table, "vector")
            distances = np.concatenate([neighbour_distances(part, sample, n_rows, k) for part in np.array_split(wanted, -(-len(wanted) // 1_000))])
            for distance in np.unique(distances):
                index, alike = _Index(held, distance, probes), np.flatnonzero(distances == distance)
                for some in np.array_split(alike, -(-len(alike) // 64)):
                    for query, found in zip(some, index.candidates(wanted[some])):
                        near = np.flatnonzero(found & (ids != query_ids[query]))
                        scores = np.sqrt(np.square(held[near] - wanted[query]).sum(axis=1))
                        if len(near) > k:
                            close = scores <= np.partition(scores, k - 1)[k - 1]
                            near, scores = near[close], scores[close]
                        best = np.lexsort((ids[near], scores))[:k]
                        out[0] += [query_ids[query]] * len(best)
                        out[1] += ids[near[best]].tolist()
                        out[2] += scores[best].tolist()
        return pa.table([pa.array(column, kind) for column, kind in zip(out, _TYPES)], names=["query_id", "vec_id", "score"])

    found = search_blocks(asked, asked.count(), rows, n_rows, search, _FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


_TYPES = (pa.int64(), pa.int64(), pa.float64())
