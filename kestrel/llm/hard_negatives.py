"""Hard negatives for contrastive training: rows of another label that resemble an anchor, but not too much.

Scores are exact inner products of whole numbers, many at a time. One component of a few
thousand candidates is written into equal fields of one very wide integer, shifted so that no
field is negative. Multiplying it by the anchor's component multiplies every field, and after
one product for each component the fields of the sum hold all scores.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kestrel.llm.vector_blocks import finite, matrix, search_blocks, usual_length

SCALE = 256

# Candidates in one wide integer: products stay in the processor's cache.
FIELDS = 4_096


class PackedProducts:
    """Inner products of whole-number vectors with the rows of ``components``."""

    def __init__(self, components: np.ndarray, largest: int):
        """``largest`` bounds the size of every component, here and in the anchors."""
        self.shift = largest
        most = components.shape[1] * (2 * largest) ** 2
        self.field = np.dtype("<u4") if most < 2**32 else np.dtype("<u8")
        shifted = components + largest
        self.sums = shifted.sum(axis=1)
        self.packed = []
        for start in range(0, len(shifted), FIELDS):
            columns = np.ascontiguousarray(shifted[start:start + FIELDS].T.astype(self.field))
            self.packed.append((len(columns[0]), [int.from_bytes(column.tobytes(), "little") for column in columns]))

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        factors = (anchor + self.shift).tolist()
        parts = []
        for count, wide in self.packed:
            total = sum(factor * number for factor, number in zip(factors, wide))
            parts.append(np.frombuffer(total.to_bytes(count * self.field.itemsize, "little"), self.field))
        # Each field holds sum((a + s) * (c + s)); take off what the shifts added.
        return np.concatenate(parts).astype(np.int64) - self.shift * self.sums - self.shift * int(anchor.sum())


def _first(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores among some rows, ties by smaller id."""
    places = np.flatnonzero(among)
    if len(places) > count:
        edge = np.partition(scores[places], len(places) - count)[len(places) - count]
        places = places[scores[places] >= edge]
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the first negatives in a band below the positive's score.

    A component x counts as ``floor(256 * x)``; a score is the inner product of two rows.
    Higher scores come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. Negatives have another label and score
    ``lowest`` to ``highest`` percent of the positive. ``anchors`` has the columns of ``vectors``.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Rows with a null id or label, a null vector, null or non-finite components or an unusual
    length take no part, nor do vectors so large that a score could pass 64 bits. Of anchors
    that share an id the smallest (vector, label) counts.
    """
    def usable(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(
            F.col(id_col).cast("long").alias(name), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("string").alias("label")
        )
        return rows.filter(F.col(name).isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")))

    rows = usable(vectors, "vec_id")
    length, n_rows = usual_length(rows, "vector")
    largest = isqrt(2**62 // max(length, 1)) // 2

    def fitting(df: DataFrame) -> DataFrame:
        rows = df.filter((F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x) * SCALE < largest - 1))
        return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))

    rows = fitting(rows)
    asked = fitting(usable(anchors, "anchor_id")).groupBy("anchor_id").agg(F.min(F.struct("vector", "label")).alias("a")).select("anchor_id", "a.*")
    size = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))).alias("size")
    n_asked, asked_bound = asked.agg(F.count(F.lit(1)), size).first()
    bound = max(asked_bound or 0, rows.agg(size).first()[0] or 0) + 1

    def each(anchor_table: pa.Table, row_table: pa.Table):
        """(row ids, their scores, whether they share the label, the anchor's row) for each anchor."""
        if len(anchor_table) and len(row_table):
            products = PackedProducts(matrix(row_table, "vector", np.int64), bound)
            ids, labels = row_table["vec_id"].to_numpy(), np.array(row_table["label"].to_pylist())
            for anchor, vector in zip(anchor_table.drop(["vector"]).to_pylist(), matrix(anchor_table, "vector", np.int64)):
                yield ids, products.scores(vector), labels == anchor["label"], anchor

    def positives_of(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        out = []
        for ids, scores, same, anchor in each(anchor_table, row_table):
            for place in _first(scores, ids, same & (ids != anchor["anchor_id"]), positives):
                out.append((anchor["anchor_id"], ids[place], scores[place]))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def negatives_of(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        out = []
        for ids, scores, same, anchor in each(anchor_table, row_table):
            for positive in anchor["positives"]:
                top = positive["positive_score"]
                # Whole-number bounds of lowest * top <= 100 * score <= highest * top.
                band = ~same & (scores >= -(-lowest * top // 100)) & (scores <= highest * top // 100)
                for place in _first(scores, ids, band, negatives):
                    out.append((anchor["anchor_id"], positive["positive_id"], ids[place], top, scores[place]))
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    near = search_blocks(asked, n_asked, rows, n_rows, positives_of, "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    chosen = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = search_blocks(asked.join(chosen, "anchor_id"), n_asked, rows, n_rows, negatives_of, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)
