"""Finds benchmark items inside documents, also where words were changed, added or left out.

The CGK embedding walks over a word sequence: at each step it notes the current word and,
by a random bit that depends on the step and the word, stays or moves on. Two sequences
with few edits fall back into step, so their embeddings agree in most places. Each of
several repetitions notes a few sampled steps of such a walk; equal notes make a
candidate. Walks start at every word of an item and at every fourth word of a document,
so that a passage of an item's size holds several walks that edits leave alone.

Short items have no room for that. They are cut into one part more than the edits allowed, so
that one part is always left as it was; its hash is looked up at every word of a document, and
no passage is missed. The edit distance between item and passage then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.frames import field_type, slices, texts
from kestrel.llm.words import hashes, lower_words, mixed

REPETITIONS = 4
WALK_STEPS = 16  # about eight words
SAMPLED_STEPS = 5
STRIDE = 4
WALKED_WORDS = 20  # items from this size on are found by walks, shorter ones by their parts
# Items are compared with the documents in blocks of this many words, which bounds what each task holds.
BLOCK_WORDS = 200_000

_SEEDS = mixed(np.arange(1, REPETITIONS + 1, dtype=np.uint64))
_SAMPLES = [
    set(np.random.default_rng(seed).choice(WALK_STEPS, SAMPLED_STEPS, replace=False).tolist()) for seed in range(REPETITIONS)
]


def walk_notes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each repetition, the notes of the walks from ``starts`` and which of them end before ``ends``."""
    padded = np.append(words, np.zeros(WALK_STEPS, np.uint64))
    for seed, samples in zip(_SEEDS, _SAMPLES, strict=True):
        moves = mixed(padded + seed).astype(np.uint32)
        at, last = starts.copy(), starts
        notes = np.full(len(starts), seed, np.uint64)
        for step in range(max(samples) + 1):
            if step in samples:
                notes = (notes ^ padded[at]) * np.uint64(0x9E3779B97F4A7C15)
                notes ^= notes >> np.uint64(32)
                last = at.copy()
            at += (moves[at] >> np.uint32(step)) & np.uint32(1)
        yield notes, last < ends


def best_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edit distance between ``item`` and a run of ``words``, and where that run ends."""
    column = np.arange(len(words) + 1)
    costs = np.zeros(len(words) + 1, np.int64)
    for word in item:
        change = np.append(costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (words != word)))
        costs = np.minimum.accumulate(change - column) + column
    end = int(costs.argmin())
    return int(costs[end]), end


def run_hashes(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each size up to ``longest``, the hashes of the runs of that many words from every word on."""
    padded, runs = np.append(words, np.zeros(longest, np.uint64)), np.zeros(len(words), np.uint64)
    for size in range(longest):
        runs = mixed(runs + padded[size : size + len(words)])
        yield runs


class ItemIndex:
    """The noted walks of some benchmark items, and the parts of short ones."""

    def __init__(self, items: list[tuple[object, np.ndarray]], most_edits_percent: int) -> None:
        self.items = items
        sizes = np.array([len(words) for _, words in items])
        ends = np.cumsum(sizes)
        words = np.concatenate([words for _, words in items])
        starts = np.arange(len(words))
        self.notes, self.item, self.offset = [], np.repeat(np.arange(len(items)), sizes), starts - np.repeat(ends - sizes, sizes)
        for notes, inside in walk_notes(words, starts, np.repeat(ends, sizes)):
            self.notes.append(self._sorted(notes, np.flatnonzero(inside & (sizes >= WALKED_WORDS)[self.item])))
        parts: dict[int, list[int]] = {}
        for size, end in zip(sizes.tolist(), ends.tolist(), strict=True):
            if size < WALKED_WORDS:
                count = min(size, size * most_edits_percent // 100 + 1)
                cuts = [end - size + size * k // count for k in range(count + 1)]
                for start, stop in zip(cuts, cuts[1:], strict=False):
                    parts.setdefault(stop - start, []).append(start)
        runs = run_hashes(words, max(parts, default=0))
        self.parts = [self._sorted(found, np.array(parts.get(size, []), np.int64)) for size, found in enumerate(runs, 1)]

    @staticmethod
    def _sorted(notes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The notes of ``rows`` in order, their rows, and which leading bits occur."""
        rows = rows[np.argsort(notes[rows])]
        known = np.zeros(1 << 22, bool)
        known[notes[rows] >> np.uint64(42)] = True
        return notes[rows], rows, known

    def candidates(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct (start of the walk, item, where the item would begin) in ``words``."""
        found = [np.zeros((0, 3), np.int64)]
        for (notes, inside), index in zip(walk_notes(words, starts, ends), self.notes, strict=True):
            found.append(self._matches(notes, inside, starts, index))
        every = np.arange(len(words))
        for notes, index in zip(run_hashes(words, len(self.parts)), self.parts, strict=True):
            found.append(self._matches(notes, True, every, index))
        return np.unique(np.concatenate(found), axis=0)

    def _matches(self, notes: np.ndarray, inside: np.ndarray | bool, starts: np.ndarray, index: tuple) -> np.ndarray:
        known, rows, seen = index
        likely = np.flatnonzero(seen[notes >> np.uint64(42)] & inside)
        low, high = (np.searchsorted(known, notes[likely], side) for side in ("left", "right"))
        hits = high - low
        start = np.repeat(starts[likely], hits)
        row = rows[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
        return np.stack([start, self.item[row], start - self.offset[row]], 1)


def benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    most_edits_percent: int = 20,
    least_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: both id columns, ``start_word``, ``end_word``, ``edits``.

    An item is found where a run of the document's words is within ``most_edits_percent`` word
    edits of it, per word of the item; the run with the fewest edits is returned, the first of
    several. Words are compared with A-Z lower-cased. Items under ``least_words`` words
    are not searched for, nor are null texts; a higher value leaves out items so short that they occur by chance. An item listed twice is
    found twice.
    """
    source, listed = texts(df, id_col, text_col), texts(benchmark, item_id_col, item_text_col)
    schema = (
        f"`{id_col}` {field_type(source, 'id')}, `{item_id_col}` {field_type(listed, 'id')}, "
        "start_word bigint, end_word bigint, edits bigint"
    )

    def search(items: list[tuple[object, np.ndarray]]) -> DataFrame:
        index = source.sparkSession.sparkContext.broadcast(ItemIndex(items, most_edits_percent))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, held in slices(batches):
                rows = _passages(index.value, held, most_edits_percent)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([r[0] for r in rows], pa.int64())),
                        pa.array([index.value.items[r[1]][0] for r in rows], item_type),
                        *(pa.array([r[k] for r in rows], pa.int64()) for k in (2, 3, 4)),
                    ],
                    names=[id_col, item_id_col, "start_word", "end_word", "edits"],
                )

        item_type = pa.array([key for key, _ in items]).type
        return source.mapInArrow(found, schema)

    blocks: list[list] = [[]]
    for row in listed.toLocalIterator():
        words = hashes.of(lower_words(row["text"]))
        if len(words) >= max(1, least_words):
            if sum(len(w) for _, w in blocks[-1]) > BLOCK_WORDS:
                blocks.append([])
            blocks[-1].append((row["id"], words))
    results = [search(block) for block in blocks if block]
    if not results:
        return source.sparkSession.createDataFrame([], schema)
    for more in results[1:]:
        results[0] = results[0].union(more)
    return results[0]


def _passages(index: ItemIndex, held: list[str], most_edits_percent: int) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first word, end, edits) for the texts ``held``."""
    each = [hashes.of(lower_words(text)) for text in held]
    sizes = np.array([len(words) for words in each])
    ends = np.cumsum(sizes)
    words = np.concatenate(each)
    starts = np.concatenate([np.arange(end - size, end, STRIDE) for end, size in zip(ends, sizes, strict=True)])
    limits = np.repeat(ends, -(-sizes // STRIDE))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    tried = set()
    for walk, item, begin in index.candidates(words, starts, limits).tolist():
        row = int(np.searchsorted(ends, walk, "right"))
        wanted = index.items[item][1]
        most = len(wanted) * most_edits_percent // 100
        if (row, item, begin) in tried:
            continue
        tried.add((row, item, begin))
        first = int(ends[row] - sizes[row])
        low = max(first, begin - most)
        near = words[low : min(int(ends[row]), begin + len(wanted) + most)]
        if np.isin(near, wanted).sum() < len(wanted) - most:
            continue
        edits, end = best_passage(wanted, near)
        if edits <= most:
            length = best_passage_length(wanted, words[low : low + end], edits)
            start = low + end - length - first
            best[row, item] = min(best.get((row, item), (edits, start, start + length)), (edits, start, start + length))
    return [(row, item, start, end, edits) for (row, item), (edits, start, end) in sorted(best.items())]


def best_passage_length(item: np.ndarray, words: np.ndarray, edits: int) -> int:
    """How many of the last ``words`` make the shortest run at distance ``edits`` from ``item``."""
    column = np.arange(len(words) + 1)
    costs = column.copy()
    back = words[::-1]
    for word in item[::-1]:
        change = np.append(costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (back != word)))
        costs = np.minimum.accumulate(change - column) + column
    return int(np.flatnonzero(costs == edits)[0])
