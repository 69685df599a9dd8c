"""Quality rules on counts and on text that a document repeats within itself.

A suffix array over the words of each document, with the longest common prefix of its
neighbours, gives for every word the longest run starting there that occurs elsewhere in
the document. These runs are the maximal repeated substrings; the union of their spans is
the repeated part of the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.frames import field_type, slices, texts

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of words there that also starts elsewhere.

    ``words`` holds the numbered words of several documents one after another, ``ends`` for each
    position where its document ends. Runs are compared within a document only.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    document = np.cumsum(np.append(0, ends[1:] != ends[:-1]))
    ranks = [np.unique(document * (int(words.max()) + 1) + words, return_inverse=True)[1]]
    # Prefix doubling: ranks by the first 1, 2, 4, ... words, until no two suffixes are equal.
    while ranks[-1].max() + 1 < n:
        step = 1 << (len(ranks) - 1)
        inside = at + step < ends
        after = np.zeros(n, np.int64)
        after[inside] = ranks[-1][(at + step)[inside]] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
    suffixes = np.argsort(ranks[-1])
    here, there = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        same = (rank[here] == rank[there]) & (here != there)
        here += same << level
        there += same << level
    common = here - suffixes[:-1]
    longest = np.zeros(n, np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def covered(longest: np.ndarray, shortest: int) -> np.ndarray:
    """Which positions lie in a repeated run of at least ``shortest`` words."""
    starts = np.flatnonzero(longest >= shortest)
    turns = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(
        starts + longest[starts], minlength=len(longest) + 1
    )
    return np.cumsum(turns)[:-1] > 0


def repetition_rules(
    df: DataFrame,
    repeat_words: int = 5,
    least_words: int = 10,
    most_covered_percent: int = 20,
    phrase_words: int = 3,
    most_phrases_percent: int = 30,
    most_longest_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id column, counts, ``base_failed`` and ``kept``.

    Words are runs without ASCII white space; ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>`` and ``n_dup_lines`` the lines with a word that
    equal an earlier line. ``n_repeat_words`` counts words in repeated runs of at least
    ``repeat_words`` words, first occurrence included, and ``longest_repeat`` the words of the
    longest one; ``n_phrase_words`` counts words in repeated runs of at least ``phrase_words``.
    A document fails the base rules with fewer than ``least_words`` words or more than
    ``most_covered_percent`` of them repeated. It is kept if it passes them, repeated phrases cover at
    most ``most_phrases_percent`` of its words, which finds short refrains, and no repeated run is longer
    than ``most_longest_words``, which finds a passage copied within a long text. In good texts phrases
    covered up to 20 percent and the longest run had 13 words. Null and empty texts have no words and fail.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in slices(batches):
            number: dict[bytes, int] = defaultdict(count().__next__)
            words, ends, rows = [], [], []
            for text in held:
                found = text.encode("utf-8", "surrogatepass").split()
                words.extend(map(number.__getitem__, found))
                ends.append(len(words))
                lines = [line for line in text.split("\n") if line.strip(BLANKS)]
                chars = len(text) - sum(map(text.count, BLANKS))
                rows.append((len(found), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines))))
            counts = np.array(rows, np.int64).T
            longest = longest_repeats(np.array(words, np.int64), np.repeat(ends, counts[0]).astype(np.int64))
            phrases = np.append(0, np.cumsum(covered(longest, phrase_words)))
            longest[longest < repeat_words] = 0
            bounds = np.append(0, ends)
            repeated = np.append(0, np.cumsum(covered(longest, repeat_words)))
            most = [int(longest[a:b].max(initial=0)) for a, b in zip(bounds, bounds[1:], strict=False)]
            inside = [sums[bounds[1:]] - sums[bounds[:-1]] for sums in (repeated, phrases)]
            columns = [*counts, inside[0], np.array(most), inside[1]]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names=names)

    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_phrase_words"]
    names = [id_col, *counted]
    source = texts(df, id_col, text_col)
    rows = source.mapInArrow(measured, f"`{id_col}` {field_type(source, 'id')}, " + ", ".join(f"{c} bigint" for c in counted))
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_covered_percent * F.col("n_words")
    )
    repeats_little = (100 * F.col("n_phrase_words") <= most_phrases_percent * F.col("n_words")) & (
        F.col("longest_repeat") <= most_longest_words
    )
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & repeats_little)
