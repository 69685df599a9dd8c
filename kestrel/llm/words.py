"""Words of a text and their hashes, for operators that compare word sequences.

A word is a run of characters other than ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = [np.uint64(m) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class WordHashes(dict):
    """A cache of 64-bit word hashes; ``of`` looks up a list of words."""

    most = 120_000  # about 16 MB in each worker

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


hashes = WordHashes()


def lower_words(text: str) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased (``bytes.lower`` and ``split`` are ASCII only)."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and products of hashes spread evenly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words make one run of their own."""
    if not words:
        return np.zeros(0, np.uint64)
    found = hashes.of(words)
    runs = max(1, len(found) - size + 1)
    total = np.full(runs, min(size, len(found)), np.uint64)
    for k in range(min(size, len(found))):
        total = mixed(total + found[k : k + runs])
    return np.unique(total)
