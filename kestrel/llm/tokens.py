"""Token ids of whole texts, with a cache of the ids of words.

The split patterns of the byte-level and word-end tokenizers take a run of letters, or of
punctuation, as one piece, with the space before it. Texts are cut into these pieces, most of
which are frequent and looked up; new ones go straight to the library's model. What holds
anything else, such as digits, apostrophes or more white space, is cut only at a space that
follows a non-space character, which always begins a new piece, and goes through the whole
tokenizer. The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Letters that stay one letter when normalised: Latin and Cyrillic.
_LETTERS = "".join(c for c in map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x400, 0x460)]) if c.isalpha())
# Without the apostrophe, as "'s" is a piece.
_MARKS = string.punctuation.replace("'", "")
_L, _M = _LETTERS, re.escape(_MARKS)
_PIECE = re.compile(
    rf" ?[{_L}]+(?![^ \n{_M}])| ?[{_M}]+(?![^ \n{_L}])|\n(?=[{_L}{_M}])|(?s:.+?)(?=(?<=\S) |\Z)"
)
_PLAIN = re.compile(rf" ?(?:[{_L}]+|[{_M}]+)|\n")


class _Slots(dict):
    """Numbers pieces as they are first seen. A text to encode whole is a 1-tuple."""

    def __init__(self) -> None:
        self.fresh: list[str | tuple[str]] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        self.fresh.append(piece)
        slot = self[piece] = len(self)
        return slot


class CachedEncoder:
    """Encodes texts as the library does with ``add_special_tokens=False``.

    A special token's string in a text becomes that token. Such texts are encoded whole, as the
    token also decides how the text around it is split.
    ``cached_chars`` bounds the text held by the cache, which starts anew beyond it.
    """

    def __init__(self, path: str, cached_chars: int = 12_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, normal, split = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # What the model is given for each character of a plain piece.
        self.forms = {
            ord(c): "".join(form for form, _ in split.pre_tokenize_str(normal.normalize_str(c) if normal else c))
            for c in _LETTERS + _MARKS + " \n"
        }
        self.cached_chars = cached_chars
        self._clear()

    def _clear(self) -> None:
        self.slots, self.chars = _Slots(), 0
        self.bank, self.starts = array("I"), array("q", [0])

    def _add_fresh(self) -> None:
        """Put the ids of the pieces seen for the first time into the bank."""
        fresh, self.slots.fresh = self.slots.fresh, []
        plain = [isinstance(piece, str) and _PLAIN.fullmatch(piece) is not None for piece in fresh]
        texts = [piece if isinstance(piece, str) else piece[0] for piece in fresh]
        others = [text for text, known in zip(texts, plain, strict=True) if not known]
        coded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for text, known in zip(texts, plain, strict=True):
            if known:
                self.bank.extend([token.id for token in self.model.tokenize(text.translate(self.forms))])
            else:
                self.bank.extend(next(coded).ids)
            self.starts.append(len(self.bank))
        self.chars += sum(map(len, texts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them."""
        if self.chars > self.cached_chars:
            self._clear()
        slot_of, picks, bounds = self.slots.__getitem__, [], [0]
        for text in texts:
            whole = any(token in text for token in self.special)
            picks.extend(map(slot_of, [(text,)] if whole else _PIECE.findall(text)))
            bounds.append(len(picks))
        self._add_fresh()
        starts = np.frombuffer(self.starts, np.int64)
        slots = np.array(picks, np.int64)
        first, sizes = starts[slots], starts[slots + 1] - starts[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])
        bank = np.frombuffer(self.bank, np.uint32) if len(self.bank) else np.zeros(0, np.uint32)
        return bank[where], ends[bounds]


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """One encoder for each tokenizer file and Python worker."""
    # Tasks already keep all cores busy; the library's own threads would only wait for them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each text, and the new bounds."""
    return np.insert(ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(len(bounds))
