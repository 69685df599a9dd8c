"""An adaptive range coder for blocks of token ids.

Three predictors guess each id: its frequency so far (order 0), the id that last followed
the previous id (order 1) and the one that last followed the previous two (order 2).
Their guesses are mixed with weights that follow how often each was right at its present
confidence, and the mixed probability drives a range coder. A block begins with an empty
model and carries a checksum, so it can be read alone.

A block's ids are cut into runs, its lanes, that are coded in step with numpy: all lanes
share the model and each has its own coder state. More lanes take less time per id; each adds
about 12 bytes to its block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1 << 22
MOST_LANES = 8192

_SCALE = 20  # bits of an order-0 probability
_TOTAL = np.uint64(_SCALE + 6)  # the mixing weights sum to 64
_PAIRS = 1 << 18  # slots for the order-2 guesses
_LOW32 = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
_MAGIC = 0x31444954


# A guess's next trust (0 to 3), by twice its present trust plus whether it was right.
_NEXT_TRUST = np.array([0, 1, 0, 2, 1, 3, 1, 3], np.int32)


class _Model:
    """The mixed prediction, learnt alike by writer and reader."""

    def __init__(self, lanes: int, ids: int) -> None:
        if ids > 1 << (_SCALE - 1):
            raise ValueError(f"ids must be below {1 << (_SCALE - 1)}")
        self.ids = ids
        self.counts = np.zeros(ids, np.int64)
        # By order, four times the guessed id plus its trust.
        self.guess = [np.zeros(ids, np.int32), np.zeros(_PAIRS, np.int32)]
        self.right = np.zeros((2, 8), np.int64)  # by order: wrong and right guesses at each trust
        self.seen: list[np.ndarray] = []
        self.marks: list[np.ndarray] = []
        self.steps, self.before = 0, np.zeros(lanes, np.int32)
        self.keys = [np.zeros(lanes, np.intp)] * 2
        self._refresh()

    def _refresh(self) -> None:
        """Take what was seen since the last call into the probabilities and weights."""
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.ids)
            marks = np.bincount(np.concatenate(self.marks), minlength=64).reshape(8, 8)
            self.right += [marks.sum(0), marks.sum(1)]
            self.seen, self.marks = [], []
        spare = (1 << _SCALE) - self.ids
        share = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        share[0] += (1 << _SCALE) - int(share.sum())
        self.share = share.astype(np.int32)
        self.below = (np.cumsum(share) - share).astype(np.int32)
        self.id_at = None
        rate = self.right[:, 1::2] * 60 // (self.right[:, ::2] + self.right[:, 1::2] + 1)
        # The weights of both guesses and of the frequencies, by four times the second trust plus the first.
        two = np.repeat(rate[1] + 1, 4)
        one = ((62 - two) * np.tile(rate[0], 4) >> 6) + 1
        self.masses = [(one << _SCALE).astype(np.int32), (two << _SCALE).astype(np.int32), (64 - one - two).astype(np.int32)]

    def predict(self) -> None:
        self.held = [guess.take(key) for guess, key in zip(self.guess, self.keys, strict=True)]
        self.one, self.two = (held >> 2 for held in self.held)
        self.trusted = [held & 3 for held in self.held]
        trusts = (self.trusted[1] << 2 | self.trusted[0]).astype(np.intp)
        self.mass_one, self.mass_two, self.weight = (mass.take(trusts) for mass in self.masses)

    def span(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids ``x`` begin in the mixed distribution, and their widths."""
        at = x.astype(np.intp)
        start = self.weight * self.below.take(at) + self.mass_one * (self.one < x) + self.mass_two * (self.two < x)
        width = self.weight * self.share.take(at) + self.mass_one * (self.one == x) + self.mass_two * (self.two == x)
        return start, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose spans hold the points ``at``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(self.ids, dtype=np.int32), self.share)
        start_one, width_one = self.span(self.one)
        start_two, width_two = self.span(self.two)
        past_one, past_two = at >= start_one + width_one, at >= start_two + width_two
        rest = at - self.mass_one * past_one - self.mass_two * past_two
        # Points within a guess's span may lead past the end here; they are replaced below.
        x = self.id_at.take((rest / self.weight).astype(np.intp), mode="clip")
        x = np.where((at >= start_two) & ~past_two, self.two, x)
        return np.where((at >= start_one) & ~past_one, self.one, x)

    def learn(self, x: np.ndarray) -> None:
        marks = []
        for order, guessed in enumerate((self.one, self.two)):
            trust = self.trusted[order]
            mark = (trust << 1) + (guessed == x)
            kept = np.where(trust > 1, guessed, x) << 2
            self.guess[order][self.keys[order]] = kept | _NEXT_TRUST.take(mark)
            marks.append(mark)
        self.marks.append(marks[1] << 3 | marks[0])
        self.seen.append(x)
        # Products may overflow, which leaves their low bits right.
        self.keys = [x.astype(np.intp), ((x * np.int32(40503) + self.before * np.int32(10007)) & np.int32(_PAIRS - 1)).astype(np.intp)]
        self.before = x
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self._refresh()


def _narrow(low, span, start, width):
    unit = span >> _TOTAL
    return low + unit * start.astype(np.uint64), unit * width.astype(np.uint64)


def _shift(low, span):
    """Make room, in place, where fewer than 32 bits are left; returns the lanes that move a word."""
    moves = np.flatnonzero(span <= _LOW32)
    lows, spans = low[moves], span[moves]
    split = (lows ^ (lows + spans)) > _LOW32
    span[moves] = np.where(split, (~lows + np.uint64(1)) & _LOW32, spans) << _WORD
    low[moves] = lows << _WORD
    return moves


def encode_block(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as one self-contained block."""
    lanes = int(np.clip(len(ids) // 256, 1, MOST_LANES))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    size = int(grid.max(initial=0)) + 1
    model = _Model(lanes, size)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, moved = np.zeros((steps + 2, lanes), np.uint32), np.zeros((steps + 2, lanes), bool)
    moved[steps:] = True
    for step, x in enumerate(np.ascontiguousarray(grid.reshape(lanes, steps).T)):
        model.predict()
        low, span = _narrow(low, span, *model.span(x))
        words[step] = low >> _WORD
        moved[step, _shift(low, span)] = True
        model.learn(x)
    words[steps], words[steps + 1] = low >> _WORD, low & _LOW32
    check = zlib.crc32(ids.astype("<u4").tobytes())
    head = np.array([_MAGIC, len(ids), size, lanes, check], "<u4")
    return head.tobytes() + moved.sum(0).astype("<u4").tobytes() + words.T[moved.T].astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` when it is damaged."""
    stored = np.frombuffer(block, "<u4") if len(block) % 4 == 0 else np.zeros(0, "<u4")
    if len(stored) < 5 or stored[0] != _MAGIC:
        raise ValueError("not a block of token ids")
    count, size, lanes, check = map(int, stored[1:5])
    sizes = stored[5 : 5 + lanes].astype(np.int64)
    if len(sizes) != lanes or len(stored) != 5 + lanes + sizes.sum():
        raise ValueError("a block of token ids is cut short")
    words = np.append(stored[5 + lanes :], np.zeros(2, "<u4")).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    steps = -(-count // lanes)
    model = _Model(lanes, size)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code = words[at] << _WORD | words[at + 1]
    at += 2
    grid = np.zeros((steps, lanes), np.int32)
    last = (np.uint64(1) << _TOTAL) - np.uint64(1)
    for step in range(steps):
        model.predict()
        point = np.minimum((code - low) // (span >> _TOTAL), last).astype(np.int32)
        x = grid[step] = model.find(point)
        low, span = _narrow(low, span, *model.span(x))
        moves = _shift(low, span)
        code[moves] = code[moves] << _WORD | words[np.minimum(at[moves], len(words) - 1)]
        at[moves] += 1
        model.learn(x)
    ids = grid.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids fails its checksum")
    return ids
