"""Packs documents into training sequences of a fixed number of tokens.

Bounded-space online best fit: each task keeps a fixed number of open sequences. A piece
goes to the open sequence that it fills best, found in a bitset with one bit for each
amount of free space. When no open sequence has room and all are in use, the fullest
closes and a new one opens. A piece is placed as soon as it is read, so a task holds
only the free space of its open sequences, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.frames import field_type, slices, texts
from kestrel.llm.tokens import encoder, with_end


class OpenSequences:
    """The open sequences of one task; ``place`` puts a piece into one."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.spaces = 0  # bit s is set when an open sequence has s tokens free
        self.by_space: dict[int, list[int]] = {}
        self.open = self.made = 0

    def _take(self, at_least: int) -> tuple[int, int] | None:
        """Remove and return (free space, number) of the fullest sequence with that much room."""
        fits = self.spaces >> at_least
        if not fits:
            return None
        space = at_least + (fits & -fits).bit_length() - 1
        numbers = self.by_space[space]
        number = numbers.pop()
        if not numbers:
            self.spaces ^= 1 << space
        self.open -= 1
        return space, number

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset in it) for a piece of ``length`` tokens."""
        found = self._take(length)
        if found is None:
            if self.open == self.limit:
                self._take(1)
            found = self.capacity, self.made
            self.made += 1
        space, number = found
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - space


def pack(
    df: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    open_sequences: int = 1024,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: its id column, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is its token ids and ``end_id``; an empty or null text is ``end_id`` alone.
    Only documents longer than ``capacity`` are cut, into pieces of that length and a
    last, shorter one. ``ids`` holds little-endian unsigned 32-bit integers. A sequence's
    pieces follow one another from offset 0. Repeated rows are packed each on its own.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 36
        for row_ids, held in slices(batches):
            ids, bounds = with_end(*encoder(tokenizer).encode(held), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(held)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            places = np.array([bins.place(n) for n in length.tolist()], np.int64)
            cuts = pa.py_buffer(np.append((bounds[row] + start) * 4, bounds[-1] * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    row_ids.take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, cuts, pa.py_buffer(ids)]),
                    pa.array(first + places[:, 0], pa.int64()),
                    pa.array(places[:, 1], pa.int64()),
                ],
                names=[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    source = texts(df, id_col, text_col)
    schema = (
        f"`{id_col}` {field_type(source, 'id')}, piece int, start bigint, length bigint, ids binary, "
        "sequence_id bigint, offset bigint"
    )
    return source.mapInArrow(packed, schema)
