"""An adaptive radix tree over byte strings, with path compression.

A branch keeps only the byte depth at which its keys part. The bytes before it are those of
any key below, so chains of single children cost no nodes. The table of children starts as a
sorted list, becomes a 256-byte index into a list beyond 16 children, and a plain list of 256
slots beyond 48.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

_LISTED, _INDEXED = 16, 48


class Leaf:
    """One key and what belongs to it."""

    __slots__ = ("key", "value")

    def __init__(self, key: bytes, value: Any):
        self.key, self.value = key, value


class Branch:
    """Keys that share their first ``depth`` bytes; ``end`` is the leaf whose key stops there."""

    __slots__ = ("depth", "key", "end", "places", "kids", "stats")

    def __init__(self, depth: int, key: bytes):
        self.depth, self.key = depth, key
        self.end: Leaf | None = None
        self.places = bytearray()
        self.kids: list[Any] = []
        self.stats: Any = None

    def _place(self, byte: int) -> int | None:
        """Where the child for ``byte`` lies in ``kids``, or None."""
        if len(self.kids) == 256:
            return byte if self.kids[byte] is not None else None
        if len(self.places) == 256:
            return self.places[byte] - 1 if self.places[byte] else None
        at = self.places.find(byte)
        return at if at >= 0 else None

    def child(self, byte: int) -> Any:
        place = self._place(byte)
        return None if place is None else self.kids[place]

    def put(self, byte: int, kid: Any) -> None:
        """Set the child for ``byte``, moving to a larger layout when this one is full."""
        place = self._place(byte)
        if place is not None:
            self.kids[place] = kid
        elif len(self.kids) == 256:
            self.kids[byte] = kid
        elif len(self.places) == 256:
            if len(self.kids) == _INDEXED:
                self.kids = [self.child(b) for b in range(256)]
                self.kids[byte] = kid
            else:
                self.kids.append(kid)
                self.places[byte] = len(self.kids)
        elif len(self.kids) == _LISTED:
            index = bytearray(256)
            for place, held in enumerate(self.places):
                index[held] = place + 1
            self.places = index
            self.put(byte, kid)
        else:
            at = bisect_left(self.places, byte)
            self.places.insert(at, byte)
            self.kids.insert(at, kid)

    def children(self) -> Iterator[Any]:
        """The leaf that ends here and every child; in no order once there are more than 16."""
        if self.end is not None:
            yield self.end
        for kid in self.kids:
            if kid is not None:
                yield kid


def shared_length(a: bytes, b: bytes, start: int) -> int:
    """How many bytes ``a`` and ``b`` share from the front, given that they share ``start``."""
    end, step = min(len(a), len(b)), 64
    while start < end:
        stop = min(start + step, end)
        if a[start:stop] == b[start:stop]:
            start = stop
        elif step == 1:
            return start
        else:
            step = max(1, step // 8)
    return end


def insert(root: Any, leaf: Leaf) -> Any:
    """Add ``leaf``, whose key must be new, to the tree at ``root`` (None: empty); the new root."""
    key, above, node, depth = leaf.key, None, root, 0
    while node is not None:
        reach = node.depth if isinstance(node, Branch) else len(node.key)
        if reach > len(key) or key[depth:reach] != node.key[depth:reach] or isinstance(node, Leaf):
            split = Branch(min(shared_length(key, node.key, depth), reach), key)
            for part in (node, leaf):
                if isinstance(part, Leaf) and len(part.key) == split.depth:
                    split.end = part
                else:
                    split.put(part.key[split.depth], part)
            if above is None:
                return split
            above.put(key[above.depth], split)
            return root
        if len(key) == reach:
            node.end = leaf
            return root
        above, depth, node = node, reach, node.child(key[reach])
    if above is None:
        return leaf
    above.put(key[above.depth], leaf)
    return root
