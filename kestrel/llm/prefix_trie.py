"""The tree of shared conversation beginnings.

Every distinct sequence of first turns is a node. Its statistics tell how many conversations
begin that way and how much text a cache of prefixes saves. Texts are read once: each turn
becomes a 16-byte id (the start of a SHA-256 hash), and a conversation the string of its ids.

Distinct conversations are sorted by that string and cut into ranges. A task builds a radix
tree over one range, to which the last conversation of the range before and the first of the
range after are added as guests. So it knows which nodes began earlier and which ends go on,
and everything it counts for a node that lies in several ranges can be summed. Only these
nodes, at most two paths for each range, are merged afterwards.

Rules: turns are ordered by ``turn`` (null first), then by turn id. A null role or text is
empty. Rows without ``conv_id`` take no part. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from kestrel.llm.frames import written
from kestrel.llm.radix_tree import Branch, Leaf, insert

ID_BYTES = 16

# A task builds its tree over about this many turns (and one whole conversation at least).
TURNS_PER_TREE = 200_000

# The table of merged nodes (about 50 bytes a row) is broadcast up to this many rows.
BROADCAST_ROWS = 1_000_000

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SEQUENCE = "ids string, lengths array<int>, conv_id bigint, n_convs bigint, ends_sha256 string"
_NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node string, parent string"
)
_RESULT = [field.split()[0] for field in _NODE.split(", ")[:-2]]


def _conversations(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """(conv_id, ids, lengths): the turn ids in order, as hexadecimal text, and the texts' lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), F.substring(one, 1, 2 * ID_BYTES).alias("id"), F.char_length(text).alias("length")).alias("t"),
    )
    if everyone is not None:
        rows = rows.union(everyone.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType)))
    ordered = rows.dropna(subset=["conv_id"]).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    # array_sort puts structs with a null turn first, as it compares null fields as smallest.
    return ordered.select(
        "conv_id", F.array_join(F.transform("t", lambda t: t.id), "").alias("ids"), F.transform("t", lambda t: t.length).alias("lengths")
    )


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct ``ids``, from rows sorted by ``ids`` and ``conv_id``.

    The conversations that end together are hashed as they pass by, so that a sequence which
    very many of them share needs no memory.
    """
    held: dict | None = None

    def row() -> dict:
        return {**{k: v for k, v in held.items() if k != "hash"}, "ends_sha256": held["hash"].hexdigest()}

    for batch in batches:
        ids, convs, out = batch.column("ids").to_pylist(), batch.column("conv_id").to_pylist(), []
        starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for start, stop in zip(starts, starts[1:]):
            if start == stop:
                continue
            names = ",".join(map(str, convs[start:stop])).encode()
            if held is not None and held["ids"] == ids[start]:
                held["hash"].update(b"," + names)
                held["n_convs"] += stop - start
                continue
            if held is not None:
                out.append(row())
            lengths = batch.column("lengths")[start].as_py()
            held = {"ids": ids[start], "lengths": lengths, "conv_id": convs[start], "n_convs": stop - start, "hash": hashlib.sha256(names)}
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_SEQUENCE_ARROW)
    if held is not None:
        yield pa.RecordBatch.from_pylist([row()], schema=_SEQUENCE_ARROW)


_SEQUENCE_ARROW = pa.schema([
    ("ids", pa.string()), ("lengths", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string()),
])
_NODE_ARROW = pa.schema([
    (name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in _NODE.split(", "))
])


class _Stats:
    """What is known of the conversations below a place in the tree.

    ``text`` counts all their characters from that place on, less one copy of each new node's.
    ``tops`` counts the new nodes right below it, ``leaves`` the childless nodes.
    """

    __slots__ = ("conv", "n", "leaves", "text", "tops", "before", "after")

    def __init__(self):
        self.conv, self.n, self.leaves, self.text, self.tops, self.before, self.after = None, 0, 0, 0, 0, False, False

    def add(self, other: _Stats) -> None:
        if other.conv is not None:
            self.conv = other.conv if self.conv is None else min(self.conv, other.conv)
        self.n += other.n
        self.leaves += other.leaves
        self.text += other.text
        self.tops += other.tops
        self.before |= other.before
        self.after |= other.after


class _Tree:
    """Nodes of one range of conversations; ``place`` is -1 and 1 for its two guests, else 0."""

    def __init__(self, rows: list[dict]):
        self.root = None
        self.paths: dict[str, list[str]] = {}
        for row in rows:
            key = bytes.fromhex(row["ids"])
            if row["place"]:
                self.paths["before" if row["place"] < 0 else "after"] = _path_names(key)
            self.root = insert(self.root, Leaf(key, row))

    @staticmethod
    def _own(leaf: Leaf, outer: bool) -> _Stats:
        stats, row = _Stats(), leaf.value
        if row["place"]:
            stats.before, stats.after = row["place"] < 0, row["place"] > 0
        else:
            stats.conv, stats.n, stats.leaves = row["conv_id"], row["n_convs"], int(outer)
        return stats

    def _climb(self, node, above: int, lengths: dict[bytes, list[int]]) -> tuple[_Stats, list[tuple]]:
        """Statistics of ``node`` as seen from byte depth ``above``, and the nodes on the way, deepest first."""
        depth = node.depth if isinstance(node, Branch) else len(node.key)
        below = node.stats if isinstance(node, Branch) else self._own(node, True)
        seen = _Stats()
        seen.add(below)
        found = []
        for turn in range(depth // ID_BYTES, above // ID_BYTES, -1):
            length = lengths[node.key][turn - 1]
            new = seen.n > 0 and not seen.before
            seen.text += length * (seen.n - new)
            found.append((turn, seen.tops, seen.text))
            seen.tops = int(new)
        return seen, found

    def nodes(self) -> Iterator[tuple]:
        """Every node with a conversation of this range, as a row of ``_NODE``."""
        lengths: dict[bytes, list[int]] = {}
        order, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, Branch):
                order.append(node)
                todo.extend(node.children())
            else:
                lengths[node.key] = node.value["lengths"]
        for node in reversed(order):
            node.stats = _Stats()
            for kid in node.children():
                node.stats.add(self._own(kid, False) if kid is node.end else self._climb(kid, node.depth, lengths)[0])
        # The root is a node of its own, above the first turn.
        top, _ = self._climb(self.root, 0, lengths)
        end = self.root if isinstance(self.root, Leaf) else self.root.end
        end = end if end is not None and not end.key else None
        name, conv = self._name(top, 0), top.conv
        yield (conv, 0, None, top.n, top.tops, top.leaves, top.text, self._ends(end), name, None)
        ways = [(self.root, 0, conv, name)]
        while ways:
            node, above, conv, name = ways.pop()
            seen, found = self._climb(node, above, lengths)
            if not seen.n:
                continue
            depth = node.depth if isinstance(node, Branch) else len(node.key)
            end = node.end if isinstance(node, Branch) else node
            for turn, tops, text in reversed(found):
                ends = end if turn * ID_BYTES == depth else None
                own = self._name(seen, turn)
                yield (
                    seen.conv, turn, None if name else conv, seen.n, tops, seen.leaves, text, self._ends(ends), own, name,
                )
                conv, name = seen.conv, own
            if isinstance(node, Branch):
                ways.extend((kid, depth, conv, name) for kid in node.children() if kid is not node.end)

    def _name(self, seen: _Stats, turn: int) -> str | None:
        """A name for nodes that other ranges may hold too."""
        if seen.before:
            return self.paths["before"][turn]
        return self.paths["after"][turn] if seen.after else None

    @staticmethod
    def _ends(leaf: Leaf | None) -> str | None:
        return None if leaf is None or leaf.value["place"] else leaf.value["ends_sha256"]


def _path_names(key: bytes) -> list[str]:
    """A hash of each beginning of ``key``, from no turn to all turns."""
    so_far, names = hashlib.sha256(), []
    for turn in range(len(key) // ID_BYTES + 1):
        names.append(so_far.hexdigest())
        so_far.update(key[turn * ID_BYTES:(turn + 1) * ID_BYTES])
    return names


def _tree_nodes(table: pa.Table) -> pa.Table:
    rows = list(_Tree(table.to_pylist()).nodes())
    return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _NODE_ARROW.types)], schema=_NODE_ARROW)


def _ranges(sequences: DataFrame) -> DataFrame:
    """``sequences`` cut into sorted ranges, each with its two neighbours as guests."""
    turns = sequences.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    cut = sequences.repartitionByRange(max(1, -(-turns // TURNS_PER_TREE)), "ids").withColumn("part", F.spark_partition_id())
    cut = written(cut, "trie_ranges")
    ends = cut.groupBy("part").agg(F.min_by(F.struct("ids", "lengths"), "ids").alias("first"), F.max_by(F.struct("ids", "lengths"), "ids").alias("last"))
    # One row for each range: its neighbours are found in order of the ranges.
    near = Window.orderBy("part")
    guests = ends.select("part", F.lag("last").over(near).alias("before"), F.lead("first").over(near).alias("after"))
    guests = guests.select("part", F.stack(F.lit(2), F.lit(-1), F.col("before"), F.lit(1), F.col("after")).alias("place", "guest"))
    guests = guests.dropna(subset=["guest"]).select(
        "part", "place", "guest.ids", "guest.lengths", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_convs"),
        F.lit(None).cast("string").alias("ends_sha256"),
    )
    return cut.withColumn("place", F.lit(0)).unionByName(guests)


def prefix_nodes(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``everyone`` may list conversations (conv_id)
    of which some have no turns. Columns: conv_id (smallest with that beginning), depth (in
    turns; 0 is the root), parent_conv_id (null: root), n_convs, n_children, n_leaves (childless
    nodes from here on), saved_tokens (characters that need not be read again, from here on)
    and ends_sha256 (hash of the ids, in order and with commas, of the conversations that end here).
    """
    every = _conversations(turns, everyone)
    by_ids = every.repartition("ids").sortWithinPartitions("ids", "conv_id")
    sequences = written(by_ids.mapInArrow(_merge_equal, _SEQUENCE), "trie_sequences")
    nodes = written(_ranges(sequences).groupBy("part").applyInArrow(_tree_nodes, _NODE), "trie_nodes")
    shared = nodes.filter(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent"),
    )
    shared = written(shared, "trie_shared")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    names = F.broadcast(names) if names.count() <= BROADCAST_ROWS else names
    every_node = nodes.filter(F.col("node").isNull()).unionByName(shared)
    hanging = every_node.filter(F.col("parent").isNotNull()).join(names, "parent").withColumn("parent_conv_id", F.col("known"))
    whole = every_node.filter(F.col("parent").isNull()).select(*_RESULT).union(hanging.select(*_RESULT))
    return whole.fillna(_NO_ENDS, subset=["ends_sha256"])
