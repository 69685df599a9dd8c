"""The prefix trie against a plain count of all beginnings, over one and over many ranges."""

import hashlib
import random

import pytest

from kestrel.llm import prefix_trie
from kestrel.llm.radix_tree import Branch, Leaf, insert

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, place int"


def plain_nodes(conversations):
    """{beginning: expected row} from {conv_id: list of (role, text)}, by brute force."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        out.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(seed, n):
    """Made-up conversations from few turns, so that many share a beginning or are equal."""
    draw = random.Random(seed)
    turns = [("user", ""), ("user", "hello"), ("assistant", "hello"), ("", "é 🙂"), ("system", "x" * 50)]
    rows = {c: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for c in range(n)}
    rows[n] = [("user", str(i)) for i in range(60)]
    rows[n + 1] = rows[n][:30]
    rows |= {c: [turns[1], turns[2]] for c in range(n + 2, n + 40)}
    return rows


@pytest.mark.parametrize("turns_per_tree", [200_000, 60])
def test_equals_brute_force(spark, monkeypatch, turns_per_tree):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TREE", turns_per_tree)
    conversations = made_up(3, 150)
    rows = [(c, None if t == 0 else t, r or None, x or None, "n", 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA), everyone)
    assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(conversations)


def test_odd_rows(spark):
    # Made-up turns: a missing id, repeated rows and no rows at all.
    table = spark.createDataFrame([(None, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0)], SCHEMA)
    assert [tuple(r)[:7] for r in prefix_trie.prefix_nodes(table).orderBy("depth").collect()] == [
        (1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 0, 1, 0),
    ]
    assert prefix_trie.prefix_nodes(table.limit(0)).count() == 0


def test_tree_finds_every_key_in_all_layouts():
    draw = random.Random(5)
    keys = {bytes(draw.choices(range(256), k=draw.choice([1, 2, 2, 3]))) for _ in range(5_000)} | {b"", b"\0" * 500, b"\0" * 400}
    root = None
    for key in keys:
        root = insert(root, Leaf(key, None))
    todo, seen = [root], []
    while todo:
        node = todo.pop()
        if isinstance(node, Branch):
            kids = list(node.children())
            assert len(kids) > 1 and all(kid.key[:node.depth] == node.key[:node.depth] for kid in kids)
            todo += kids
        else:
            seen.append(node.key)
    assert sorted(seen) == sorted(keys)
