import numpy as np
import pytest

from kestrel.operators import pagerank
from kestrel.operators.components import connected_components
from tests.conftest import rows


def plain_path(lists, source, target, max_depth):
    """The first in order of ids among the shortest chains, by listing all chains."""
    chains = [(source,)]
    for _ in range(max_depth):
        chains = sorted({(*c, v) for c in chains for v in lists.get(c[-1], ())})
        ends = [c for c in chains if c[-1] == target]
        if ends:
            return list(ends[0])
    return []


def plain_scores(lines):
    """The solution by a dense solver."""
    ids = sorted({v for v, _ in lines} | {n for _, neighbors in lines for n in neighbors})
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    counts = np.zeros((n, n))
    for v, neighbors in lines:
        for other in neighbors:
            counts[place[other], place[v]] += 1
    out = counts.sum(axis=0)
    moves = np.where(out > 0, counts / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("piece", [100_000, 3])
def test_pagerank_equals_a_dense_solver(spark, monkeypatch, piece):
    # Made-up lines: a hub, a long chain that ends nowhere, repeats, self entries and an empty line.
    monkeypatch.setattr(pagerank, "PIECE_ENTRIES", piece)
    lines = [(1, list(range(2, 40))), (1, [2, 2, 1]), (5, [1]), (6, [1, 6]), (99, []), *[(k, [k + 1]) for k in range(50, 70)]]
    found = dict(rows(pagerank.vertex_pagerank(spark.createDataFrame(lines, "vertex_id bigint, neighbors array<bigint>"))))
    wanted = plain_scores(lines)
    assert found.keys() == wanted.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[v] / wanted[v] - 1) < 1e-3 for v in wanted)


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (60, 60), (None, 1)]
    got = dict(rows(connected_components(spark.createDataFrame(chain, "src bigint, dst bigint"))))
    assert got == {**{k: 1 for k in range(1, 31)}, 40: 40, 50: 40, 60: 60}
