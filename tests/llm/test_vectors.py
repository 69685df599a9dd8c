"""Vector searches against brute force over made-up vectors, with odd rows among them."""

import numpy as np
import pytest

from kestrel.llm import vector_blocks
from kestrel.llm.hard_negatives import PackedProducts, hard_negatives
from kestrel.llm.nearest import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, score int"
ODD = [
    (None, [1.0] * 16, 1), (9_001, None, 1), (9_002, [0.0] * 16, 1), (9_003, [None] + [1.0] * 15, 1), (9_004, [float("nan")] * 16, 1),
    (9_005, [float("inf")] * 16, 1), (9_006, [], 1), (9_007, [1.0], 1), (9_008, [1e30] * 16, 1), (9_009, [0.5] * 16, None),
]


def made_up(n):
    """Made-up vectors: a third of them near copies of one, some exactly equal, the others anywhere."""
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((n, 16))
    vectors[: n // 3] = vectors[0] + 0.01 * draw.standard_normal((n // 3, 16))
    vectors[n // 3: n // 3 + 40] = vectors[n // 3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors.astype(np.float32).astype(np.float64), draw.integers(0, 4, n)


@pytest.fixture(params=["one block", "many blocks"])
def table(spark, request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(vector_blocks, "ROWS", 150)
        monkeypatch.setattr(vector_blocks, "QUERIES", 20)
    vectors, labels = made_up(2_000)
    rows = [(i, v.tolist(), int(label), "x", 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows + [(*row, "x", 1) for row in ODD], SCHEMA), vectors, labels


def test_nearest_neighbours(table):
    df, vectors, _ = table
    # The vector of huge components is a neighbour like any other, only never near.
    found = {}
    for row in nearest_neighbours(df.filter("vec_id % 40 = 0"), df).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.score, row.vec_id)
    hits = 0
    assert set(found) == set(range(0, 2_000, 40))
    for query, ranked in found.items():
        distances = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(2_000), distances)) if i != query][:10]
        got = [ranked[rank] for rank in range(1, 11)]
        assert got == sorted(got)
        assert all(abs(distances[i] - score) < 1e-12 for score, i in got)
        hits += len(set(order) & {i for _, i in got})
    assert hits >= 0.9 * 10 * len(found)


def test_hard_negatives(table):
    df, vectors, labels = table
    whole = np.floor(vectors * 256).astype(np.int64)
    expected = []
    for anchor in range(0, 2_000, 100):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(2_000), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            band = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            expected += [(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(band[:10])]
    found = hard_negatives(df, df.filter("vec_id % 100 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_packed_products_are_exact_for_large_numbers():
    draw = np.random.default_rng(2)
    for largest in (3, 300, 2**27):
        rows, anchor = draw.integers(-largest, largest, (5_000, 8)), draw.integers(-largest, largest, 8)
        assert (PackedProducts(rows, largest).scores(anchor) == rows @ anchor).all()


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0], 1, "", 0), (1, [1.0, 0.0], 1, "", 0), (2, [0.5, 0.1], 2, "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(df.limit(1), df).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert [tuple(r) for r in hard_negatives(df, df.limit(1)).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0
