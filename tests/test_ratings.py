from kestrel.operators import ratings as ops
from tests import fixtures
from tests.conftest import rows


def test_histogram_and_popularity(spark):
    r = fixtures.ratings(spark)
    hist = rows(ops.rating_histogram(r))
    assert hist == [(0.0, 2), (1.0, 1), (2.0, 1), (3.0, 2), (4.0, 2), (5.0, 1)]
    assert sum(n for _, n in hist) == r.count()
    assert rows(ops.items_by_popularity(r)) == [(4, 1), (5, 1), (2, 2), (3, 2), (1, 3)]


def test_histogram_keeps_null_ratings_first(spark):
    r = fixtures.ratings(spark, [(1, 1, None), (1, 2, 3.0), (2, 2, None)])
    assert rows(ops.rating_histogram(r)) == [(None, 2), (3.0, 1)]


def test_name_lookups(spark):
    t = fixtures.titles(spark)
    ascii_names = dict(rows(ops.item_names(t, "ascii")))
    assert ascii_names == {1: "Caf (1999)", 2: "New Name (2001) ", 3: None, 4: '"Quoted" (1980)'}
    kept = dict(rows(ops.item_names(t, "replacement")))
    assert kept[1] == "Café (1999)" and kept[2] == "New Name (2001) "


def test_top_items_and_named_popularity(spark):
    r, t = fixtures.ratings(spark), fixtures.titles(spark)
    assert rows(ops.top_items(r, t, k=2)) == [(1, "Caf (1999)", 3), (2, "New Name (2001) ", 2)]
    named = rows(ops.popular_items_named(r, t))
    assert named[-1] == (1, "Café (1999)", 3) and (5, None, 1) in named


def test_user_ratings(spark):
    got = sorted(rows(ops.user_ratings(fixtures.ratings(spark), fixtures.titles(spark), 1), "item_id", "name", "rating"))
    assert got == [(1, "Caf (1999)", 5.0), (2, "New Name (2001) ", 4.0), (3, None, 1.0)]
    assert ops.user_ratings(fixtures.ratings(spark), fixtures.titles(spark), 999).count() == 0
