"""Physical-plan checks: no Python evaluation, no cartesian products, pushdown to scans."""

import os

import pytest
from kestrel.plans import ratings, text, weather


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [ratings.top_items, ratings.popular_items_named, text.word_count_better, weather.temperature_extremes,
     ratings.rating_lines_rejects],
)
def test_no_python_or_cartesian(spark, root, job):
    p = plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


def test_filters_and_columns_reach_the_scan(spark, root):
    p = plan(ratings.user_ratings_named(spark, root, user_id=1))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in p
    w = plan(weather.min_temperatures(spark, root))
    assert "ReadSchema: struct<station_id:string,element:string,value:double>" in w


def test_top_k_is_bounded(spark, root):
    assert "TakeOrderedAndProject" in plan(ratings.top_items(spark, root))
