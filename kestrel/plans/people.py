"""Jobs over the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import tabular
from kestrel.sources import read_table

FRIENDS_BY_AGE_SQL = """
SELECT age, avg(num_friends) AS avg_friends FROM people GROUP BY age
"""

TEENAGERS_SQL = """
SELECT person_id, name, age, num_friends FROM people WHERE age BETWEEN 13 AND 19
"""

COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age
"""


def friends_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Average number of friends per age."""
    return tabular.avg_friends_by_age(read_table(spark, root, "people"))


def teenagers_sql(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged lo..hi, selected with SQL text over a temporary view."""
    return tabular.select_age_range_sql(read_table(spark, root, "people"), "people", lo, hi)


def count_by_age(spark: SparkSession, root: str) -> DataFrame:
    """People per age, ordered by age."""
    return tabular.count_by_age(read_table(spark, root, "people"))


def approx_median_friends_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Median friends per age from mergeable quantile summaries (rank error 1e-4 n)."""
    return tabular.approx_median_by_key(read_table(spark, root, "people"), "age", "num_friends")
