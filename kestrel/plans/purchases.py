"""Jobs over purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import tabular
from kestrel.sources import read_table

TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(price) AS DECIMAL(28,2)) AS total
FROM purchases GROUP BY customer_id ORDER BY customer_id
"""

TOTAL_SPENT_SORTED_SQL = """
SELECT customer_id, CAST(sum(price) AS DECIMAL(28,2)) AS total
FROM purchases GROUP BY customer_id ORDER BY total NULLS FIRST, customer_id
"""


def total_spent_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal spend per customer, ordered by customer."""
    return tabular.customer_totals(read_table(spark, root, "purchases")).orderBy("customer_id")


def total_spent_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Customers by total spend, smallest first."""
    return tabular.customers_by_spend(read_table(spark, root, "purchases"))
