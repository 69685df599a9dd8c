"""Word-frequency jobs over the book text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.text import RAW_TOKEN_PATTERN, WORD_TOKEN_PATTERN
from kestrel.operators import approx, text
from kestrel.sources import read_table

# ``unicode_lower`` stands for lower-casing by full Unicode case mapping, which DuckDB's own
# ``lower`` is not: register such a function before running these statements.
WORD_COUNT_SQL = f"""
SELECT token, regexp_replace(token, '[^\\x00-\\x7F]', '', 'g') AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '{RAW_TOKEN_PATTERN}')) AS token FROM book_lines)
WHERE regexp_replace(token, '[^\\x00-\\x7F]', '', 'g') <> ''
GROUP BY token
"""

WORD_COUNT_BETTER_SQL = f"""
SELECT token, regexp_replace(token, '[^\\x00-\\x7F]', '', 'g') AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(unicode_lower(value), '{WORD_TOKEN_PATTERN}')) AS token FROM book_lines)
WHERE regexp_replace(token, '[^\\x00-\\x7F]', '', 'g') <> ''
GROUP BY token
"""

WORD_COUNT_SORTED_SQL = WORD_COUNT_BETTER_SQL + "ORDER BY n, token\n"


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of the book with their ASCII form and count."""
    return text.word_count_raw(read_table(spark, root, "book_lines"))


def word_count_better(spark: SparkSession, root: str) -> DataFrame:
    """Normalised word counts of the book."""
    return text.word_count_normalized(read_table(spark, root, "book_lines"))


def word_count_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Normalised word counts from rarest to most frequent."""
    return text.word_count_sorted(read_table(spark, root, "book_lines"))


def approx_word_counts(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Normalised tokens holding at least ``min_share`` of all tokens."""
    return approx.frequent_tokens(read_table(spark, root, "book_lines"), min_share)
