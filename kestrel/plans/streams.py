"""Streaming jobs run over a table folder: each streams the table's files to the end.

Each call starts from a fresh state folder under the checkpoint root unless one is
given; passing the same ``state_dir`` again resumes the stream where it stopped.
``max_files_per_trigger`` limits how many files a batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import graph, purchases, ratings, similarity, text, weather
from kestrel.sources.readers import table_path
from kestrel.streaming import jobs

STREAM_ITEM_POPULARITY_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id"
STREAM_RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"
STREAM_CUSTOMER_TOTALS_SQL = purchases.TOTAL_SPENT_BY_CUSTOMER_SQL
STREAM_VERTEX_DEGREES_SQL = graph.VERTEX_DEGREES_SQL
STREAM_TEMPERATURE_EXTREMES_SQL = weather.TEMPERATURE_EXTREMES_SQL
STREAM_WORD_COUNT_SQL = text.WORD_COUNT_BETTER_SQL
STREAM_RATING_LINES_INGEST_SQL = ratings.LOAD_RATING_LINES_SQL
STREAM_ITEM_SIMILARITY_SQL = similarity.SIMILARITY_TABLE_EXPORT_SQL

STREAM_LATEST_RATINGS_UPSERT_SQL = """
SELECT user_id, item_id, rating, rated_at, loaded_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC NULLS LAST) = 1
"""

STREAM_DAILY_ITEM_COUNTS_SQL = """
WITH b AS (SELECT loaded_at, max(epoch(rated_at)) AS m FROM ratings GROUP BY loaded_at),
w AS (SELECT loaded_at,
             max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 172800 AS wm
      FROM b),
r AS (SELECT item_id, loaded_at, floor(epoch(rated_at) / 86400) * 86400 AS day
      FROM ratings WHERE rated_at IS NOT NULL)
SELECT to_timestamp(r.day) AS window_start, r.item_id, count(*) AS n
FROM r JOIN w USING (loaded_at)
WHERE w.wm IS NULL OR r.day + 86400 > w.wm
GROUP BY r.day, r.item_id
"""


def stream_item_popularity(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running rating-row counts per item."""
    return jobs.item_popularity(spark, table_path(root, "ratings"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_rating_histogram(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts per rating value."""
    return jobs.rating_histogram(spark, table_path(root, "ratings"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_customer_totals(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running exact spend per customer."""
    return jobs.customer_totals(spark, table_path(root, "purchases"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_vertex_degrees(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running co-appearance degree per vertex."""
    return jobs.vertex_degrees(spark, table_path(root, "adjacency"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_temperature_extremes(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running per-station temperature extremes."""
    return jobs.temperature_extremes(spark, table_path(root, "readings"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_word_count(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running normalised word counts of the book."""
    return jobs.word_count(spark, table_path(root, "book_lines"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_latest_ratings_upsert(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest rating per user and item."""
    return jobs.latest_ratings(spark, table_path(root, "ratings"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_rating_lines_ingest(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed ratings parsed from arriving rating-line files; bad lines quarantined."""
    return jobs.rating_lines_ingest(spark, table_path(root, "rating_lines"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_item_similarity(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The co-rating cosine pair table kept current as ratings arrive."""
    return jobs.item_similarity(spark, table_path(root, "ratings"), state_dir, max_files_per_trigger=max_files_per_trigger)


def stream_daily_item_counts(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ratings per item per UTC day with a two-day watermark."""
    return jobs.daily_item_counts(spark, table_path(root, "ratings"), 2, state_dir, max_files_per_trigger=max_files_per_trigger)
