"""Jobs over ratings, the title catalogue and raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import ratings as ops
from kestrel.session import fresh_work_dir
from kestrel.sources import read_table
from kestrel.sources.rating_lines import GOOD_SCHEMA, write_parsed_lines
from kestrel.sources.rating_lines import parse_rating_lines, rejected_lines

DEFAULT_USER = 1

_LAST_TITLE = """
(SELECT item_id, name FROM titles
 QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)
"""
_ASCII_TITLE = f"""
(SELECT item_id, regexp_replace(name, '[^\\x00-\\x7F]', '', 'g') AS name FROM {_LAST_TITLE})
"""

RATINGS_COUNTER_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""

POPULAR_ITEMS_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n, item_id
"""

POPULAR_ITEMS_NAMED_SQL = f"""
SELECT c.item_id, replace(t.name, chr(65533), '') AS name, c.n
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) c
LEFT JOIN {_LAST_TITLE} t USING (item_id)
ORDER BY c.n, c.item_id
"""

TOP_ITEMS_SQL = f"""
SELECT c.item_id, t.name, c.n
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id LIMIT 10) c
LEFT JOIN {_ASCII_TITLE} t USING (item_id)
ORDER BY c.n DESC, c.item_id
"""

USER_RATINGS_NAMED_SQL = f"""
SELECT r.item_id, t.name, r.rating, r.rated_at
FROM ratings r LEFT JOIN {_ASCII_TITLE} t USING (item_id)
WHERE r.user_id = {DEFAULT_USER}
"""

LOAD_ITEM_NAMES_SQL = _ASCII_TITLE.strip()[1:-1]

# Field parsing shared by the good-line and rejected-line statements.
_PARSED_LINES = r"""
WITH l AS (
  SELECT file_name, line_no, value, regexp_replace(value, '\r$', '') AS line FROM rating_lines
), s AS (
  SELECT *,
    CASE WHEN file_name LIKE '%.txt' THEN regexp_replace(line, '^ +', '') ELSE line END AS rest,
    CASE WHEN file_name LIKE '%.data' THEN string_split(line, chr(9))
         WHEN file_name LIKE '%.dat' THEN string_split(line, '::')
         WHEN file_name LIKE '%.txt' THEN regexp_split_to_array(regexp_replace(line, '^ +', ''), ' +')
    END AS f
  FROM l
), c AS (
  SELECT *,
    regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+')
      AND regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+')
      AND regexp_full_match(coalesce(f[3], ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND (len(f) < 4 OR regexp_full_match(f[4], '[+-]?[0-9]+')) AS numeric
  FROM s
), r AS (
  SELECT *,
    CASE WHEN rest = '' THEN 'blank'
         WHEN f IS NULL OR len(f) < 3 THEN 'too_few_fields'
         WHEN NOT numeric THEN 'not_numeric'
         WHEN CAST(f[3] AS DOUBLE) < 1 OR CAST(f[3] AS DOUBLE) > 5 THEN 'rating_out_of_range'
    END AS reason
  FROM c
)
"""

LOAD_RATING_LINES_SQL = _PARSED_LINES + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN len(f) >= 4 THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at
FROM r WHERE reason IS NULL
"""

RATING_LINES_REJECTS_SQL = _PARSED_LINES + """
SELECT file_name, line_no, value, reason FROM r WHERE reason IS NOT NULL
"""


BEST_RATED_BY_GENRE_SQL = """
WITH n AS (SELECT item_id, avg(rating) AS avg_rating, count(*) AS n FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY item_id),
t AS (SELECT item_id, name, genres FROM titles QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1),
g AS (SELECT item_id, name, unnest(list_distinct(genres)) AS genre FROM t)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n DESC, item_id) AS INTEGER) AS rank,
       item_id, regexp_replace(name, '[^\\x00-\\x7F]', '', 'g') AS name, avg_rating, n
FROM g JOIN n USING (item_id) WHERE n > 50 QUALIFY rank <= 10
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at))::DATE AS month FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM a),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS n_users FROM c GROUP BY ALL)
SELECT cohort, months_later, n_users, n_users / first_value(n_users) OVER (PARTITION BY cohort ORDER BY months_later) AS share FROM n
"""


def ratings_counter(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value, ordered by value, NULL first."""
    return ops.rating_histogram(read_table(spark, root, "ratings"))


def popular_items(spark: SparkSession, root: str) -> DataFrame:
    """Every rated item with its rating-row count, least rated first."""
    return ops.items_by_popularity(read_table(spark, root, "ratings"))


def popular_items_named(spark: SparkSession, root: str) -> DataFrame:
    """Every rated item with its catalogue name and count, least rated first."""
    return ops.popular_items_named(read_table(spark, root, "ratings"), read_table(spark, root, "titles"))


def top_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most-rated items with ASCII names."""
    return ops.top_items(read_table(spark, root, "ratings"), read_table(spark, root, "titles"), k)


def user_ratings_named(spark: SparkSession, root: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One user's rating rows with item names."""
    return ops.user_ratings(read_table(spark, root, "ratings"), read_table(spark, root, "titles"), user_id)


def load_item_names(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the item-id-to-name lookup (last line wins, ASCII only) and return it."""
    out_path = out_path or fresh_work_dir(spark, "item_names")
    ops.item_names(read_table(spark, root, "titles"), clean="ascii").write.parquet(out_path)
    return spark.read.parquet(out_path)


def load_rating_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw rating lines into a ratings table and a quarantine table.

    Both are written in one pass over the lines. Returns the ratings table as written;
    the quarantine table is ``<out_dir>/kind=quarantine``.
    """
    out_dir = out_dir or fresh_work_dir(spark, "rating_lines")
    good, _ = write_parsed_lines(read_table(spark, root, "rating_lines"), out_dir)
    return spark.read.schema(GOOD_SCHEMA).parquet(good)


def rating_lines_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines that fail validation, each with its first failing reason."""
    return rejected_lines(parse_rating_lines(read_table(spark, root, "rating_lines")))



def best_rated_by_genre(spark: SparkSession, root: str, min_support: int = 50, k: int = 10) -> DataFrame:
    """Each genre's best-rated items, leaving out items with few ratings."""
    return ops.best_rated_by_genre(read_table(spark, root, "ratings"), read_table(spark, root, "titles"), min_support, k)


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who began in each month still rate in every later month."""
    return ops.user_retention(read_table(spark, root, "ratings"))
