"""Parse raw rating text lines of three delimiter styles, quarantining bad lines.

Style by file suffix: ``.data`` splits on tabs, ``.dat`` on ``::`` and ``.txt`` on runs
of spaces after its leading spaces are trimmed. One trailing carriage return is dropped
first. A good line has at least three fields: integer user and item ids, a rating that
is a number from 1 to 5 and, when present, an integer epoch-seconds time; fields after
the fourth are ignored. Every other line is rejected with the first reason that applies:

* ``blank``               nothing left of the line;
* ``too_few_fields``      fewer than three fields;
* ``not_numeric``         an id not an integer, the rating not a number, or a present
                          time not an integer;
* ``rating_out_of_range`` the rating outside 1 to 5.

Parsing is a projection over the scan: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.operators.fs import make_dirs

REJECT_REASONS = ["blank", "too_few_fields", "not_numeric", "rating_out_of_range"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Seconds from the epoch that a timestamp, counted in microseconds, can hold.
MOST_SECONDS = (2**63 - 1) // 1_000_000


def epoch_time(text: Column) -> Column:
    """The time of a number of epoch seconds; NULL when it is beyond what a timestamp holds."""
    seconds = text.try_cast("long")
    return F.when(seconds.between(-MOST_SECONDS, MOST_SECONDS), F.timestamp_seconds(seconds))


def _fields(file_name, value):
    line = F.regexp_replace(value, r"\r\z", "")
    txt = F.regexp_replace(line, r"^ +", "")
    rest = F.when(file_name.endswith(".txt"), txt).otherwise(line)
    fields = (
        F.when(file_name.endswith(".data"), F.split(line, "\t", -1))
        .when(file_name.endswith(".dat"), F.split(line, "::", -1))
        .when(file_name.endswith(".txt"), F.split(txt, " +", -1))
    )
    return rest, fields


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL for good lines)."""
    rest, fields = _fields(F.col("file_name"), F.col("value"))
    n = F.size(fields)
    f1, f2, f3, f4 = (F.get(fields, i) for i in range(4))

    def is_int(c):
        return c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull()

    numeric = is_int(f1) & is_int(f2) & f3.rlike(NUMBER_PATTERN) & (f4.isNull() | is_int(f4))
    rating = f3.try_cast("double")
    reason = (
        F.when(rest == F.lit(""), F.lit("blank"))
        .when(fields.isNull() | (n < F.lit(3)), F.lit("too_few_fields"))
        .when(~numeric, F.lit("not_numeric"))
        .when((rating < F.lit(1.0)) | (rating > F.lit(5.0)), F.lit("rating_out_of_range"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "value",
        reason.alias("reason"),
        f1.try_cast("long").alias("user_id"),
        f2.try_cast("long").alias("item_id"),
        rating.alias("rating"),
        epoch_time(f4).alias("rated_at"),
    )


def good_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "rated_at"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


GOOD_SCHEMA = "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp"
REJECT_SCHEMA = "file_name string, line_no bigint, value string, reason string"


def write_parsed_lines(lines: DataFrame, out_path: str) -> tuple[str, str]:
    """Parse the lines once and write good rows and rejected lines in one pass.

    The two tables are the partitions ``<out_path>/kind=ratings`` (good rows) and
    ``<out_path>/kind=quarantine`` (rejected lines with their reason) of one write, so
    the raw lines are read once. Columns that belong to the other table are NULL.
    Returns the two folders; read them with :data:`GOOD_SCHEMA` and
    :data:`REJECT_SCHEMA`.
    """
    parsed = parse_rating_lines(lines)
    bad = F.col("reason").isNotNull()
    kind = F.when(bad, F.lit("quarantine")).otherwise(F.lit("ratings"))
    only_good = [F.when(~bad, F.col(c)).alias(c) for c in ("user_id", "item_id", "rating", "rated_at")]
    parsed.select(
        kind.alias("kind"), "file_name", "line_no",
        F.when(bad, F.col("value")).alias("value"), "reason", *only_good,
    ).write.partitionBy("kind").parquet(out_path)
    folders = f"{out_path}/kind=ratings", f"{out_path}/kind=quarantine"
    for folder in folders:
        make_dirs(lines.sparkSession, folder)
    return folders
