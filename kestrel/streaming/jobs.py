"""Streaming jobs over file streams of the input tables.

Every job reads a file stream with a declared schema, processes everything available and
returns its current result table. Progress and running totals are Spark's own: offsets and
keyed state in ``<state_dir>/checkpoint``, appended rows in Parquet file sinks. A job that was
stopped and is started again on the same ``state_dir`` neither loses nor double-counts rows.

After each batch the keys it changed are appended, with their new values and the batch's
number, to ``<state_dir>/updates`` for consumers. A batch repeated after a stop appends the same
values again. The result table is read from the state itself, so it does not depend on that
folder and costs its keys, not the stream's history. The item pair table, which can be many times
larger than its input, is kept in files instead (``item_similarity``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kestrel.functions.measures import MISSING_READING, tenths_celsius_to_fahrenheit
from kestrel.functions.text import ascii_only, has_ascii, word_tokens
from kestrel.operators.fs import glob_paths, is_file, make_dirs, path_exists, remove_dir
from kestrel.operators.similarity import cosine
from kestrel.session import fresh_work_dir
from kestrel.sources.rating_lines import good_ratings, parse_rating_lines, rejected_lines
from kestrel.sources.schemas import SCHEMAS


def file_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of Parquet files with the declared schema of ``table``.

    ``path`` is a folder that receives files, or a single file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def append_to_files(rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Run a stream into a Parquet file sink, which holds every row once, and read the sink."""
    spark = rows.sparkSession
    make_dirs(spark, path)
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.partitionBy(*partition_by).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(rows.schema).parquet(path)


# --- keyed running aggregates ---------------------------------------------------------

def running_aggregate(stream: DataFrame, keys: list[str], aggs: list[Column], state: str, state_dir: str) -> DataFrame:
    """Maintain ``aggs`` per key; returns the current table.

    ``state`` names and types what Spark keeps for the aggregates, in their order (a decimal
    sum keeps a second field, true while it has seen no value).
    """
    spark = stream.sparkSession
    checkpoint = f"{state_dir}/checkpoint"
    updates = stream.groupBy(*keys).agg(*aggs)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{state_dir}/updates")

    query = updates.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    key = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in updates.schema[:len(keys)])
    if path_exists(spark, f"{checkpoint}/state/0"):
        kept = spark.read.format("statestore").load(checkpoint)
    else:
        # No batch has run yet, so there is no state to read.
        kept = spark.range(0).select(F.lit(None).cast(f"struct<{key}>").alias("key"), F.lit(None).cast(f"struct<{state}>").alias("value"))
    return kept.select(F.col("key").cast(f"struct<{key}>"), F.col("value").cast(f"struct<{state}>")).select("key.*", "value.*")


def item_popularity(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_item_popularity")
    s = file_stream(spark, source, "ratings", **opts)
    return running_aggregate(s, ["item_id"], [F.count(F.lit(1)).alias("n")], "n: bigint", state_dir)


def rating_histogram(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_rating_histogram")
    s = file_stream(spark, source, "ratings", **opts)
    return running_aggregate(s, ["rating"], [F.count(F.lit(1)).alias("n")], "n: bigint", state_dir)


def customer_totals(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_customer_totals")
    s = file_stream(spark, source, "purchases", **opts)
    table = running_aggregate(s, ["customer_id"], [F.sum("price").alias("total")], "total: decimal(28,2), none: boolean", state_dir)
    return table.select("customer_id", F.when(~F.col("none"), F.col("total")).alias("total"))


def vertex_degrees(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_vertex_degrees")
    s = file_stream(spark, source, "adjacency", **opts)
    return running_aggregate(s, ["vertex_id"], [F.sum(F.size("neighbors")).alias("degree")], "degree: bigint", state_dir)


def temperature_extremes(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_temperature_extremes")
    s = file_stream(spark, source, "readings", **opts)
    is_min = F.col("element").contains("TMIN")
    is_max = F.col("element").contains("TMAX")
    kept = s.filter(
        F.col("value").isNotNull() & (F.col("value") != F.lit(MISSING_READING)) & (is_min | is_max)
    ).withColumn("temp_f", tenths_celsius_to_fahrenheit(F.col("value")))
    aggs = [
        F.min(F.when(is_min, F.col("temp_f"))).alias("min_temp_f"),
        F.max(F.when(is_max, F.col("temp_f"))).alias("max_temp_f"),
    ]
    return running_aggregate(kept, ["station_id"], aggs, "min_temp_f: double, max_temp_f: double", state_dir)


def word_count(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    state_dir = state_dir or fresh_work_dir(spark, "stream_word_count")
    s = file_stream(spark, source, "book_lines", **opts)
    tokens = s.select(F.explode(word_tokens(F.col("value"))).alias("token")).filter(
        has_ascii(F.col("token"))
    )
    table = running_aggregate(tokens, ["token"], [F.count(F.lit(1)).alias("n")], "n: bigint", state_dir)
    return table.select("token", ascii_only(F.col("token")).alias("word"), "n")


def latest_ratings(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    """Upsert the newest rating per (user, item): greatest rated_at (NULL oldest), then
    loaded_at, then rating (NULL lowest)."""
    state_dir = state_dir or fresh_work_dir(spark, "stream_latest_ratings")
    s = file_stream(spark, source, "ratings", **opts)
    newest = F.max(F.struct("rated_at", "loaded_at", "rating")).alias("latest")
    state = "latest: struct<rated_at: timestamp, loaded_at: timestamp, rating: double>"
    table = running_aggregate(s, ["user_id", "item_id"], [newest], state, state_dir)
    return table.select("user_id", "item_id", "latest.rating", "latest.rated_at", "latest.loaded_at")


# --- raw rating files -----------------------------------------------------------------

def rating_lines_ingest(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    """Parse arriving rating-line files into a ratings table; bad lines go to a quarantine table.

    Both are parts of one file sink, so that each line is parsed once and lands in one of them once.
    """
    state_dir = state_dir or fresh_work_dir(spark, "stream_rating_lines")
    parsed = parse_rating_lines(file_stream(spark, source, "rating_lines", **opts)).withColumn("good", F.col("reason").isNull())
    return good_ratings(append_to_files(parsed, f"{state_dir}/lines", f"{state_dir}/checkpoint", ["good"]).filter("good"))


def rating_lines_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The bad lines of a ``rating_lines_ingest`` run, each with its reason."""
    return rejected_lines(spark.read.parquet(f"{state_dir}/lines").filter("NOT good"))


# --- item similarity ------------------------------------------------------------------

# Users are kept in this many groups, each one row of Spark's keyed state.
USER_GROUPS = 512

# A task forms about this many co-ratings at a time, which bounds its memory.
PAIRS_AT_ONCE = 1_000_000

RATING = np.dtype([("user_id", np.int64), ("item_id", np.int64), ("rating", np.float64)])
PAIR_SUMS = "item_a bigint, item_b bigint, support bigint, sxy double, sxx double, syy double"


def item_similarity(spark: SparkSession, source: str, state_dir: str | None = None, **opts) -> DataFrame:
    """Keep the co-rating cosine pair table current as ratings arrive.

    Spark's keyed state holds the ratings seen so far by groups of users, so a batch meets only
    the earlier rows of its own users' groups. The sums of the co-ratings it adds land in a file
    sink, and a second stream over that sink adds them to the pair table, which is written anew
    after each of its batches to ``<state_dir>/pairs``.
    """
    state_dir = state_dir or fresh_work_dir(spark, "stream_item_similarity")
    rows = file_stream(spark, source, "ratings", **opts).select("user_id", "item_id", "rating")
    for column in rows.columns:
        rows = rows.filter(F.col(column).isNotNull())
    rows = rows.withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)))
    met = rows.groupBy("users").applyInPandasWithState(
        _with_earlier_rows, "new binary, earlier binary", "ratings binary", "append", GroupStateTimeout.NoTimeout
    )
    added = met.mapInArrow(_added_co_ratings, PAIR_SUMS)
    append_to_files(added, f"{state_dir}/co_ratings", f"{state_dir}/co_ratings_checkpoint")
    found = spark.readStream.schema(added.schema).parquet(f"{state_dir}/co_ratings")
    table = _summed_table(found, ["item_a", "item_b"], f"{state_dir}/pairs", f"{state_dir}/checkpoint")
    return table.select(
        "item_a", "item_b", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "support"
    )


def _with_earlier_rows(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One row with the new and the earlier ratings of some users, each packed as bytes."""
    new = pd.concat(batches)[list(RATING.names)].to_records(index=False).astype(RATING).tobytes()
    earlier = state.get[0] if state.exists else b""
    state.update((earlier + new,))
    yield pd.DataFrame({"new": [new], "earlier": [earlier]})


def _added_co_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums, by item pair, of the co-ratings that new rows form with each other and with earlier rows."""
    for packed in (row for batch in batches for row in batch.to_pylist()):
        new, old = (pd.DataFrame(np.frombuffer(packed[name], RATING)).sort_values("user_id") for name in ("new", "earlier"))
        user, held = new["user_id"].to_numpy(), old["user_id"].to_numpy()
        # New rows meet the later ones of their user, then all the earlier ones.
        yield from _pair_sums(new, new, np.arange(len(new)) + 1, np.searchsorted(user, user, "right"))
        yield from _pair_sums(new, old, np.searchsorted(held, user), np.searchsorted(held, user, "right"))


def _pair_sums(left: pd.DataFrame, right: pd.DataFrame, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums by item pair where row k of ``left`` meets the rows ``start[k]`` to ``end[k]`` of ``right``."""
    sizes = end - start
    chunk = np.cumsum(sizes) // PAIRS_AT_ONCE
    for rows in np.split(np.arange(len(left)), np.flatnonzero(np.diff(chunk)) + 1):
        k = np.repeat(rows, sizes[rows])
        before = np.cumsum(sizes[rows]) - sizes[rows]
        j = np.arange(len(k)) + np.repeat(start[rows] - before, sizes[rows])
        item, other = left["item_id"].to_numpy()[k], right["item_id"].to_numpy()[j]
        rating, other_rating = left["rating"].to_numpy()[k], right["rating"].to_numpy()[j]
        x, y = np.where(item < other, (rating, other_rating), (other_rating, rating))
        pairs = pd.DataFrame({
            "item_a": np.minimum(item, other), "item_b": np.maximum(item, other), "support": 1, "sxy": x * y, "sxx": x * x, "syy": y * y,
        })
        sums = pairs[item != other].groupby(["item_a", "item_b"], as_index=False, sort=False).sum()
        yield pa.RecordBatch.from_pandas(sums, preserve_index=False)


def _summed_table(added: DataFrame, keys: list[str], path: str, checkpoint: str) -> DataFrame:
    """Add up a stream of sums by key; returns the current table.

    Each batch writes the whole table to a folder of its own, named by the batch's number. A
    batch repeated after a stop starts again from the table before it, so nothing counts twice.
    The two newest tables are kept; of older ones, those that this run wrote are removed.
    """
    spark = added.sparkSession
    sums = [F.sum(name).alias(name) for name in added.columns if name not in keys]
    written = []

    def newest(before: float = math.inf) -> DataFrame:
        done = [folder.rsplit("/", 1)[0] for folder in glob_paths(spark, f"{path}/*/_SUCCESS")]
        numbers = {int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in done}
        last = max((n for n in numbers if n < before), default=None)
        return spark.createDataFrame([], added.schema) if last is None else spark.read.schema(added.schema).parquet(numbers[last])

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/{batch_id}-{uuid.uuid4().hex}"
        newest(batch_id).unionByName(batch).groupBy(*keys).agg(*sums).write.parquet(folder)
        written.append(folder)
        if len(written) > 2:
            remove_dir(spark, written.pop(0))

    query = added.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return newest()


# --- daily counts with a watermark ----------------------------------------------------

DAY_SECONDS = 86400


def daily_item_counts(
    spark: SparkSession, source: str, delay_days: int = 2, state_dir: str | None = None, **opts
) -> DataFrame:
    """Ratings per item per UTC day of rated_at, dropping rows that arrive too late.

    Rows of one ``loaded_at`` form one delivery. The watermark before a delivery is the
    greatest rated_at of all earlier deliveries minus ``delay_days``; a row whose day window
    ends at or before it is dropped. Counts are kept by delivery, day and item, so the result
    does not depend on how deliveries fall into batches. The watermarks come from a running
    maximum over the deliveries, one row for each load hour.

    Windows that the watermark has passed are appended to ``<state_dir>/emitted``, each once.
    Returns every window with a kept row: emitted ones and those still open.
    """
    state_dir = state_dir or fresh_work_dir(spark, "stream_daily_item_counts")
    delay = delay_days * DAY_SECONDS
    rated = F.unix_timestamp("rated_at")
    rows = file_stream(spark, source, "ratings", **opts).select(
        "loaded_at", (F.floor(rated / DAY_SECONDS) * DAY_SECONDS).alias("day"), "item_id", rated.alias("t")
    )
    aggs = [F.count(F.lit(1)).alias("n"), F.max("t").alias("latest")]
    kept = running_aggregate(rows, ["loaded_at", "day", "item_id"], aggs, "n: bigint, latest: bigint", state_dir)
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = kept.groupBy("loaded_at").agg(F.max("latest").alias("latest")).select(
        "loaded_at", (F.max("latest").over(earlier) - F.lit(delay)).alias("watermark")
    )
    end = F.col("day") + F.lit(DAY_SECONDS)
    in_time = kept.join(marks, "loaded_at").filter(F.col("day").isNotNull() & (F.col("watermark").isNull() | (end > F.col("watermark"))))
    counts = in_time.groupBy("day", "item_id").agg(F.sum("n").alias("n"))
    # More rows of the newest delivery may still come, so windows close by the deliveries before it.
    passed = marks.agg(F.max("watermark")).first()[0]
    if passed is not None:
        emitted = f"{state_dir}/emitted"
        closed = counts.filter(end <= F.lit(passed))
        if path_exists(spark, emitted):
            closed = closed.join(spark.read.schema(counts.schema).parquet(emitted), ["day", "item_id"], "left_anti")
        closed.write.mode("append").parquet(emitted)
    return counts.select(F.timestamp_seconds("day").alias("window_start"), "item_id", "n")
