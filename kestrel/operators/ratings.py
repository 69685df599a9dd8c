"""Ratings statistics: histogram, popularity, top items and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from kestrel.functions.names import last_line_name
from kestrel.functions.text import ascii_only, drop_replacement_chars


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (NULL its own row), ordered by rating, NULL first."""
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per item (not distinct users)."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def items_by_popularity(ratings: DataFrame) -> DataFrame:
    """Every rated item, least rated first, ties by item id."""
    return item_popularity(ratings).orderBy("n", "item_id")


def item_names(titles: DataFrame, clean: str = "ascii") -> DataFrame:
    """Item id to name, the line with the greatest line_no winning.

    ``clean`` is ``"ascii"`` (delete every non-ASCII character), ``"replacement"``
    (delete only U+FFFD replacement characters) or ``"none"``.
    """
    names = last_line_name(titles.select("item_id", "name", "line_no"), "item_id")
    if clean == "ascii":
        return names.withColumn("name", ascii_only(F.col("name")))
    if clean == "replacement":
        return names.withColumn("name", drop_replacement_chars(F.col("name")))
    return names


def attach_names(df: DataFrame, names: DataFrame, key: str = "item_id") -> DataFrame:
    """Left join a name lookup, keeping rows without a name.

    The lookup is first cut down to the keys present in ``df`` with a semi join, and
    the join strategy is left to the planner: AQE switches to a broadcast once it has
    measured a side below the broadcast threshold, and keeps a shuffle join otherwise.
    """
    return df.join(names, key, "left")


def names_for(keys: DataFrame, titles: DataFrame, key: str = "item_id", clean: str = "ascii") -> DataFrame:
    """The name lookup restricted to ``keys`` before it is aggregated."""
    lines = titles.join(keys.select(key).distinct(), key, "left_semi")
    return item_names(lines, clean)


def popular_items_named(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    counts = item_popularity(ratings)
    names = item_names(titles, clean="replacement")
    return (
        counts.join(names, "item_id", "left")
        .select("item_id", "name", "n")
        .orderBy("n", "item_id")
    )


def top_items(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the most rating rows, with ASCII names, most rated first.

    The top-k runs as a bounded partial top-k per partition; the k winners (a side of
    at most k rows) are broadcast to pick their catalogue lines before aggregation.
    """
    top = item_popularity(ratings).orderBy(F.desc("n"), F.asc("item_id")).limit(k)
    lines = titles.join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
    names = item_names(lines, clean="ascii")
    return (
        top.join(names, "item_id", "left")
        .select("item_id", "name", "n")
        .orderBy(F.desc("n"), F.asc("item_id"))
    )


def user_ratings(ratings: DataFrame, titles: DataFrame, user_id: int) -> DataFrame:
    """One user's rating rows with ASCII item names (rows kept as they are)."""
    mine = ratings.filter(F.col("user_id") == F.lit(user_id))
    names = names_for(mine, titles)
    return attach_names(mine, names).select("item_id", "name", "rating", "rated_at")


def best_rated_by_genre(ratings: DataFrame, titles: DataFrame, min_support: int = 50, k: int = 10) -> DataFrame:
    """(genre, rank, item_id, name, avg_rating, n): each genre's ``k`` best-rated items with more than ``min_support`` ratings.

    Ratings outside 1 to 5 do not count. Names and genres come from an item's last catalogue line.
    """
    rated = ratings.filter(F.col("rating").between(1, 5)).groupBy("item_id").agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))
    lines = titles.groupBy("item_id").agg(F.max_by(F.struct("name", "genres"), "line_no").alias("line"))
    genre = F.explode(F.array_distinct("line.genres")).alias("genre")
    listed = rated.filter(F.col("n") > min_support).join(lines, "item_id").select(genre, "item_id", "line.name", "avg_rating", "n")
    order = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.desc("n"), "item_id")
    top = listed.filter(F.col("genre").isNotNull()).withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return top.select("genre", "rank", "item_id", ascii_only(F.col("name")).alias("name"), "avg_rating", "n")


def user_retention(ratings: DataFrame) -> DataFrame:
    """(cohort, months_later, n_users, share): of the users who began in a month, how many rate in each later month.

    Months are those of ``rated_at`` in UTC, whatever the session's time zone.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_timestamp("rated_at") / 86400).cast("int"))
    active = ratings.filter(F.col("rated_at").isNotNull()).select("user_id", F.trunc(day, "month").alias("month")).distinct()
    joined = active.join(active.groupBy("user_id").agg(F.min("month").alias("cohort")), "user_id")
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = joined.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone of a cohort is active in its own month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "n_users", (F.col("n_users") / everyone).alias("share"))
