"""Keyed statistics over people, weather readings and purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.functions.measures import MISSING_READING, tenths_celsius_to_fahrenheit, two_decimals


# --- people -------------------------------------------------------------------------

def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Mean ``num_friends`` per age; NULL counts are skipped, repeated rows weigh twice."""
    return people.groupBy("age").agg(F.avg("num_friends").alias("avg_friends"))


def count_by_age(people: DataFrame) -> DataFrame:
    """People per age, ordered by age."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy("age")


def filter_age_range(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """Rows with ``lo <= age <= hi``."""
    return people.filter(F.col("age").between(lo, hi))


def select_age_range_sql(people: DataFrame, view: str = "people", lo: int = 13, hi: int = 19) -> DataFrame:
    """Register ``people`` as a temporary view and select an age band with SQL text."""
    people.createOrReplaceTempView(view)
    query = (
        f"SELECT person_id, name, age, num_friends FROM {view} "
        "WHERE age BETWEEN :lo AND :hi"
    )
    return people.sparkSession.sql(query, args={"lo": lo, "hi": hi})


def approx_median_by_key(
    df: DataFrame, key: str, value: str, accuracy: int = 10000, out: str = "median_est"
) -> DataFrame:
    """Approximate median per key with rank error at most ``n / accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot key is
    combined map-side and never collected into one task.
    """
    kept = df.filter(F.col(value).isNotNull())
    return kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias(out),
    )


# --- weather ------------------------------------------------------------------------

def valid_readings(readings: DataFrame) -> DataFrame:
    """Drop NULL values and the missing-value marker."""
    return readings.filter(F.col("value").isNotNull() & (F.col("value") != F.lit(MISSING_READING)))


def filter_element(readings: DataFrame, needle: str) -> DataFrame:
    """Rows whose element contains ``needle`` (case-sensitive substring)."""
    return readings.filter(F.col("element").contains(needle))


def with_fahrenheit(readings: DataFrame) -> DataFrame:
    return readings.withColumn("temp_f", tenths_celsius_to_fahrenheit(F.col("value")))


def station_extreme(readings: DataFrame, element: str, lowest: bool) -> DataFrame:
    """Per station, the least (or greatest) Fahrenheit temperature of an element, with display."""
    kept = with_fahrenheit(filter_element(valid_readings(readings), element))
    agg = F.min("temp_f") if lowest else F.max("temp_f")
    return (
        kept.groupBy("station_id")
        .agg(agg.alias("temp_f"))
        .withColumn("display", two_decimals(F.col("temp_f"), suffix="F"))
    )


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """Per station, lowest TMIN and highest TMAX in Fahrenheit, in one aggregation."""
    is_min = F.col("element").contains("TMIN")
    is_max = F.col("element").contains("TMAX")
    kept = with_fahrenheit(valid_readings(readings).filter(is_min | is_max))
    return kept.groupBy("station_id").agg(
        F.min(F.when(is_min, F.col("temp_f"))).alias("min_temp_f"),
        F.max(F.when(is_max, F.col("temp_f"))).alias("max_temp_f"),
    )


def climate_report(readings: DataFrame) -> DataFrame:
    """(station_id, month, avg_high_f, avg_low_f, rain_mm) from readings that passed their quality check.

    A day's high is its greatest TMAX, its low the least TMIN, its rain the greatest PRCP, so
    repeated readings change nothing. A month averages its daily highs and lows and adds up its rain.
    """
    good = valid_readings(readings).filter(~F.isnan("value") & (F.coalesce("q_flag", F.lit("")) == ""))

    def of(element: str) -> Column:
        return F.when(F.col("element").contains(element), F.col("value"))

    daily = good.groupBy("station_id", "obs_date").agg(
        F.max(of("TMAX")).alias("high"), F.min(of("TMIN")).alias("low"), F.max(of("PRCP")).alias("rain")
    )
    some = F.coalesce("high", "low", "rain").isNotNull()
    return daily.filter(some).groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.avg(tenths_celsius_to_fahrenheit(F.col("high"))).alias("avg_high_f"),
        F.avg(tenths_celsius_to_fahrenheit(F.col("low"))).alias("avg_low_f"),
        (F.sum("rain") * 0.1).alias("rain_mm"),
    )


# --- purchases ----------------------------------------------------------------------

def customer_totals(purchases: DataFrame) -> DataFrame:
    """Exact decimal spend per customer; NULL when every price is NULL."""
    return purchases.groupBy("customer_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("total")
    )


def customers_by_spend(purchases: DataFrame) -> DataFrame:
    """Customers ordered by total ascending (NULL first), then id."""
    return customer_totals(purchases).orderBy(
        F.col("total").asc_nulls_first(), F.col("customer_id").asc()
    )
