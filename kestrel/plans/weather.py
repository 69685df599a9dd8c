"""Jobs over weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import tabular
from kestrel.sources import read_table

_TEMP_F = "(value * CAST(0.1 AS DOUBLE) * CAST(1.8 AS DOUBLE) + CAST(32.0 AS DOUBLE))"

MIN_TEMPERATURES_SQL = f"""
SELECT station_id, min({_TEMP_F}) AS temp_f,
       CAST(CAST(min({_TEMP_F}) AS DECIMAL(38,2)) AS VARCHAR) || 'F' AS display
FROM readings
WHERE contains(element, 'TMIN') AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
"""

MAX_TEMPERATURES_SQL = f"""
SELECT station_id, max({_TEMP_F}) AS temp_f,
       CAST(CAST(max({_TEMP_F}) AS DECIMAL(38,2)) AS VARCHAR) || 'F' AS display
FROM readings
WHERE contains(element, 'TMAX') AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
"""

TEMPERATURE_EXTREMES_SQL = f"""
SELECT station_id,
       min(CASE WHEN contains(element, 'TMIN') THEN {_TEMP_F} END) AS min_temp_f,
       max(CASE WHEN contains(element, 'TMAX') THEN {_TEMP_F} END) AS max_temp_f
FROM readings
WHERE (contains(element, 'TMIN') OR contains(element, 'TMAX'))
  AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
"""


def min_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Lowest TMIN per station in Fahrenheit, with a display string."""
    return tabular.station_extreme(read_table(spark, root, "readings"), "TMIN", lowest=True)


def max_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Highest TMAX per station in Fahrenheit, with a display string."""
    return tabular.station_extreme(read_table(spark, root, "readings"), "TMAX", lowest=False)


def temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Both extremes per station in one aggregation."""
    return tabular.temperature_extremes(read_table(spark, root, "readings"))


CLIMATE_REPORT_SQL = """
WITH d AS (
  SELECT station_id, obs_date, max(value) FILTER (contains(element, 'TMAX')) AS high,
         min(value) FILTER (contains(element, 'TMIN')) AS low, max(value) FILTER (contains(element, 'PRCP')) AS rain
  FROM readings WHERE value IS NOT NULL AND NOT isnan(value) AND value <> -9999 AND coalesce(q_flag, '') = ''
  GROUP BY station_id, obs_date
)
SELECT station_id, date_trunc('month', obs_date)::DATE AS month, avg(high * 0.1 * 1.8 + 32.0) AS avg_high_f,
       avg(low * 0.1 * 1.8 + 32.0) AS avg_low_f, sum(rain) * 0.1 AS rain_mm
FROM d WHERE coalesce(high, low, rain) IS NOT NULL GROUP BY ALL
"""


def climate_report(spark: SparkSession, root: str) -> DataFrame:
    """Average high, average low and rainfall of every station and month."""
    return tabular.climate_report(read_table(spark, root, "readings"))
