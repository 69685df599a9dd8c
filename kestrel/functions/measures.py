"""Unit conversion and display formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Weather readings mark a missing observation with this value.
MISSING_READING = -9999.0


def tenths_celsius_to_fahrenheit(col: Column) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, evaluated as value * 0.1 * 1.8 + 32.0."""
    return col * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def two_decimals(col: Column, prefix: str = "", suffix: str = "") -> Column:
    """Round half up to two decimals and print exactly two decimals, with a unit."""
    text = col.cast("decimal(38,2)").cast("string")
    return F.concat(F.lit(prefix), text, F.lit(suffix))
