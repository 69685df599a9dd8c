"""Reproducible keyed randomness."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def keyed_unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and ``key``.

    It is the first 8 hexadecimal digits of MD5 of the text ``"<seed>:<key>"``, read
    as an unsigned 32-bit integer and divided by 2^32. Unlike ``randomSplit`` the
    result does not depend on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
