"""Declared-schema table readers.

Tables are Parquet datasets named ``<root>/<name>.parquet``. The root may be any
Hadoop-compatible URI (a local folder, ``hdfs://`` or ``s3a://``). Readers pass the
declared schema, so no inference job runs and only the columns a query uses are
read: Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dataset at an explicit path with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
