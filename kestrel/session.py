"""Session-level helpers: where shared working state lives.

Jobs that cut lineage or keep resumable state write into the folder named by the
``spark.checkpoint.dir`` setting (or ``SparkContext.setCheckpointDir``). On a cluster
this is a shared file system, so the state survives executor loss and driver restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is configured."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path, "
            "or call SparkContext.setCheckpointDir"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder reserved for this library's state."""
    return "/".join([checkpoint_root(spark), "kestrel", *parts])


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    Cuts the lineage like a checkpoint, but later passes read only the columns, and with
    ``partition_by`` only the folders, that they need.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few driver-side rows, built from literals inside the JVM.

    ``schema`` is a DDL string such as ``"id bigint, name string"``. Used for one-row
    results and run parameters; nothing is shipped through a Python worker.
    """
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields, strict=True)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
