"""Small helpers for DataFrames and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import fresh_work_dir

# Texts are handled in slices of about this many characters, which bounds a task's memory
# whatever the lengths in an Arrow batch. One text is never cut.
SLICE_CHARS = 500_000


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``id`` and ``text`` (null read as empty), whatever else ``df`` holds."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keep_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose id is (``left_semi``) or is not (``left_anti``) in the one-column ``ids``."""
    key = free_name(df, "wanted_id")
    return df.join(ids.toDF(key), F.col(id_col) == F.col(key), how)


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a re-computation.
    """
    path = fresh_work_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of consecutive rows, about ``SLICE_CHARS`` characters at a time."""
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        start, size = 0, 0
        held: list[str] = []
        for row, text in enumerate(column):
            held.append(text.as_py())
            size += len(held[-1])
            if size >= SLICE_CHARS:
                yield ids.slice(start, row + 1 - start), held
                start, size, held = row + 1, 0, []
        if held:
            yield ids.slice(start), held


def field_type(df: DataFrame, column: str) -> str:
    """The DDL name of a column's type."""
    return df.schema[column].dataType.simpleString()


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
