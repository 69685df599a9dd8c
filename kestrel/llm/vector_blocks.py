"""A set of query vectors against all vectors, block by block.

Rows are dealt evenly into blocks, whatever their values, so no label, bucket or group of
copies can fill a task. Every pair of a query block and a row block is one task, which returns
only its best rows for each query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Rows and queries of one task; at 1,000 components about 0.5 and 0.1 GB as numbers.
ROWS = 65_536
QUERIES = 16_384


def finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~bad


def usual_length(vectors: DataFrame, vector: str) -> tuple[int, int]:
    """The commonest number of components (of equally common ones the smallest), and how many rows have it."""
    counts = vectors.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    first = counts.filter(F.col("size") > 0).orderBy(F.desc("n"), "size").first()
    return (first["size"], first["n"]) if first else (0, 0)


def search_blocks(
    queries: DataFrame, n_queries: int, rows: DataFrame, n_rows: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """The union of ``search(query block, row block)`` over all pairs of blocks."""
    row_blocks = max(queries.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS))
    query_blocks = max(1, -(-n_queries // QUERIES))

    def dealt(df: DataFrame, blocks: int, own: str, other: str, others: int) -> DataFrame:
        numbered = df.withColumn(own, F.pmod(F.monotonically_increasing_id(), F.lit(blocks)))
        return numbered.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(queries, query_blocks, "query_block", "row_block", row_blocks)
    right = dealt(rows, row_blocks, "row_block", "query_block", query_blocks)
    keys = ["query_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def matrix(table: pa.Table, column: str, kind: type = np.float64) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    lists = table[column].combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1).astype(kind, copy=False)
