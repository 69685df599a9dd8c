"""Writes documents as files of coded token ids, and reads them back.

The files are Parquet, written by Spark's own committer, so a lost executor leaves no
half-written data. A row is a run of whole documents in ascending id order: their ids and
lengths, and their tokens as coded blocks (``id_coder``), each readable on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kestrel.llm.frames import field_type, slices, texts
from kestrel.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from kestrel.llm.tokens import encoder, with_end


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every text's token ids and ``end_id`` to ``path``, in ascending id order.

    An empty or null text is ``end_id`` alone. Rows with one id follow each other by text;
    null ids come first. An empty table writes files without rows.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        rows, lengths, runs = [], [], []

        def run() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            blocks = [encode_block(ids[k : k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
            row = [[part], [before], [len(ids)], [pa.concat_arrays(rows).to_pylist()], [lengths], [blocks]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, types, strict=True)],
                names=["part", "before", "n_ids", "docs", "lengths", "blocks"],
            )

        types = None
        for row_ids, held in slices(batches):
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(row_ids.type), pa.list_(pa.int64()), pa.list_(pa.binary())]
            ids, bounds = with_end(*encoder(tokenizer).encode(held), end_id)
            rows.append(row_ids)
            lengths += np.diff(bounds).tolist()
            runs.append(ids)
            if sum(map(len, runs)) >= BLOCK_IDS * 3 // 4:
                yield run()
                before += sum(map(len, runs))
                rows, lengths, runs = [], [], []
        if runs:
            yield run()

    source = texts(df, id_col, text_col)
    schema = (
        f"part int, before bigint, n_ids bigint, docs array<{field_type(source, 'id')}>, lengths array<bigint>, "
        "blocks array<binary>"
    )
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(coded, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id column, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it. ``ids`` holds little-endian
    unsigned 32-bit integers. A damaged block raises an error.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                part, before, docs, lengths, blocks = (column[k] for column in batch.columns)
                ids = np.concatenate([decode_block(b.as_py()) for b in blocks.values])
                ends = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                cuts = pa.py_buffer((ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(docs), part.as_py(), np.int32)),
                        docs.values,
                        pa.array(before.as_py() + ends[:-1], pa.int64()),
                        lengths.values,
                        pa.Array.from_buffers(pa.binary(), len(docs), [None, cuts, pa.py_buffer(ids)]),
                    ],
                    names=["part", id_col, "before", "n_tokens", "ids"],
                )

    files = spark.read.parquet(path)
    # One row for each written partition, so the table to broadcast is bounded by their number.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    kind = files.schema["docs"].dataType.elementType.simpleString()
    rows = files.select("part", "before", "docs", "lengths", "blocks").mapInArrow(
        decoded, f"part int, `{id_col}` {kind}, before bigint, n_tokens bigint, ids binary"
    )
    return rows.join(F.broadcast(offsets), "part").select(
        id_col, (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
