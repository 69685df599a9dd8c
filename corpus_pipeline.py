"""Turns raw documents into packed training sequences, stage by stage.

``run`` writes each stage's result in the shared checkpoint folder and reads it back as the
next one's input. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm import decontaminate, jobs, line_dedup, ngram_join, packing, quality
from kestrel.llm.frames import keep_ids, written

ROW = "row_number_"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for each row, as rows may have no id or share one."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline_numbered")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts, each row by its own text."""
    rows = numbered(docs)
    labels = jobs.table(spark, sf_dir, "labels").filter(~jobs.held_out(F.col("doc_id"))).select("doc_id", "quality")
    scores = quality.quality_scores(rows, rows.select("doc_id", ROW).join(labels, "doc_id"), id_col=ROW)
    return keep_ids(rows, scores.filter(F.col("score") >= jobs.ACCEPTED_SCORE).select(ROW), ROW).drop(ROW)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; documents of which nothing is left go."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.char_length("text")))
    return left.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates; one without an id comes last."""
    rows = numbered(docs)
    groups = ngram_join.similar_documents(rows, id_col=ROW).join(rows.select("doc_id", ROW), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    return keep_ids(rows, groups.groupBy("component_id").agg(first.alias(ROW)).select(ROW), ROW).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_passages(docs, jobs.table(spark, sf_dir, "benchmark"))
    return keep_ids(docs, leaks.select("doc_id"), how="left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
