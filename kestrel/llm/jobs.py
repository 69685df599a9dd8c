"""The operators applied to a folder of tables, each reporting a digest of its output.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole and returns one
row per document, page, piece or match. Tokenizer files come from the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm import decontaminate, html_text, line_dedup, nearest, ngram_join, packing, pii, quality, repetition, token_files
from kestrel.session import fresh_work_dir
from kestrel.sources.readers import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, lines dropped as copies, and a hash of the text that stays."""
    docs = line_dedup.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as coded token files; position, length and checksum of each as read back."""
    path = fresh_work_dir(spark, "token_files")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of at least 0.9 of their three-word runs."""
    return ngram_join.similar_documents(table(spark, root, "documents"), words=3, percent=90)


def self_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Counts, repeated text and the verdict of the quality rules for every document."""
    return repetition.repetition_rules(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the number of changed words."""
    return decontaminate.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


# A document is accepted from this score on.
ACCEPTED_SCORE = 0.7


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A quality score and verdict for every document, learnt without the held-out quarter's labels."""
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    scores = quality.quality_scores(table(spark, root, "documents"), labels)
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )


def visible_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The text that a reader of each page sees, laid out as on the page."""
    return html_text.extract_text(table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a hash of the pattern finds, and all spans."""
    found = pii.personal_data(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def place(span: Column) -> Column:
        kinds = F.array(*[F.lit(kind) for kind in pii.KINDS])
        return F.struct(F.array_position(kinds, span.kind).alias("order"), span.start.alias("start"), span.alias("span"))

    together = F.transform(F.array_sort(F.transform(F.concat("base", "added"), place)), lambda s: s.span)
    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(counted, pii.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(together).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all others."""
    vectors = table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
