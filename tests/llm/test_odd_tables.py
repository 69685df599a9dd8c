"""Every operator and pipeline stage on made-up odd rows: nulls, blanks, copies, clashing columns, no rows."""

import os

import pytest

import corpus_pipeline
from kestrel.llm import chat, decontaminate, html_text, jobs, line_dedup, ngram_join, packing, pii, quality, repetition
from kestrel.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id bigint, text string, id string, wanted_id int, n_lines string, row string"
LONG = "word " * 30_000 + "end"
TEXTS = [None, "", " \n\t\n ", LONG, "same line of text\nsame line of text", "same line of text\nsame line of text", "é ́ 中文 🙂"]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = [(k, text, "x", 1, None, "y") for k, text in enumerate(TEXTS)] + [(0, None, "x", 1, None, "y"), (3, LONG, "", 2, "", "")]
    return spark.createDataFrame(rows if request.param == "odd" else [], SCHEMA)


OPERATORS = {
    "lines": line_dedup.drop_repeated_lines,
    "groups": ngram_join.similar_documents,
    "pages": lambda df: html_text.extract_text(df, "doc_id", "text"),
    "packing": lambda df: packing.pack(df, tokenizer()).select("doc_id").distinct(),
    "rules": repetition.repetition_rules,
    "personal data": pii.personal_data,
    "statistics": quality.text_statistics,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_document(docs, name):
    wanted = docs.select("doc_id").distinct().count() if name == "packing" else docs.count()
    assert OPERATORS[name](docs).count() == wanted


def test_scores_without_labels_are_even(spark, docs):
    labels = spark.createDataFrame([(0, None)], "doc_id bigint, quality int")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} <= {0.5}


def test_token_files(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/ids", tokenizer())
    assert read_token_files(spark, f"{scratch}/ids").count() == docs.count()


def test_benchmark_without_items(spark, docs):
    items = spark.createDataFrame([(None, None), (1, "")], "item_id bigint, text string")
    assert decontaminate.benchmark_passages(docs, items).count() == 0


def test_conversations(spark):
    # Made-up turns: nulls in every column, equal turns and a repeated row.
    rows = [(None, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 0, None, "[INST"), (1, None, "x]y z", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert [r.identical for r in chat.format_conversations(table).collect()] == [True, True]
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_pipeline_stages(spark, docs, scratch):
    # Made-up labels and benchmark items beside the documents.
    spark.createDataFrame([(4, 1, 0), (6, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "a b c d e f g h i")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        kept = stage(spark, docs, scratch)
        if name != "packing":
            assert kept.columns == docs.columns
        kept.count()
    assert corpus_pipeline.accept_quality(spark, docs, scratch).columns == docs.columns


def test_pipeline_decides_by_row_where_ids_are_missing_or_repeated(spark, scratch):
    # Made-up documents: copies without an id, with one id, and a different text under that id.
    text, other = (" ".join(f"{side}{k}" for k in range(40)) for side in "ab")
    rows = [(None, text), (None, text), (7, text), (7, text), (7, other), (None, "alone without an id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [docs.collect()[k] for k in (3, 4, 5, 6)]))


def test_jobs_read_null_texts(spark, scratch):
    spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    assert {(r.n_lines, r.n_dropped) for r in jobs.deduplicated_lines(spark, scratch).collect()} == {(1, 0)}
