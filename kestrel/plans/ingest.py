"""Loads delivered text files of every kind into typed tables and counts what was kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.session import fresh_work_dir, small_table
from kestrel.sources import read_table
from kestrel.sources.rating_lines import write_parsed_lines
from kestrel.sources.readers import table_path

LINES_SCHEMA = "file_name string, line_no bigint, value string"
_INTEGER = r"^ *[+-]?[0-9]+ *$"
_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"

# Per kind of file: the typed columns as (field number from 0, name, type). A field of a numeric type
# marked with * must be there and parse; so must a text field marked with * be there.
FORMATS = {
    "catalogue": [(0, "item_id", "bigint*"), (1, "name", "string*")],
    "people": [(0, "person_id", "bigint*"), (1, "name", "string*"), (2, "age", "bigint*"), (3, "num_friends", "bigint*")],
    "weather": [(0, "station_id", "string"), (1, "obs_day", "string"), (2, "element", "string"), (3, "value", "double*")],
    "purchases": [(0, "customer_id", "bigint*"), (1, "item_id", "bigint*"), (2, "price", "decimal(18,2)*")],
    "vertex_names": [(0, "vertex_id", "bigint*"), (1, "name", "string*")],
    "points": [(0, "label", "double*"), (1, "x", "double*")],
}


def _fields(kind: str) -> Column:
    value = F.regexp_replace("value", r"\r\z", "")
    if kind == "catalogue":
        return F.when(F.col("file_name").endswith(".item"), F.split(value, r"\|", -1)).otherwise(F.split(value, "::", -1))
    return F.split(value, '"' if kind == "vertex_names" else ",", -1)


def typed_lines(lines: DataFrame, kind: str) -> DataFrame:
    """The well-formed ``lines`` of one kind of file as typed rows with their ``line_no``."""
    if kind == "book":
        return lines.select("line_no", F.regexp_replace("value", r"\r\z", "").alias("value"))
    if kind == "adjacency":
        ids = lines.select("line_no", F.split(F.trim(F.regexp_replace("value", r"\r\z", "")), " +").alias("ids"))
        whole = ids.filter(F.forall("ids", lambda x: x.rlike(_INTEGER)))
        numbers = F.transform("ids", lambda x: x.try_cast("bigint"))
        return whole.select("line_no", numbers[0].alias("vertex_id"), F.slice(numbers, 2, F.size(numbers)).alias("neighbors"))
    kept, columns = F.lit(True), [F.col("line_no")]
    for number, name, wanted in FORMATS[kind]:
        field, dtype = F.get("fields", F.lit(number)), wanted.rstrip("*")
        if wanted.endswith("*"):
            pattern = {"string": None, "bigint": _INTEGER}.get(dtype, _NUMBER)
            kept &= field.isNotNull() if pattern is None else F.coalesce(field.rlike(pattern), F.lit(False))
        columns.append((field if dtype == "string" else F.trim(field).try_cast(dtype)).alias(name))
    return lines.select("line_no", _fields(kind).alias("fields")).filter(kept).select(*columns)


def text_tables_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write every kind of delivered file as a typed table; report ``rows_read`` and ``rows_kept`` of each.

    The kind is the part of the file name before its last ``-``. Each table lies in ``<out_path>/<kind>``.
    """
    out_path = out_path or fresh_work_dir(spark, "text_tables")
    kind = F.regexp_extract("file_name", r"([^/]*)-[^/]*$", 1)
    raw = spark.read.schema(LINES_SCHEMA).parquet(table_path(root, "raw_text_files")).withColumn("table_name", kind)
    rating_lines = read_table(spark, root, "rating_lines")
    read = raw.select("table_name").union(rating_lines.select(F.lit("ratings")))
    names = [*FORMATS, "adjacency", "book"]
    good, _ = write_parsed_lines(rating_lines, f"{out_path}/ratings")
    kept = spark.read.schema("line_no bigint").parquet(good).select(F.lit("ratings").alias("table_name"))
    for name in names:
        typed_lines(raw.filter(F.col("table_name") == name), name).write.parquet(f"{out_path}/{name}")
        table = spark.read.schema("line_no bigint").parquet(f"{out_path}/{name}")
        kept = kept.union(table.select(F.lit(name)))
    counts = [df.groupBy("table_name").agg(F.count(F.lit(1)).alias(c)) for df, c in ((read, "rows_read"), (kept, "rows_kept"))]
    listed = small_table(spark, [(name,) for name in [*names, "ratings"]], "table_name string")
    return listed.join(counts[0], "table_name", "left").join(counts[1], "table_name", "left").fillna(0)
