"""Declared schemas of the input tables. Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TITLES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("released", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("line_no", T.LongType()),
])

RATING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("num_friends", T.LongType()),
])

READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("price", T.DecimalType(18, 2)),
])

BOOK_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ADJACENCY = T.StructType([
    T.StructField("vertex_id", T.LongType()),
    T.StructField("neighbors", T.ArrayType(T.LongType())),
    T.StructField("line_no", T.LongType()),
])

VERTEX_NAMES = T.StructType([
    T.StructField("vertex_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "titles": TITLES,
    "rating_lines": RATING_LINES,
    "people": PEOPLE,
    "readings": READINGS,
    "purchases": PURCHASES,
    "book_lines": BOOK_LINES,
    "adjacency": ADJACENCY,
    "vertex_names": VERTEX_NAMES,
    "points": POINTS,
}
