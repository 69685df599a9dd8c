"""Readers for the plain-text file formats the jobs' tables come from.

Each reader scans text files (a file, a folder or a glob, on any Hadoop-compatible file
system) and returns the typed table the jobs consume, with the declared schema of
:mod:`kestrel.sources.schemas`. Parsing is a projection over the scan: splits, casts
and regular expressions run in whole-stage code generation, with no Python per row.

Line numbers come without a global sort. The scan tags each line with its file, the
start of its file split and ``monotonically_increasing_id()``; within one split the id
grows by one per line. One small aggregate (a row per file split) gives each split's
first id and line count; a running sum over that small table gives each split's first
line number, joined back to the lines. The split table is counted and broadcast when it
has at most :data:`SPLITS_BROADCAST_ROWS` rows, so the lines are not shuffled. ``line_no`` is 1-based and counts lines across all files read, in
file-path order, so it is unique over the read and orders the lines of each file.

Fields are cast with ANSI casts: a malformed field fails the query that reads it, and
fields past the ones a format defines are ignored. Blank lines are skipped, except by
:func:`read_lines` and :func:`read_book`, which keep every line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kestrel.functions.text import RAW_TOKEN_PATTERN, drop_replacement_chars
from kestrel.sources.readers import table_path
from kestrel.sources.rating_lines import epoch_time
from kestrel.sources.schemas import SCHEMAS

# Genre names of the pipe-separated item catalogue, in the order of its 19 genre flags.
PIPE_CATALOGUE_GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery",
    "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# Fields of one line, by the separators the formats use.
WHITESPACE = "whitespace"

# A split table (one row per file split) with at most this many rows is broadcast to
# the lines; a million splits cover over 100 TB of text at 128 MB per split.
SPLITS_BROADCAST_ROWS = 1_000_000


def _tagged_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def _plain_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        "value", F.col("_metadata.file_modification_time").alias("_modified")
    )


def _numbered(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines with ``file_name``, ``line_no``, ``value`` and the file's modification time."""
    lines = _tagged_lines(spark, path)
    split_key = ["file_name", "_block"]
    splits = lines.groupBy(*split_key).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.orderBy(*split_key).rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        *split_key, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    starts = starts.persist()
    if starts.count() <= SPLITS_BROADCAST_ROWS:
        starts = F.broadcast(starts)
    return lines.join(starts, split_key).select(
        "file_name", line_no.alias("line_no"), "value", "_modified"
    )


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line as ``(file_name, line_no, value)``, the shape of raw rating lines.

    Line ends are ``\\n``, ``\\r\\n`` or ``\\r`` and are not part of ``value``.
    """
    return _numbered(spark, path).select("file_name", "line_no", "value")


def _fields(value: Column, sep: str) -> Column:
    """Split a line: on runs of whitespace (leading and trailing ignored) or a literal."""
    if sep == WHITESPACE:
        return F.regexp_extract_all(value, F.lit(RAW_TOKEN_PATTERN), 0)
    return F.split(value, _literal(sep), -1)


def _literal(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def _nonblank(df: DataFrame) -> DataFrame:
    return df.filter(F.trim(F.col("value")) != F.lit(""))


def _blank_to_null(col: Column) -> Column:
    return F.when(F.trim(col) != F.lit(""), col)


def read_ratings(spark: SparkSession, path: str | Sequence[str], sep: str = WHITESPACE) -> DataFrame:
    """Ratings lines ``user item rating [epoch_seconds]`` as the ratings table.

    ``sep`` is ``"whitespace"`` (runs of spaces or tabs) or a literal such as ``"::"``.
    A missing time gives a NULL ``rated_at``; ``loaded_at`` is the file's modification
    time, when the file was delivered.
    """
    lines = _nonblank(_plain_lines(spark, path))
    f = _fields(F.col("value"), sep)
    return lines.select(
        F.trim(F.get(f, 0)).cast("long").alias("user_id"),
        F.trim(F.get(f, 1)).cast("long").alias("item_id"),
        F.trim(F.get(f, 2)).cast("double").alias("rating"),
        epoch_time(F.trim(F.get(f, 3))).alias("rated_at"),
        F.col("_modified").alias("loaded_at"),
    )


def read_titles(spark: SparkSession, path: str | Sequence[str], sep: str = "|") -> DataFrame:
    """Item catalogue lines as the titles table, undecodable bytes dropped from names.

    Two layouts are understood. With ``sep="|"``: ``id|name|release date|video
    release|url|`` then one 0/1 flag per genre of :data:`PIPE_CATALOGUE_GENRES`. With
    any other separator (``"::"``): ``id<sep>name<sep>genre|genre|...``. Missing
    fields give NULL (empty genres). A repeated id keeps every line; name lookups
    choose by ``line_no``.
    """
    lines = _nonblank(_numbered(spark, path))
    f = _fields(F.col("value"), sep)
    name = drop_replacement_chars(F.get(f, 1))
    if sep == "|":
        flags = F.slice(f, 6, len(PIPE_CATALOGUE_GENRES))
        genre_names = F.array(*[F.lit(g) for g in PIPE_CATALOGUE_GENRES])
        picked = F.transform(
            genre_names, lambda g, i: F.when(F.trim(F.get(flags, i)) == F.lit("1"), g)
        )
        genres = F.filter(picked, lambda g: g.isNotNull())
        released = F.try_to_date(_blank_to_null(F.get(f, 2)), "dd-MMM-yyyy")
        url = _blank_to_null(F.get(f, 4))
    else:
        raw = _blank_to_null(F.get(f, 2))
        genres = F.coalesce(F.split(raw, r"\|"), F.array().cast("array<string>"))
        released = F.lit(None).cast("date")
        url = F.lit(None).cast("string")
    return lines.select(
        F.trim(F.get(f, 0)).cast("long").alias("item_id"),
        name.alias("name"),
        released.alias("released"),
        url.alias("url"),
        genres.alias("genres"),
        "line_no",
    )


def read_people(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless ``id,name,age,friends`` lines as the people table; quotes are text."""
    lines = _nonblank(_plain_lines(spark, path))
    f = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.trim(F.get(f, 0)).cast("long").alias("person_id"),
        F.get(f, 1).alias("name"),
        F.trim(F.get(f, 2)).cast("long").alias("age"),
        F.trim(F.get(f, 3)).cast("long").alias("num_friends"),
    )


def read_readings(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Weather lines ``station,yyyymmdd,element,value,m,q,s,time`` as the readings table.

    Empty flag and time fields are NULL.
    """
    lines = _nonblank(_plain_lines(spark, path))
    f = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.get(f, 0).alias("station_id"),
        F.to_date(F.get(f, 1), "yyyyMMdd").alias("obs_date"),
        F.get(f, 2).alias("element"),
        F.trim(F.get(f, 3)).cast("double").alias("value"),
        *[_blank_to_null(F.get(f, i)).alias(c) for i, c in
          [(4, "m_flag"), (5, "q_flag"), (6, "s_flag"), (7, "obs_time")]],
    )


def read_purchases(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headerless ``customer,item,price`` lines as the purchases table, price exact."""
    lines = _nonblank(_plain_lines(spark, path))
    f = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.trim(F.get(f, 0)).cast("long").alias("customer_id"),
        F.trim(F.get(f, 1)).cast("long").alias("item_id"),
        F.trim(F.get(f, 2)).cast("decimal(18,2)").alias("price"),
    )


def read_book(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of a text as the book-lines table ``(line_no, value)``."""
    return _numbered(spark, path).select("line_no", "value")


def read_adjacency(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Adjacency lines ``vertex neighbour neighbour ...`` as the adjacency table."""
    lines = _nonblank(_numbered(spark, path))
    tokens = _fields(F.col("value"), WHITESPACE)
    neighbours = F.transform(F.slice(tokens, 2, F.size(tokens)), lambda t: t.cast("long"))
    return lines.select(
        F.get(tokens, 0).cast("long").alias("vertex_id"),
        neighbours.alias("neighbors"),
        "line_no",
    )


def read_vertex_names(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines ``id "name"`` as the vertex-names table: the text between the first two quotes."""
    lines = _nonblank(_numbered(spark, path))
    f = F.split(F.col("value"), '"', -1)
    return lines.select(
        F.trim(F.get(f, 0)).cast("long").alias("vertex_id"),
        F.get(f, 1).alias("name"),
        "line_no",
    )


def read_points(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines ``label,x`` (label first) as the points table; ``point_id`` is the line number."""
    lines = _nonblank(_numbered(spark, path))
    f = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.col("line_no").alias("point_id"),
        F.trim(F.get(f, 0)).cast("double").alias("label"),
        F.trim(F.get(f, 1)).cast("double").alias("x"),
    )


READERS = {
    "ratings": read_ratings,
    "titles": read_titles,
    "rating_lines": read_lines,
    "people": read_people,
    "readings": read_readings,
    "purchases": read_purchases,
    "book_lines": read_book,
    "adjacency": read_adjacency,
    "vertex_names": read_vertex_names,
    "points": read_points,
}


def ingest_text_tables(
    spark: SparkSession,
    sources: Mapping[str, str | Sequence[str]],
    root: str,
    options: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, str]:
    """Parse text files into Parquet tables under ``root`` that every job can read.

    ``sources`` maps a table name (a key of :data:`READERS`) to its files; ``options``
    optionally maps a table name to reader keyword arguments (``{"ratings": {"sep":
    "::"}}``). Returns each table's path.
    """
    options = options or {}
    written = {}
    for name, files in sources.items():
        df = READERS[name](spark, files, **options.get(name, {}))
        path = table_path(root, name)
        df.select(*[F.col(c.name).cast(c.dataType) for c in SCHEMAS[name]]).write.parquet(path)
        written[name] = path
    return written
