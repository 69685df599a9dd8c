"""Removes lines that an earlier document already holds.

Documents are taken in batches of ascending id. The line hashes seen so far lie in sorted
runs, each stored in buckets of hashes. A batch's distinct hashes are merge-joined with one run
after another, bucket by bucket, and those not found are written as a new run. When a level has
``fanout`` runs, they are merged into one run of the next level, again bucket by bucket. A batch
therefore reads few runs, whatever the number of batches, and no run is ever shuffled.

Texts stay out of this: hashes carry a line's position, and only the positions to drop
are joined back to the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.frames import ascii_lower, written
from kestrel.session import fresh_work_dir, shuffle_partitions

# Stripped from both ends of a line before it is compared: space, tab to carriage return.
LINE_BLANKS = " \t\n\x0b\x0c\r"


def line_keys(df: DataFrame, min_chars: int) -> DataFrame:
    """(id, version, position, hash_a, hash_b) of each line whose key has ``min_chars`` code points.

    ``version`` tells apart rows with one id and different texts.
    """
    lines = df.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.select("id", "version", "position", F.btrim("line", F.lit(LINE_BLANKS)).alias("key"))
    keys = keys.filter((F.char_length("key") >= min_chars) & F.col("id").isNotNull())
    key = ascii_lower(F.col("key"))
    return keys.select(
        "id", "version", "position", F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")
    )


HASHES = ["hash_a", "hash_b"]


def _sorted_run(hashes: DataFrame) -> DataFrame:
    """``hashes`` written in sorted buckets, as many as a shuffle has partitions, and read back.

    ``hashes`` comes from a shuffle or join on them, so each bucket is written by one task as one file.
    """
    spark = hashes.sparkSession
    path = fresh_work_dir(spark, "line_runs")
    name = f"line_run_{path.rsplit('/', 1)[1]}"
    buckets = min(shuffle_partitions(spark), 100_000)  # the most that Spark allows
    hashes.write.bucketBy(buckets, *HASHES).sortBy(*HASHES).option("path", path).saveAsTable(name)
    run = spark.table(name)
    # Only the catalogue's entry goes. The files stay, and ``run`` knows them and their buckets.
    run.schema
    spark.sql(f"DROP TABLE {name}")
    return run


def _merged(run: DataFrame, other: DataFrame) -> DataFrame:
    """Two runs without common hashes as one."""
    both = run.join(other.withColumnRenamed("first", "other_first").hint("merge"), HASHES, "full")
    return both.select(*HASHES, F.coalesce("first", "other_first").alias("first"))


def repeated_lines(lines: DataFrame, batches: int, fanout: int) -> DataFrame:
    """(batch, hash_a, hash_b, first): per batch, hashes also held by another document, and the first holder."""
    levels: list[list[DataFrame]] = [[]]
    repeated = []
    for batch in range(batches):
        keys = (
            lines.filter(F.col("batch") == batch)
            .groupBy("hash_a", "hash_b")
            .agg(F.min("id").alias("first_here"), F.max("id").alias("last_here"))
        )
        keys = keys.withColumn("first", F.lit(None).cast(lines.schema["id"].dataType))
        for run in (run for level in levels for run in level):
            keys = keys.join(run.withColumnRenamed("first", "found").hint("merge"), HASHES, "left")
            keys = keys.withColumn("first", F.coalesce("first", "found")).drop("found")
        found = _sorted_run(
            keys.select(
                "hash_a",
                "hash_b",
                F.coalesce("first", "first_here").alias("first"),
                "last_here",
                F.col("first").isNull().alias("is_new"),
            )
        )
        repeated.append(
            found.filter(F.col("last_here") > F.col("first")).select(F.lit(batch).alias("batch"), "hash_a", "hash_b", "first")
        )
        levels[0].append(found.filter("is_new").select("hash_a", "hash_b", "first"))
        for level in range(len(levels)):
            if len(levels[level]) == fanout and batch + 1 < batches:
                if level + 1 == len(levels):
                    levels.append([])
                levels[level + 1].append(_sorted_run(reduce(_merged, levels[level])))
                levels[level] = []
    return reduce(DataFrame.union, repeated)


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the ``dropped`` positions."""
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # The one-element array binds the split text to a name, so it is split once, not once per line.
    kept = F.transform(F.array(lines), lambda bound: F.array_join(F.transform(left, lambda at: bound[at]), "\n"))
    return F.when(dropped.isNull(), text).otherwise(kept[0])


def drop_repeated_lines(
    df: DataFrame,
    min_chars: int = 10,
    batches: int = 4,
    fanout: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``df`` with repeated lines cut from its texts, and new columns ``n_lines`` and ``n_dropped``.

    A line's key is the line stripped of ASCII white space, with A-Z lower-cased. Keys of at
    least ``min_chars`` code points found in several documents stay only in the one with the
    smallest (numeric) id, where every copy stays. ``n_lines`` counts lines before dropping;
    an empty or null text is one empty line. Rows that share an id are one document, each
    with its own text; rows without an id are left as they are. Columns of ``df`` named like
    the new ones are replaced.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("n_lines", "n_dropped")]).alias("row"))
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    docs = rows.select(F.col("row")[id_col].alias("id"), text.alias("text"))
    cuts = [k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("id", cuts)).first()[0] if cuts else []
    batch = sum((F.col("id").try_cast("double") > b).cast("int") for b in bounds or []) + F.lit(0)
    lines = written(line_keys(docs, min_chars).withColumn("batch", batch), "line_keys", ["batch"])
    dropped = (
        lines.join(repeated_lines(lines, batches, fanout), ["batch", "hash_a", "hash_b"])
        .filter(F.col("id") > F.col("first"))
        .groupBy("id", "version")
        .agg(F.collect_list("position").alias("dropped"))
        .select(F.col("id").alias("dropped_id"), F.col("version").alias("dropped_version"), "dropped")
    )
    same = (F.col("row")[id_col] == F.col("dropped_id")) & (F.xxhash64(text) == F.col("dropped_version"))
    n_lines = F.size(F.split(text, "\n")).cast("long")
    return (
        rows.join(dropped, same, "left")
        .select(
            F.col("row").withField(text_col, _without(F.col("row")[text_col], F.col("dropped"))).alias("row"),
            n_lines.alias("n_lines"),
            F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("long").alias("n_dropped"),
        )
        .select("row.*", "n_lines", "n_dropped")
    )
