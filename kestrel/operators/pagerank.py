"""Importance scores of vertices (PageRank) over adjacency lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from kestrel.session import fresh_work_dir, shuffle_partitions

# A vertex with more entries is cut into pieces of about this many, each a row of its own.
PIECE_ENTRIES = 100_000

# Stop when no score moves by more than this share of itself. What is still to come is a
# small multiple of the last move, so scores end well within a thousandth of the solution.
TOLERANCE = 5e-5


def vertex_pagerank(adj: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE, max_rounds: int = 200) -> DataFrame:
    """(vertex_id, score) for every id with a line or in a neighbour list; scores sum to 1.

    A vertex passes ``damping`` of its score on along its entries, repeats counting again; one
    without entries passes it on to all vertices alike. The rest is spread evenly.

    Entries are stored once, partitioned by vertex and piece. A round shuffles scores to them
    and the sums they produce, combined map-side, but no edges; only the score of a vertex with
    very many entries is sent to several places. Every round is written to the shared
    checkpoint folder.
    """
    spark = adj.sparkSession
    folder = fresh_work_dir(spark, "pagerank")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    entries = adj.select("vertex_id", F.explode_outer("neighbors").alias("neighbor"))
    counts = kept(entries.groupBy("vertex_id", "neighbor").agg(F.count("neighbor").alias("times")), "entries")
    out = counts.groupBy("vertex_id").agg(F.sum("times").alias("out"), F.ceil(F.count(F.lit(1)) / PIECE_ENTRIES).alias("pieces"))
    listed = counts.select(F.col("neighbor").alias("vertex_id")).dropna().distinct()
    vertices = kept(out.join(listed, "vertex_id", "full").fillna(0, subset=["out"]).fillna(1, subset=["pieces"]), "vertices")
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex_id", F.lit(None).cast("double").alias("score"))

    large = vertices.filter("pieces > 1").select("vertex_id", "pieces")
    piece = F.pmod(F.xxhash64("neighbor"), F.coalesce("pieces", F.lit(1)))
    cut = counts.filter("times > 0").join(large, "vertex_id", "left").withColumn("piece", piece)
    grouped = cut.groupBy("vertex_id", "piece").agg(F.collect_list(F.struct("neighbor", "times")).alias("to"))
    parts = shuffle_partitions(spark)
    links = kept(grouped, "links").repartition(parts, "vertex_id", "piece").persist(StorageLevel.MEMORY_AND_DISK)
    links.count()
    scores = vertices.select("*", F.lit(1.0 / n).alias("score"))
    try:
        for step in range(max_rounds):
            if step:
                loose, moved = scores.agg(
                    F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("score"))), F.lit(0.0)),
                    F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")),
                ).first()
                if moved <= tolerance:
                    break
            else:
                loose = vertices.filter("out = 0").count() / n
            shares = scores.filter("out > 0").select(
                "vertex_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), (F.col("score") / F.col("out")).alias("share")
            )
            passed = links.join(shares.repartition(parts, "vertex_id", "piece"), ["vertex_id", "piece"]).select(F.inline("to"), "share")
            sums = passed.groupBy(F.col("neighbor").alias("vertex_id")).agg(F.sum(F.col("times") * F.col("share")).alias("got"))
            base = (1 - damping) / n + damping * loose / n
            score = F.lit(base) + F.lit(damping) * F.coalesce("got", F.lit(0.0))
            scores = kept(
                scores.join(sums, "vertex_id", "left").select("vertex_id", "out", "pieces", F.col("score").alias("before"), score.alias("score")),
                f"scores-{step}",
            )
        else:
            raise RuntimeError(f"scores did not settle within {max_rounds} rounds")
    finally:
        links.unpersist()
    return scores.select("vertex_id", "score")
