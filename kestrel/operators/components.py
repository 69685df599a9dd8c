"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kestrel.session import fresh_work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; ``component`` is its smallest reachable node.

    Each round a node takes the least label among its neighbours, then its label's own
    label, so labels travel along long chains in few rounds. Every round is written to the
    shared checkpoint folder, so plans stay short and a lost executor repeats one round at
    most. A hub's edges are summed up map-side. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    one_way = edges.select(F.col(src).alias("node"), F.col(dst).alias("other")).dropna()
    both = kept(one_way.union(one_way.select("other", "node")).distinct(), "edges")
    labels = kept(
        both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")),
        "labels-0",
    )
    for step in range(1, 1_000):
        near = (
            both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        )
        moved = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.toDF("component", "further")
        labels = kept(
            moved.join(jump, "component").select("node", F.least("component", "further").alias("component"), "old"),
            f"labels-{step}",
        )
        changed = not labels.filter(F.col("component") != F.col("old")).isEmpty()
        labels = labels.select("node", "component")
        if not changed:
            return labels
    raise RuntimeError("connected components did not settle")
