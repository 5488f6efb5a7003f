"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfold.session import new_run_tag, shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of `links` (``a``, ``b``): ``node`` and ``component``, the smallest node it is connected with.

    Each round gives a node the smallest label among its neighbours, then the label of that label,
    which shortens long chains; it ends when no label changes. Labels and links are written to the
    shared folder between rounds, so every join reads plain tables and large nodes can be split
    over tasks. Nothing but one count a round reaches the driver. Self-links and repeated links do
    no harm; links with a null end are left out.
    """
    spark = links.sparkSession
    folder = f"{shared_root(spark)}/components-{new_run_tag()}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    one_way = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one_way = stored(one_way, "links")
    edges = one_way.unionAll(one_way.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels-0")
    rounds = 0
    while True:
        rounds += 1
        near = edges.join(labels, edges.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a, "left").select(
            "node", "label", F.least("label", "near").alias("next")
        )
        lower = stored(lower, f"lower-{rounds}")
        jump = lower.select(F.col("node").alias("at"), F.col("next").alias("far"))
        moved = lower.join(jump, lower.next == jump["at"]).select("node", F.col("far").alias("label"), (F.col("far") != F.col("label")).alias("moved"))
        moved = stored(moved, f"labels-{rounds}")
        labels = moved.select("node", "label")
        if not moved.where("moved").limit(1).count():
            return labels.withColumnRenamed("label", "component")
