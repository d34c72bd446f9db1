"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.session import Scratch, saved


def smallest_reachable(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach over ``links`` (``a``, ``b``), for each row of ``nodes``.

    Each step takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shorten quickly. Steps are written to the
    work folder and repeat until nothing changes.
    """
    with Scratch(spark, "components") as scratch:
        links = scratch.saved(links.select("a", "b"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        touched = both.select(F.col("a").alias("node")).distinct()
        roots = scratch.saved(touched.withColumn("root", F.col("node")).withColumn("moved", F.lit(True)))
        while not roots.where("moved").isEmpty():
            offers = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("offer"))
            nearer = roots.join(offers, roots.node == offers.a).select(
                "node", F.col("root").alias("before"), F.least("root", "offer").alias("root")
            )
            nearer = scratch.saved(nearer)
            jumps = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = scratch.saved(
                nearer.join(jumps, "root").select("node", F.col("next").alias("root"), (F.col("next") < F.col("before")).alias("moved"))
            )
        roots = saved(spark, roots.select("node", "root"), "roots")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
