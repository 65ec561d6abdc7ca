"""Connected components of links between numbered nodes, by large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach; ``links`` has the columns a and b.

    Every round hangs the neighbours of a node on the smallest one it knows, so the number of
    rounds grows with the logarithm of the longest chain.  Nodes without links to others, and
    links with a null end, are left out.
    """
    ends = (F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    stars = cut_lineage(links.where("a <> b").select(*ends).distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38, 0)"))).first()) != before:
        before = now
        both = stars.union(stars.select("label", "node").toDF("node", "label"))
        least = both.groupBy("node").agg(F.min("label").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.where("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("low").alias("label"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("label").alias("low"))
        small = large.join(least, "node").where("label <> low").select(F.col("label").alias("node"), F.col("low").alias("label"))
        stars = cut_lineage(small.union(least).where("node <> label").distinct())
    lowest = stars.select("label").distinct()
    return stars.union(lowest.select("label", F.col("label").alias("same")))
