"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.storage import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``links``, whose two columns name the ends of each link.

    Each round hangs every node's larger neighbours under its smallest one, then
    every node's smaller neighbours, which turns a component into a star in
    rounds that grow with the logarithm of its longest chain. The loop ends when
    a round changes nothing, however many that takes. Smallest neighbours are
    found by partial aggregation, so a node with many links is no hot spot. Each
    round's links are kept in the checkpoint folder. NULL ends and links of a
    node to itself are left out of the links; a node with only a self link is
    returned as its own component.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    nodes = edges.select("u").union(edges.select("v")).distinct().withColumnRenamed("u", "node")
    edges = edges.where("u > v")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(root.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
