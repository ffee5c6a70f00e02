"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import shared_dir


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Per node that appears in ``links``: ``node`` and ``component``, the smallest node it is connected with.

    Links are rewired in turns to the smallest neighbour, first from larger and then from smaller nodes, until
    every node is linked to its component's smallest one. The number of rounds grows with the logarithm of the
    longest path. Each round is written to the cluster's checkpoint folder, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges = edges.where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
