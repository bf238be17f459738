"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``edges`` (a, b).

    Each round links every node to the smallest node in reach of its links, first
    for its larger neighbours, then for its smaller ones, until the graph is a
    star around each root. The number of rounds grows with the logarithm of the
    component size. Every round is checkpointed to shared storage.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .where("node != to").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).where("node != to").distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(least, "node")
        links = (smaller.select("node", F.col("low").alias("to"))
                 .union(smaller.select(F.col("to").alias("node"), F.col("low").alias("to")))
                 .where("node != to").distinct().checkpoint())
        renewed = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if renewed == state:
            break
        state = renewed
    roots = links.select(F.col("node"), F.col("to").alias("root"))
    return roots.union(links.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct())
