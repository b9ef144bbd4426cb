"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``links`` (columns ``a`` and ``b``) that isn't the smallest itself.

    Each round hangs all larger neighbours of a node, then all smaller ones,
    on the smallest neighbour (alternating star contraction). The number of
    links never grows and rounds are logarithmic in the length of a chain;
    each round is written out, so a lost executor costs one round at most.
    """
    def summary(edges: DataFrame):
        return edges.select(F.count("*"), F.sum(F.xxhash64("node", "low") % 2**31)).first()

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    edges = stored(edges, "links")
    before = summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("to"))
        larger = both.join(lowest, "node").where("low > node") \
            .select(F.col("low").alias("node"), F.least("to", "node").alias("low")).distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("to"))
        smaller = larger.join(lowest, "node").where("low <> to") \
            .select(F.col("low").alias("node"), F.col("to").alias("low"))
        edges = stored(smaller.unionByName(lowest.withColumnRenamed("to", "low")).distinct(), "links")
        after = summary(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("low").alias("component"))
