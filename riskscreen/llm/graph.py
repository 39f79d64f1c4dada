"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.buckets import join_counted
from riskscreen.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For each linked node its component: the smallest node it can reach.

    links has two bigint columns a and b; order, repeats, self-links and nulls don't
    matter. Every round points each node's larger neighbours, then its smaller
    ones, at the smallest node known (alternating large and small stars), so the
    rounds grow with the logarithm of the longest chain and no task holds a whole
    component. Returns node and component; nodes without links are absent.
    """
    edges = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("n"))
        large = join_counted(both, scratch.store(lowest), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.store(small.union(lowest).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
