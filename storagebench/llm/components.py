"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every linked node.

    ``links`` has two columns of one orderable type. Alternating large-star and
    small-star steps point every node at ever smaller neighbours until the links
    are stars around each component's smallest node, in a number of steps that
    grows with the logarithm of the longest path. Each step is checkpointed, so a
    lost executor costs at most one step. Returns ``node`` and ``root``; roots
    themselves and nodes without a link have no row. Null ends are ignored.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = stars.union(stars.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut_lineage(moved.union(low).distinct())
