"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has two columns of node numbers; nodes without links to others
    get no row.  In each round every node is merged into the neighbour with the
    lowest random number, if that is below its own.  That removes a share of
    the nodes whatever the graph's shape, so long chains take few rounds.  Each
    round is written out, and only counts reach the driver.
    """
    first, second = links.columns
    left = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b").distinct()
    left = stage(left, "links")
    merged, round_number = None, 0
    while not left.isEmpty():
        round_number += 1
        lot = F.xxhash64("b", F.lit(round_number))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.struct(lot.alias("lot"), "b")).alias("low"))
        own = F.xxhash64("a", F.lit(round_number))
        into = stage(
            lowest.select(F.col("a").alias("node"), F.when(F.col("low.lot") < own, F.col("low.b")).otherwise(F.col("a")).alias("root")),
            "merged",
        )
        a, b = (into.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        moved = left.join(a, "a").join(b, "b").where("root_a != root_b")
        left = stage(
            moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(),
            "links",
        )
        if merged is None:
            merged = into
        else:
            later = into.select(F.col("node").alias("root"), F.col("root").alias("later"))
            merged = merged.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    if merged is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    merged = stage(merged, "merged")
    smallest = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(smallest, "root").select("node", "component")
