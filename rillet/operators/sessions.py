"""Reporting periods of a key: readings that follow each other without a long silence.

Sessions are counted inside ``(key, time bucket)`` windows.  Only those that
cross a bucket's end, at most two a bucket, meet in one window per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.ordered import BUCKET, neighbours, with_bucket
from rillet.session import stage


def sessions(
    readings: DataFrame,
    key: str = "info",
    order: Sequence[str] = ("ts", "seq"),
    gap: str = "15 seconds",
    bucket: str = BUCKET,
) -> DataFrame:
    """``key, started, ended, n, min_value, max_value, previous_end``, one row per session.

    A reading more than ``gap`` after the key's previous one starts a session.
    ``previous_end`` is null for a key's first session.
    """
    time = F.col(order[0])

    def far(earlier: Column, later: Column) -> Column:
        apart = F.unix_micros(later) - F.unix_micros(earlier) > F.lit(interval_micros(gap))
        return F.coalesce(apart, F.lit(True))

    linked = neighbours(with_bucket(readings, order[0], bucket), key, order, [order[0]])
    before, after = F.col("_prev")[order[0]], F.col("_next")[order[0]]
    so_far = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = stage(
        linked.withColumn("_opens", far(before, time))
        .withColumn("_seg", F.sum(F.col("_opens").cast("int")).over(so_far))
        .groupBy(key, "_b", "_seg")
        .agg(
            F.min(time).alias("started"),
            F.max(time).alias("ended"),
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max(F.when(F.col("_opens"), before)).alias("previous_end"),
            F.max(far(time, after)).alias("_closed"),
        ),
        "session-pieces",
    )
    columns = [key, "started", "ended", "n", "min_value", "max_value", "previous_end"]
    whole = (F.col("_seg") > 0) & F.col("_closed")
    in_order = Window.partitionBy(key).orderBy("_b", "_seg")
    joined = (
        pieces.where(~whole)
        .withColumn("_session", F.sum((F.col("_seg") > 0).cast("int")).over(in_order))
        .groupBy(key, "_session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n").alias("n"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("previous_end").alias("previous_end"),
        )
    )
    return pieces.where(whole).select(*columns).unionByName(joined.select(*columns))
