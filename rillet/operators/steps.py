"""Sudden steps of a sensor, by a limit learnt from its own history.

The limit rests on exact medians.  A sensor may hold a large share of all
readings, so its steps are not sorted in one task: equal steps are counted
first, and what remains is dealt by range, so that a step's place follows from
the counts of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordered import previous_value
from rillet.session import stage


def medians(counted: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``, ``out``: the number at place ``ceil(n / 2)`` in rising order, and ``n``.

    ``counted`` holds each ``value`` of a key with its number of occurrences ``n``.
    """
    dealt = counted.repartitionByRange(key, value).withColumn("_range", F.spark_partition_id())
    # written, as a range's number must not change between the two uses below
    dealt = stage(dealt, f"ranges-{out}")
    up_to = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = dealt.groupBy(key, "_range").agg(F.sum("n").alias("_own")).select(
        key, "_range", (F.sum("_own").over(up_to) - F.col("_own")).alias("_before"), "_own",
        F.sum("_own").over(Window.partitionBy(key)).alias("_all"),
    )
    place = F.ceil(F.col("_all") / 2) - F.col("_before")
    ranges = ranges.withColumn("_place", place).where((F.col("_place") > 0) & (F.col("_place") <= F.col("_own")))
    inside = F.sum("n").over(Window.partitionBy(key, "_range").orderBy(value))
    reached = dealt.join(ranges, [key, "_range"]).withColumn("_inside", inside).where("_inside >= _place")
    return reached.groupBy(key).agg(F.min(value).alias(out), F.first("_all").alias("n"))


def step_limits(steps: DataFrame, factor: float = 8.0, least_steps: int = 100) -> DataFrame:
    """``info, center, limit``: the median step, and ``factor`` times the median distance from it.

    Sensors with fewer than ``least_steps`` steps are left out.
    """
    counted = stage(steps.groupBy("info", "step").agg(F.count(F.lit(1)).alias("n")), "steps")
    centers = medians(counted, "info", "step", "center").where(F.col("n") >= F.lit(least_steps)).drop("n")
    centers = stage(centers, "centers")
    distance = F.abs(F.col("step") - F.col("center")).alias("distance")
    distances = counted.join(centers, "info").groupBy("info", distance).agg(F.sum("n").alias("n"))
    spreads = medians(distances, "info", "distance", "spread")
    return centers.join(spreads, "info").select("info", "center", (F.lit(float(factor)) * F.col("spread")).alias("limit"))


def with_steps(readings: DataFrame) -> DataFrame:
    """``seq, info, ts, before, value, step`` of all readings but each sensor's first."""
    rows = previous_value(readings, "info", ("ts", "seq"), out="before", initial=None)
    return rows.where(F.col("before").isNotNull()).select(
        "seq", "info", "ts", "before", "value", (F.col("value") - F.col("before")).alias("step")
    )


def unusual_steps(steps: DataFrame, limits: DataFrame) -> DataFrame:
    """Steps further from their sensor's ``center`` than its ``limit``."""
    distance = F.abs(F.col("step") - F.col("center"))
    # no distance is known between equal infinite values, and Spark takes NaN for a large number
    far = (distance > F.col("limit")) & ~F.isnan(distance)
    return steps.join(limits, "info").where(far).select("seq", "info", "ts", "before", "value", "center", "limit")
