"""Watermark semantics on a table replayed in arrival order.

A stream that delivers readings in order of arrival keeps a watermark: the
largest event time seen so far, minus a delay.  A reading whose window ended
at or before the watermark is late for that window.  For a table with an
``arrived`` column this is fully determined: ``W`` of a reading is the
largest event time among valid readings that arrived strictly earlier.

``W`` is a running maximum in global arrival order.  It is computed in
arrival-time buckets: a running maximum inside each bucket, plus the maximum of
all earlier buckets from a summary with one row per bucket.  The summary's own
running maximum is taken the same way over groups of buckets, so one task holds
a second's rows, an hour's buckets, or one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.windows import floor_div

ARRIVAL_BUCKET = "1 second"
#: Buckets whose maxima are scanned together.
GROUPED_BUCKETS = 3600


def _earlier_buckets(per_bucket: DataFrame) -> DataFrame:
    """``_ab`` with ``_carry``, the largest ``_bm`` of all earlier buckets."""
    rows = per_bucket.withColumn("_group", floor_div(F.col("_ab"), GROUPED_BUCKETS))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("_group").agg(F.max("_bm").alias("_gm")).select(
        "_group", F.max("_gm").over(before.orderBy("_group")).alias("_earlier")
    )
    inside = F.max("_bm").over(before.partitionBy("_group").orderBy("_ab"))
    return rows.withColumn("_inside", inside).join(groups, "_group").select(
        "_ab", F.greatest("_inside", "_earlier").alias("_carry")
    )


def arrival_watermark(
    df: DataFrame,
    valid: Column,
    arrived: str = "arrived",
    ts: str = "ts",
    bucket: str = ARRIVAL_BUCKET,
    out: str = "wm_us",
) -> DataFrame:
    """Add ``out``: the largest ``ts`` (microseconds) of valid rows that arrived
    strictly before each row; null when there is none."""
    b_us = interval_micros(bucket)
    arr = F.unix_micros(F.col(arrived))
    t = F.when(valid, F.unix_micros(F.col(ts)))
    rows = df.withColumn("_arr", arr).withColumn("_ab", floor_div(arr, b_us)).withColumn("_vt", t)
    earlier_in_bucket = (
        Window.partitionBy("_ab").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    )
    carry = _earlier_buckets(rows.groupBy("_ab").agg(F.max("_vt").alias("_bm")))
    return (
        rows.withColumn("_in", F.max("_vt").over(earlier_in_bucket))
        .join(carry, "_ab", "left")
        .withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
        .drop("_arr", "_ab", "_vt", "_in", "_carry")
    )


def closed_windows(
    wm_us: str = "wm_us",
    ts: str = "ts",
    delay: str = "8 seconds",
    size: str = "15 seconds",
    slide: str = "5 seconds",
) -> Column:
    """How many of a row's windows (earliest first) have ended at or before
    ``W - delay``: 0 when ``W`` is null, at most ``size / slide``."""
    size_us, slide_us, d_us = interval_micros(size), interval_micros(slide), interval_micros(delay)
    k = size_us // slide_us
    pane = floor_div(F.unix_micros(F.col(ts)), slide_us)
    first = pane - F.lit(k - 1)
    # Window j (0-based) starts at (first + j) * slide and is closed when
    # (first + j) * slide + size <= W - delay.
    last_closed = floor_div(F.col(wm_us) - F.lit(d_us + size_us), slide_us)
    n = last_closed - first + F.lit(1)
    return F.coalesce(F.least(F.lit(k), F.greatest(F.lit(0), n)), F.lit(0)).cast("int")


def delay_costs(
    rows: DataFrame,
    delays: Sequence[int],
    wm_us: str = "wm_us",
    size: str = "15 seconds",
    slide: str = "5 seconds",
) -> DataFrame:
    """Per delay in seconds: readings that miss a window, and windows that miss some or all readings.

    A window misses a reading under every delay up to the time by which the
    watermark base had passed the window's end.  So the largest and the smallest
    base among a window's readings settle it for all delays at once.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    count = size_us // slide_us
    never = F.lit(-(1 << 62))
    base = F.coalesce(F.col(wm_us), never)
    pane = floor_div(F.unix_micros("ts"), slide_us)

    def missed(reached: Column, window: Column, delay: int) -> Column:
        """Whether the window that starts at slide number ``window`` had ended."""
        return reached - F.lit(delay * 1_000_000) >= window * F.lit(slide_us) + F.lit(size_us)

    late = [F.count_if(missed(base, pane - F.lit(count - 1), delay)).alias(f"late_{i}") for i, delay in enumerate(delays)]
    panes = rows.groupBy("info", pane.alias("pane")).agg(F.min(base).alias("least"), F.max(base).alias("most"), *late)
    # a pane's late readings are counted with its first window only
    in_windows = panes.select("*", F.posexplode(F.sequence(F.col("pane") - F.lit(count - 1), F.col("pane"))).alias("nth", "window"))
    once = [F.sum(F.when(F.col("nth") == 0, F.col(f"late_{i}")).otherwise(0)).alias(f"late_{i}") for i in range(len(delays))]
    per_window = in_windows.groupBy("info", "window").agg(F.min("least").alias("least"), F.max("most").alias("most"), *once)
    costs = [
        F.struct(
            F.lit(delay).cast("long").alias("delay_s"),
            F.coalesce(F.sum(f"late_{i}"), F.lit(0)).cast("long").alias("late_readings"),
            F.count_if(missed(F.col("most"), F.col("window"), delay)).alias("incomplete_windows"),
            F.count_if(missed(F.col("least"), F.col("window"), delay)).alias("missing_windows"),
        )
        for i, delay in enumerate(delays)
    ]
    return per_window.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))
