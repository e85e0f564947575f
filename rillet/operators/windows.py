"""Keyed event-time windows: assignment and aggregation.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
``slide`` since the epoch, so a row lies in ``size / slide`` windows.

Aggregation is two-level.  Rows are first reduced to *panes* -- one partial
aggregate per key and ``slide``-long slice of time -- and each pane is then
added to the ``size / slide`` windows that contain it.  The first level runs
on raw rows with map-side partial aggregation and is keyed by
``(key, pane)``, so a sensor that carries a large share of the rows is still
spread over all of its panes; the expansion only touches pane aggregates,
whose number is bounded by the time span rather than by the row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros

# Aggregates a window can report, by the partial state that combines them.
_PARTIAL = {
    "min": (lambda c: F.min(c), lambda c: F.min(c)),
    "max": (lambda c: F.max(c), lambda c: F.max(c)),
    "sum": (lambda c: F.sum(c), lambda c: F.sum(c)),
    "count": (lambda c: F.count(F.lit(1)), lambda c: F.sum(c)),
}


#: Up to so many windows a pane, panes rarely share a window before they are dealt by window.
FEW_WINDOWS = 10


def floor_div(c: Column, n: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def _sizes(size: str, slide: str | None) -> tuple[int, int]:
    size_us = interval_micros(size)
    slide_us = interval_micros(slide) if slide else size_us
    if slide_us <= 0 or size_us <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_us > size_us:
        raise ValueError("slide must not exceed size")
    return size_us, slide_us


def assign_windows(
    df: DataFrame, size: str = "15 seconds", slide: str | None = "5 seconds", ts: str = "ts"
) -> DataFrame:
    """One row per input row and covering window, with ``window_start/end``.

    Rows without a timestamp have no window and are left out.
    """
    size_us, slide_us = _sizes(size, slide)
    t = F.unix_micros(F.col(ts))
    first = floor_div(t - F.lit(size_us) + F.lit(slide_us), slide_us)
    last = floor_div(t, slide_us)
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("_w", F.explode(F.sequence(first, last)))
        .withColumn("window_start", F.timestamp_micros(F.col("_w") * F.lit(slide_us)))
        .withColumn("window_end", F.timestamp_micros(F.col("_w") * F.lit(slide_us) + F.lit(size_us)))
        .drop("_w")
    )


def window_agg(
    df: DataFrame,
    measures: Mapping[str, tuple[str, str]],
    key: str = "info",
    ts: str = "ts",
    size: str = "15 seconds",
    slide: str | None = "5 seconds",
    skip: str | None = None,
) -> DataFrame:
    """Aggregate ``df`` per key and window.

    ``measures`` maps an output name to ``(kind, column)`` with kind one of
    ``min``, ``max``, ``sum`` or ``count``.  ``skip``, if given, names an int
    column holding how many of a row's earliest windows it must stay out of
    (a row closed out of windows by a watermark).  Only windows holding at
    least one row are produced.  Output: ``key, window_start, window_end`` and
    the measures.
    """
    size_us, slide_us = _sizes(size, slide)
    k = size_us // slide_us
    exact_panes = size_us % slide_us == 0
    if not exact_panes:
        return _direct_window_agg(df, measures, key, ts, size, slide, skip)
    pane = floor_div(F.unix_micros(F.col(ts)), slide_us)
    group = [F.col(key), pane.alias("_pane")]
    if skip:
        group.append(F.col(skip).alias("_skip"))
    partials = [
        _PARTIAL[kind][0](F.col(col)).alias(name) for name, (kind, col) in measures.items()
    ]
    rows = df.where(F.col(ts).isNotNull())
    if skip:
        # A row closed out of all its windows counts nowhere.
        rows = rows.where(F.col(skip) < F.lit(k))
    panes = rows.groupBy(*group).agg(*partials)
    if k == 1 and not skip:
        windows = panes.withColumnRenamed("_pane", "_w")
    else:
        lo = F.col("_pane") - F.lit(k - 1)
        if skip:
            lo = lo + F.col("_skip")
        combine = [
            _PARTIAL[kind][1](F.col(name)).alias(name) for name, (kind, _col) in measures.items()
        ]
        spread = panes.withColumn("_w", F.explode(F.sequence(lo, F.col("_pane"))))
        if k <= FEW_WINDOWS:
            # Combining them where they are would hold all windows in memory for nothing.
            spread = spread.repartition(key, "_w")
        windows = spread.groupBy(key, "_w").agg(*combine)
    return windows.select(
        key,
        F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_start"),
        F.timestamp_micros(F.col("_w") * F.lit(slide_us) + F.lit(size_us)).alias("window_end"),
        *measures.keys(),
    )


def _direct_window_agg(df, measures, key, ts, size, slide, skip):
    """Window aggregation for a size that is not a multiple of the slide."""
    rows = assign_windows(df, size, slide, ts)
    if skip:
        size_us, slide_us = _sizes(size, slide)
        first = floor_div(F.unix_micros(F.col(ts)) - F.lit(size_us) + F.lit(slide_us), slide_us)
        idx = floor_div(F.unix_micros("window_start"), slide_us) - first
        rows = rows.where(idx >= F.col(skip))
    aggs = [
        (F.count(F.lit(1)) if kind == "count" else getattr(F, kind)(F.col(col))).alias(name)
        for name, (kind, col) in measures.items()
    ]
    return rows.groupBy(key, "window_start", "window_end").agg(*aggs)


def sliding_min(df: DataFrame, key: str = "info", size: str = "15 seconds",
                slide: str | None = "5 seconds", ts: str = "ts", skip: str | None = None) -> DataFrame:
    """Smallest ``value`` per key and window: ``key, window_start, window_end, min_value``."""
    return window_agg(df, {"min_value": ("min", "value")}, key, ts, size, slide, skip)


def tumbling_min(df: DataFrame, key: str = "info", size: str = "15 seconds", ts: str = "ts") -> DataFrame:
    """Smallest ``value`` per key and non-overlapping window of ``size``."""
    return sliding_min(df, key, size, size, ts)


def window_range(df: DataFrame, key: str = "info", size: str = "15 seconds",
                 slide: str | None = "5 seconds", ts: str = "ts", skip: str | None = None) -> DataFrame:
    """Row count, minimum and maximum per key and window."""
    return window_agg(
        df,
        {"n": ("count", "value"), "min_value": ("min", "value"), "max_value": ("max", "value")},
        key, ts, size, slide, skip,
    )


def window_stats(df: DataFrame, key: str = "info", size: str = "15 seconds",
                 slide: str | None = "5 seconds", ts: str = "ts", skip: str | None = None) -> DataFrame:
    """Count, minimum, maximum, sum and mean per key and window."""
    out = window_agg(
        df,
        {
            "n": ("count", "value"),
            "min_value": ("min", "value"),
            "max_value": ("max", "value"),
            "value_sum": ("sum", "value"),
        },
        key, ts, size, slide, skip,
    )
    return out.withColumn("value_avg", F.col("value_sum") / F.col("n"))


def window_count(df: DataFrame, key: str = "info", size: str = "15 seconds",
                 slide: str | None = "5 seconds", ts: str = "ts") -> DataFrame:
    """Rows per key and window: ``key, window_start, window_end, n``."""
    return window_agg(df, {"n": ("count", "value")}, key, ts, size, slide)


def jump_detect(df: DataFrame, threshold: float = 5.0, key: str = "info", size: str = "15 seconds",
                slide: str | None = "5 seconds", ts: str = "ts", skip: str | None = None) -> DataFrame:
    """Windows whose value range ``max - min`` strictly exceeds ``threshold``.

    All other windows are discarded; a window with one reading never
    qualifies.  Output: ``key, window_start, window_end, min_value, max_value``.
    """
    ranges = window_agg(
        df, {"min_value": ("min", "value"), "max_value": ("max", "value")},
        key, ts, size, slide, skip,
    )
    return ranges.where(F.col("max_value") - F.col("min_value") > F.lit(float(threshold)))


def jump_onset(df: DataFrame, threshold: float = 5.0, size: str = "15 seconds", slide: str = "5 seconds") -> DataFrame:
    """For each window that jumps, the reading at which its value range first exceeds ``threshold``.

    Output: ``info, window_start, window_end, seq, ts, value`` and the smallest and
    largest value up to that reading.  Only readings of windows that jump are put in
    order; ``size`` must be a multiple of ``slide``.
    """
    size_us, slide_us = _sizes(size, slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    first = floor_div(F.unix_micros("window_start"), slide_us)
    panes = jump_detect(df, threshold, size=size, slide=slide).select(
        "info", "window_start", "window_end", F.explode(F.sequence(first, first + F.lit(size_us // slide_us - 1))).alias("_pane")
    )
    so_far = Window.partitionBy("info", "window_start").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_pane", floor_div(F.unix_micros("ts"), slide_us)).join(panes, ["info", "_pane"])
    ranges = rows.withColumns({"min_value": F.min("value").over(so_far), "max_value": F.max("value").over(so_far)})
    beyond = ranges.where(F.col("max_value") - F.col("min_value") > F.lit(float(threshold)))
    onset = F.min_by(F.struct("seq", "ts", "value", "min_value", "max_value"), F.struct("ts", "seq"))
    return beyond.groupBy("info", "window_start", "window_end").agg(onset.alias("_onset")).select(
        "info", "window_start", "window_end", "_onset.*"
    )


def distinct_per_window(df: DataFrame, counted: str = "info", size: str = "1 hour",
                        ts: str = "ts", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``counted`` values per tumbling window (HyperLogLog++).

    The sketches are built map-side and merged, so an hour with many rows is
    never gathered in one place.
    """
    size_us, _ = _sizes(size, None)
    w = floor_div(F.unix_micros(F.col(ts)), size_us)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(w.alias("_w"))
        .agg(F.approx_count_distinct(counted, rsd).alias("n_sensors"))
        .select(
            F.timestamp_micros(F.col("_w") * F.lit(size_us)).alias("window_start"),
            F.timestamp_micros(F.col("_w") * F.lit(size_us) + F.lit(size_us)).alias("window_end"),
            F.col("n_sensors").cast("long").alias("n_sensors"),
        )
    )
