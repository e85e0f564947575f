"""Long windows that move in small steps.

A window of a day that moves on every second covers 86,400 steps, too many to
add each reading to all windows that hold it.  Instead, time is cut into blocks
as long as a window.  A window then is the end of one block and the beginning of
the next, so running extremes from each block's end and start give all windows
with one comparison each, however small the step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.windows import floor_div

_RANGE = "info string, step long, low double, low_at long, high double, high_at long"


def _first_in_order(values: np.ndarray, times: np.ndarray, place: np.ndarray, steps: int) -> np.ndarray:
    """For each window that starts in the first of two blocks, the row that ``values``, then ``times``, put first."""
    order = np.lexsort((times, values))
    ranks = np.full(2 * steps, len(order))
    ranks[place[order]] = np.arange(len(order))
    to_end = np.minimum.accumulate(ranks[:steps][::-1])[::-1]
    from_start = np.minimum.accumulate(ranks[steps:])
    best = np.minimum(to_end, np.append(len(order), from_start[:-1]))
    return np.append(order, -1)[best]


def rolling_range(readings: DataFrame, size: str = "24 hours", slide: str = "1 minute") -> DataFrame:
    """Low and high of each sensor in every window, with the time each was first reached.

    Output: ``info, window_start, window_end, low, low_at, high, high_at`` for each
    window with a reading.  ``readings`` has ``info, ts, value``, all set.  ``size``
    must be a multiple of ``slide``.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    steps, rest = divmod(size_us, slide_us)
    if rest or steps < 1:
        raise ValueError("size must be a multiple of slide")
    t = F.unix_micros("ts")
    extremes = readings.groupBy("info", floor_div(t, slide_us).alias("step")).agg(
        F.min(F.struct("value", t.alias("t"))).alias("low"), F.max(F.struct("value", (-t).alias("t"))).alias("high")
    )
    block = floor_div(F.col("step"), steps)
    rows = extremes.select(
        "info", "step", F.col("low.value").alias("low"), F.col("low.t").alias("low_at"),
        F.col("high.value").alias("high"), (-F.col("high.t")).alias("high_at"), F.explode(F.array(block - 1, block)).alias("block"),
    )

    def windows(table: pa.Table) -> pa.Table:
        start = table.column("block")[0].as_py() * steps
        step, low, low_at, high, high_at = (table.column(n).to_numpy() for n in ("step", "low", "low_at", "high", "high_at"))
        lowest = _first_in_order(low, low_at, step - start, steps)
        highest = _first_in_order(-high, high_at, step - start, steps)
        held = np.flatnonzero(lowest >= 0)
        lowest, highest = lowest[held], highest[held]
        info = table.column("info").take(pa.array(np.zeros(len(held), np.int64)))
        columns = (start + held, low[lowest], low_at[lowest], high[highest], high_at[highest])
        return pa.table([info, *map(pa.array, columns)], names=[field.split()[0] for field in _RANGE.split(", ")])

    start_us = F.col("step") * F.lit(slide_us)
    return rows.groupBy("info", "block").applyInArrow(windows, _RANGE).select(
        "info", F.timestamp_micros(start_us).alias("window_start"), F.timestamp_micros(start_us + F.lit(size_us)).alias("window_end"),
        "low", F.timestamp_micros("low_at").alias("low_at"), "high", F.timestamp_micros("high_at").alias("high_at"),
    )
