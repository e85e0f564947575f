"""All sensors on one time grid, each point with the sensor's last value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.windows import floor_div


def last_on_grid(readings: DataFrame, step: str = "1 minute", hold: str = "5 minutes") -> DataFrame:
    """Per sensor and multiple of ``step``, the last reading if it is less than ``hold`` old.

    Output: ``info, minute, value, ts``, where ``minute`` is the grid point and ``ts``
    the reading's own time.  Readings are first reduced to the last one before each
    grid point, so that what is scanned per sensor grows with its time span, not
    with its readings.  Each of these then fills the grid up to the next one.
    """
    step_us, hold_us = interval_micros(step), interval_micros(hold)
    if hold_us < step_us or hold_us % step_us:
        raise ValueError("hold must be a multiple of step")
    point = -floor_div(-F.unix_micros("ts"), step_us)
    cells = readings.groupBy("info", point.alias("_point")).agg(F.max(F.struct("ts", "seq", "value")).alias("_last"))
    following = F.lead("_point").over(Window.partitionBy("info").orderBy("_point"))
    end = F.least(F.col("_point") + F.lit(hold_us // step_us), following) - F.lit(1)
    filled = cells.withColumn("_end", end).withColumn("_point", F.explode(F.sequence("_point", "_end")))
    return filled.select(
        "info", F.timestamp_micros(F.col("_point") * F.lit(step_us)).alias("minute"), "_last.value", "_last.ts"
    )
