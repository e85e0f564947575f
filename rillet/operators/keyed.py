"""Keyed projections and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.readings import valid_value


def sensor_value_pairs(readings: DataFrame) -> DataFrame:
    """Each reading reduced to ``seq, info, value``, unchanged."""
    return readings.select("seq", "info", "value")


def keyed_sum(df: DataFrame, key: str = "info", value: str = "value") -> DataFrame:
    """Rows with a usable ``value`` counted and summed per key: ``key, n, value_sum``.

    Partial sums are built map-side, so a key with many rows is reduced
    before the shuffle.
    """
    return (
        df.where(valid_value(value))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("value_sum"))
    )
