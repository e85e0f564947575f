"""Removing re-delivered readings.

A reading delivered again carries a new ``seq`` but equal ``time``, ``info``,
``ID`` and ``value``.  Grouping on those four fields treats null as equal to
null and NaN as equal to NaN, as Spark normalises floating-point keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ("time", "info", "ID", "value")


def first_deliveries(raw: DataFrame, identity: tuple[str, ...] = IDENTITY) -> DataFrame:
    """One row per reading, the delivery with the smallest ``seq``.

    Output: ``seq, time, info, ID, value, arrived``.  The aggregation is
    partial on the map side, so repeats collapse before the shuffle; the key
    space is the readings themselves, so no key gathers many rows.
    """
    # numbers and timestamps only, so that the aggregation hashes instead of sorting
    return (
        raw.groupBy(*identity)
        .agg(F.min("seq").alias("first_seq"), F.min_by("arrived", "seq").alias("first_arrived"))
        .select(F.col("first_seq").alias("seq"), *identity, F.col("first_arrived").alias("arrived"))
    )
