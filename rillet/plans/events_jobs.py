"""The window and alert jobs applied to the shared ``events`` table.

Each user is a sensor: ``info`` is the user id as text, ``seq`` the event id.
Event ids may repeat, so rows are ordered by ``(ts, seq, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import trends, windows
from rillet.plans.common import read_table
from rillet.sources.readings import readings_from_events

ORDER = ("ts", "seq", "value")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return readings_from_events(read_table(spark, base, "events"))


def events_sliding_min(spark: SparkSession, base: str) -> DataFrame:
    """Minimum per user over 15 s windows sliding by 5 s."""
    return windows.sliding_min(_events(spark, base))


def events_window_groups(spark: SparkSession, base: str) -> DataFrame:
    """Rows per user in 15 h windows sliding by 5 h."""
    return windows.window_count(_events(spark, base), size="15 hours", slide="5 hours")


def events_window_range(spark: SparkSession, base: str) -> DataFrame:
    """Minimum and maximum value per user and UTC day."""
    return windows.window_range(_events(spark, base), size="1 day", slide="1 day").drop("n")


def events_jump_detect(spark: SparkSession, base: str, threshold: float = 100.0) -> DataFrame:
    """User-days whose value range exceeds ``threshold``."""
    return windows.jump_detect(_events(spark, base), threshold=threshold, size="1 day", slide="1 day")


def events_rise_alert(spark: SparkSession, base: str) -> DataFrame:
    """Sustained-rise alerts with a one-day deadline per user."""
    return trends.rise_alert(_events(spark, base), order=ORDER, duration="1 day", bucket="1 day")


def events_value_change(spark: SparkSession, base: str) -> DataFrame:
    """Each event labelled rise, fall or flat against the user's previous one."""
    return trends.value_change(_events(spark, base), order=ORDER, bucket="1 day").select(
        "seq", "info", "ts", "value", "prev_value", "change"
    )
