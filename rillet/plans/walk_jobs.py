"""Jobs over seeded random-walk readings spanning the real feed's arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.records import record_line
from rillet.operators import trends, windows
from rillet.plans.common import read_table, save_lines, save_table
from rillet.sinks.text import delimited_line
from rillet.sources.walk import walk_like

SEED = 7


def _walk(spark: SparkSession, base: str, sensors: int = 10, seed: int = SEED) -> DataFrame:
    return walk_like(spark, read_table(spark, base, "readings"), sensors=sensors, seed=seed)


def random_walk(spark: SparkSession, base: str, sensors: int = 10, seed: int = SEED) -> DataFrame:
    """``sensors`` random walks ticking every two seconds over the arrival span."""
    return _walk(spark, base, sensors, seed)


def random_walk_print(spark: SparkSession, base: str, sensors: int = 10, seed: int = SEED) -> DataFrame:
    """The random-walk readings written as ``DataReading(...)`` text lines."""
    walk = _walk(spark, base, sensors, seed)
    path = save_lines(spark, walk, record_line(), "random_walk-lines")
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def walk_sliding_min(spark: SparkSession, base: str, sensors: int = 10, seed: int = SEED) -> DataFrame:
    """Sliding minimum over generated readings, which are written out first;
    results go through a single writer."""
    walk = save_table(spark, _walk(spark, base, sensors, seed), "walk-readings")
    result = save_table(spark, windows.sliding_min(walk), "walk_sliding_min")
    save_lines(spark, result, delimited_line("info", "window_start", "window_end", "min_value"),
               "walk_sliding_min-lines", writers=1)
    return result


def walk_rise_alert(spark: SparkSession, base: str, sensors: int = 10, seed: int = SEED) -> DataFrame:
    """Rise alerts over generated readings, which are written out first."""
    walk = save_table(spark, _walk(spark, base, sensors, seed), "walk-readings")
    return trends.rise_alert(walk.select("seq", "info", "ts", "value"))
