"""Seeded synthetic readings: one Gaussian random walk per sensor.

Sensor ``i`` (1..N) starts at 36 plus one standard normal draw, and every tick
-- including the first -- adds another draw, so tick ``k`` has variance
``k + 2``.  Ticks are two seconds apart and shared by all sensors.

Noise comes from hashing ``(seed, sensor, tick, stream)`` rather than from a
random generator, so the rows are identical whatever the partitioning, and
normal draws use the Box-Muller transform on two hashed uniforms.  The walk is
the running sum of the draws per sensor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Defaults of the sensor simulator: sensor name prefix ("test data"), metric
# name, starting level and tick spacing in milliseconds.
SENSOR_PREFIX = "测试数据"
METRIC = "volt"
START_LEVEL = 36.0
TICK_MS = 2000

_MANTISSA = float(1 << 53)


def _uniform(seed: int, sensor: Column, tick: Column, stream: int) -> Column:
    """A uniform draw in the open interval (0, 1) from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), sensor, tick, F.lit(stream))
    bits = F.shiftrightunsigned(h, 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_MANTISSA)


def normal_draw(seed: int, sensor: Column, tick: Column, stream: int = 0) -> Column:
    """A standard normal draw, deterministic in its arguments (Box-Muller)."""
    u1 = _uniform(seed, sensor, tick, 2 * stream)
    u2 = _uniform(seed, sensor, tick, 2 * stream + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_walk(
    spark: SparkSession,
    start_ms: int,
    ticks: int,
    sensors: int = 10,
    seed: int = 0,
    prefix: str = SENSOR_PREFIX,
    metric: str = METRIC,
    tick_ms: int = TICK_MS,
    partitions: int | None = None,
) -> DataFrame:
    """``sensors x ticks`` readings ``time, info, ID, value, ts, seq``.

    ``time`` is the tick's epoch milliseconds as text, ``ts`` that instant and
    ``seq = k * sensors + i``.  The running sum is partitioned by sensor, so a
    task holds one sensor's ``ticks`` rows: bounded by the time span, not by
    the number of sensors.
    """
    if ticks < 0 or sensors < 0:
        raise ValueError("ticks and sensors must be non-negative")
    n_rows = sensors * ticks
    base = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(n_rows)
    i = (F.col("id") % sensors + 1).cast("long")
    k = F.expr(f"id div {int(sensors)}") if sensors else F.lit(0).cast("long")
    steps = base.select(i.alias("i"), k.alias("k")).withColumn(
        "z", normal_draw(seed, F.col("i"), F.col("k"), 0)
    ).withColumn(
        "z",
        F.col("z") + F.when(F.col("k") == 0, normal_draw(seed, F.col("i"), F.col("k"), 1)).otherwise(0.0),
    )
    walk = Window.partitionBy("i").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    ms = F.lit(start_ms) + F.col("k") * F.lit(tick_ms)
    return steps.select(
        ms.cast("string").alias("time"),
        F.concat(F.lit(prefix), F.col("i").cast("string")).alias("info"),
        F.lit(metric).alias("ID"),
        (F.lit(START_LEVEL) + F.sum("z").over(walk)).alias("value"),
        F.timestamp_millis(ms).alias("ts"),
        (F.col("k") * sensors + F.col("i")).alias("seq"),
    )


def walk_span(readings: DataFrame, tick_ms: int = TICK_MS) -> tuple[int, int]:
    """``(start_ms, ticks)`` covering the arrival times of a readings table.

    Start is the earliest arrival truncated to whole milliseconds; ticks run
    every ``tick_ms`` up to the latest arrival.  One aggregate row reaches the
    driver.
    """
    row = readings.select(
        F.min(F.unix_micros("arrived")).alias("lo"), F.max(F.unix_micros("arrived")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return 0, 0
    start_ms = row["lo"] // 1000
    ticks = (row["hi"] - start_ms * 1000) // (tick_ms * 1000) + 1
    return int(start_ms), int(ticks)


def walk_like(
    spark: SparkSession,
    readings: DataFrame,
    sensors: int = 10,
    seed: int = 0,
    prefix: str = SENSOR_PREFIX,
) -> DataFrame:
    """A random walk spanning the arrival times of ``readings``."""
    start_ms, ticks = walk_span(readings)
    return random_walk(spark, start_ms, ticks, sensors=sensors, seed=seed, prefix=prefix)
