"""Sums of doubles that come out the same however the rows are divided.

Adding doubles rounds after every step, so a plain sum depends on the order.
Here each value is split into two whole numbers and a power of two.  Whole
numbers add up without rounding, in any order and on the map side too, one pair
of sums for each power of two in a group.  The few pairs of a group are put
together at the end and rounded once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rillet.functions.time import interval_micros
from rillet.operators.windows import floor_div

#: Bits of the lower part; the upper part has at most two more.  Long sums of
#: them hold over ten billion rows a group, beyond which Spark reports an overflow.
PART_BITS = 27


def _exponent(value: Column) -> Column:
    """The power of two next to ``value``, give or take one; 0 for zero."""
    return F.coalesce(F.floor(F.log2(F.abs(value))), F.lit(0)).cast("int")


def _parts(value: Column, exponent: Column) -> tuple[Column, Column]:
    """Whole numbers with ``value = (upper * 2**27 + lower) * 2**(exponent - 54)``."""
    shift = F.lit(PART_BITS) - exponent
    half = F.shiftright(shift, 1)
    # in two steps, as the factor for the smallest doubles is itself no double
    scaled = value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), shift - half)
    upper = scaled.cast("long")
    return upper, ((scaled - upper) * F.lit(float(1 << PART_BITS))).cast("long")


def _rounded(sums):
    """The sum of all parts, rounded once to the nearest double."""
    least = min(part["exponent"] for part in sums)
    total = sum(((part["upper"] << PART_BITS) + part["lower"]) << (part["exponent"] - least) for part in sums)
    unit = least - 2 * PART_BITS
    try:
        return float(total << unit) if unit >= 0 else total / (1 << -unit)
    except OverflowError:
        return math.copysign(math.inf, total)


def exact_agg(df: DataFrame, keys: list[str], value: str, out: str, **others: tuple[Column, Column]) -> DataFrame:
    """Per ``keys``, ``out``: the exact sum of the finite doubles in ``value``.

    ``others`` names further aggregates: the first column of a pair aggregates
    rows, the second aggregates those results, under the same name, once more.
    """
    upper, lower = _parts(F.col(value), F.col("_exponent"))
    sums = df.withColumn("_exponent", _exponent(F.col(value))).groupBy(*keys, "_exponent").agg(
        F.sum(upper).alias("_upper"), F.sum(lower).alias("_lower"),
        *[first.alias(name) for name, (first, _) in others.items()],
    )
    part = F.struct(F.col("_exponent").alias("exponent"), F.col("_upper").alias("upper"), F.col("_lower").alias("lower"))
    return sums.groupBy(*keys).agg(
        F.collect_list(part).alias("_sums"), *[again.alias(name) for name, (_, again) in others.items()]
    ).withColumn(out, F.udf(_rounded, DoubleType())("_sums")).drop("_sums")


def daily_report(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: count, first and last value, minimum, maximum, exact sum and mean.

    ``readings`` holds ``seq, info, ts, value`` with finite values, each reading once.
    """
    day = F.date_from_unix_date(floor_div(F.unix_micros("ts"), interval_micros("1 day")).cast("int"))
    place = F.struct("ts", "seq", "value")
    # adding 0.0 turns a negative zero into a positive one, which compares as equal
    value = F.col("value") + F.lit(0.0)
    found = exact_agg(
        readings.withColumn("day", day), ["info", "day"], "value", "value_sum",
        n=(F.count(F.lit(1)), F.sum("n")),
        first=(F.min(place), F.min("first")),
        last=(F.max(place), F.max("last")),
        min_value=(F.min(value), F.min("min_value")),
        max_value=(F.max(value), F.max("max_value")),
    )
    return found.select(
        "info", "day", "n", F.col("first.value").alias("first_value"), F.col("last.value").alias("last_value"),
        "min_value", "max_value", "value_sum", (F.col("value_sum") / F.col("n")).alias("value_avg"),
    )
