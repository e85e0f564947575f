"""Value changes and the sustained-rise alert, on batch tables.

The alert is a small state machine per sensor, applied in event order: a
reading above its predecessor arms a deadline ``duration`` later unless one is
pending, a lower reading cancels the pending deadline, an equal one does
nothing, and a deadline fires when it is reached (a deadline at or before a
reading's time fires before that reading applies; deadlines still pending at
the end fire too).

It is evaluated without replaying rows one by one:

* Only rises and falls matter, and a fall resets everything, so the rises
  between two falls form a *run*.
* Inside a run, a rise whose previous rise lies ``duration`` or more earlier
  (or that opens the run) always arms: whatever was armed before has fired.
  These *anchors* cut runs into *segments* of rises less than ``duration``
  apart, and segments are independent of each other.
* Within a segment the armed rises are a greedy chain -- the anchor, then the
  first rise at least ``duration`` after the last armed one -- computed with a
  fold over sorted rise times.  A fold never sees more than one time bucket: a
  long climb is cut at bucket ends into *pieces*.  For each piece a small table
  says which rise is armed last for every rise that can be armed first.
  Chaining these tables gives each piece's start, and all pieces are then
  folded apart from each other.
* Only the last armed deadline of a segment can be cancelled, by the fall that
  ends the run, when that fall comes before the deadline.

Every step is a built-in window, join or aggregate on ``(sensor, time
bucket)`` partitions (see :mod:`rillet.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.records import alert_message
from rillet.functions.time import interval_micros
from rillet.operators.ordered import BUCKET, neighbours, order_key, previous_value
from rillet.session import stage


def value_change(
    readings: DataFrame,
    key: str = "info",
    order: Sequence[str] = ("ts", "seq"),
    initial: float | None = 0.0,
    bucket: str = BUCKET,
) -> DataFrame:
    """Label each reading ``rise``, ``fall`` or ``flat`` against the key's previous one.

    Adds ``prev_value`` (``initial`` for a key's first reading) and ``change``.
    """
    with_prev = previous_value(readings, key, list(order), initial=initial, ts=order[0], bucket=bucket)
    change = (
        F.when(F.col("value") > F.col("prev_value"), F.lit("rise"))
        .when(F.col("value") < F.col("prev_value"), F.lit("fall"))
        .when(F.col("value") == F.col("prev_value"), F.lit("flat"))
    )
    return with_prev.withColumn("change", change).drop("_b")


def rise_alert(
    readings: DataFrame,
    key: str = "info",
    order: Sequence[str] = ("ts", "seq"),
    duration: str = "5 seconds",
    initial: float | None = 0.0,
    bucket: str | Column = BUCKET,
    staged: bool = True,
    linked: bool = False,
) -> DataFrame:
    """Fired alerts ``key, armed_at, fired_at, message`` of valid readings.

    ``readings`` holds ``key``, the ``order`` columns (time first) and
    ``value``; ``order`` must be total within a key.  ``initial`` is the value
    before a key's first reading; ``None`` makes the first reading only set
    the previous value.  ``bucket`` cuts a key's rows into stretches (see
    :func:`rillet.operators.ordered.with_bucket`).  ``staged`` writes the pieces of climbs, which are
    read more than once, to the shared checkpoint folder (see :func:`rillet.session.stage`).  ``linked`` readings are a
    written table with the columns that :func:`rillet.operators.ordered.previous_value` adds,
    null before a key's first reading; those equal to the one before may be left out.
    """
    order = list(order)
    ts = order[0]
    d_us = interval_micros(duration)
    with_prev = readings if linked else previous_value(readings, key, order, initial=None, ts=ts, bucket=bucket)
    before = F.col("prev_value") if initial is None else F.coalesce("prev_value", F.lit(float(initial)))
    # Rises and falls only; flat readings and a first reading without a
    # previous value change nothing.
    moves = (
        with_prev.where(F.col("value") != before)
        .withColumn("_rise", F.col("value") > before)
        .withColumn("_t", F.unix_micros(F.col(ts)))
        .select(key, *[c for c in order if c != key], "_b", "_rise", "_t")
    )
    beside = neighbours(moves, key, order, ["_rise", "_t"])
    prev, nxt = F.col("_prev"), F.col("_next")
    anchor = prev.isNull() | ~prev["_rise"] | (prev["_t"] <= F.col("_t") - F.lit(d_us))
    # Numbers a bucket's segments; rises before its first anchor continue a
    # segment of an earlier bucket and get 0.
    so_far = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        beside.where(F.col("_rise"))
        .withColumn("_seg", F.sum(anchor.cast("int")).over(so_far))
        .groupBy(key, "_b", "_seg")
        .agg(F.sort_array(F.collect_set("_t")).alias("_times"), F.max_by(nxt, order_key(order)).alias("_after"))
    )
    after = F.col("_after")
    goes_on = F.coalesce(after["_rise"] & (after["_t"] < F.array_max("_times") + F.lit(d_us)), F.lit(False))
    pieces = pieces.withColumn("_open", goes_on)
    pieces = stage(pieces, "rise-pieces") if staged else pieces
    whole = (F.col("_seg") > 0) & ~F.col("_open")
    started = pieces.where(whole).select(key, "_times", "_after", F.lit(None).cast("bigint").alias("_last")).unionByName(
        _chain_pieces(pieces.where(~whole), key, d_us)
    )
    armed = started.select(key, F.explode(_armed("_times", F.col("_last"), d_us)).alias("_a"), "_after")
    cancelled = after.isNotNull() & ~after["_rise"] & (after["_t"] < F.col("_a") + F.lit(d_us))
    return armed.where(~cancelled).select(
        key,
        F.timestamp_micros("_a").alias("armed_at"),
        F.timestamp_micros(F.col("_a") + F.lit(d_us)).alias("fired_at"),
        alert_message(key).alias("message"),
    )


def _armed(times: str, last: Column, d_us: int) -> Column:
    """The rises of ``times`` that arm a deadline if ``last`` was the last one to do so before."""
    start = F.struct(F.array().cast("array<bigint>").alias("armed"), last.alias("last"))

    def step(acc: Column, t: Column) -> Column:
        arms = acc["last"].isNull() | (t >= acc["last"] + F.lit(d_us))
        return F.when(
            arms, F.struct(F.array_append(acc["armed"], t).alias("armed"), t.alias("last"))
        ).otherwise(acc)

    return F.aggregate(times, start, step)["armed"]


def _chain_pieces(pieces: DataFrame, key: str, d_us: int) -> DataFrame:
    """``_last``, the last armed rise before each piece of the segments that cross bucket ends.

    Rises of a segment are less than the duration apart, so the first one armed
    in a later piece lies within two durations of the piece's first rise.
    ``_after`` becomes the event after the whole segment.
    """
    first = F.get("_times", 0)
    reach = F.when(F.col("_seg") == 0, first + F.lit(2 * d_us)).otherwise(first + F.lit(1))

    def last_from(start: Column) -> Column:
        later = F.filter("_times", lambda t: t > start)
        return F.aggregate(later, start, lambda last, t: F.when(t >= last + F.lit(d_us), t).otherwise(last))

    ways = F.transform(
        F.filter("_times", lambda t: t < reach), lambda t: F.struct(t.alias("first"), last_from(t).alias("last"))
    )
    in_order = Window.partitionBy(key).orderBy("_b", "_seg")
    place = F.struct("_b", "_seg")
    climbs = (
        pieces.select(key, "_b", "_seg", "_after", ways.alias("_ways"))
        .withColumn("_climb", F.sum((F.col("_seg") > 0).cast("int")).over(in_order))
        .groupBy(key, "_climb")
        .agg(
            F.sort_array(F.collect_list(F.struct("_b", "_seg", "_ways"))).alias("_pieces"),
            F.max_by("_after", place).alias("_after"),
        )
    )
    start = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast("array<struct<_b:bigint,_seg:bigint,_last:bigint>>").alias("starts"),
    )

    def step(acc: Column, piece: Column) -> Column:
        last = acc["last"]
        way = F.get(F.filter(piece["_ways"], lambda w: last.isNull() | (w["first"] >= last + F.lit(d_us))), 0)
        begun = F.struct(piece["_b"].alias("_b"), piece["_seg"].alias("_seg"), last.alias("_last"))
        return F.struct(
            F.coalesce(way["last"], last).alias("last"), F.array_append(acc["starts"], begun).alias("starts")
        )

    starts = climbs.select(key, "_after", F.inline(F.aggregate("_pieces", start, step)["starts"]))
    return pieces.drop("_after").join(starts, [key, "_b", "_seg"]).select(key, "_times", "_after", "_last")
