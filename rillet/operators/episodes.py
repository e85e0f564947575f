"""Jumps of a sensor's value, told apart as passing spikes and lasting shifts.

A jump opens an episode unless one is open.  The episode ends when the value
comes back near to what it was before the jump, or when a horizon has passed.

When an episode that opens at a given jump would end depends on the readings
within the horizon only.  Which jumps do open one depends on those before, so a
sensor is cut into time buckets, and for each jump that may be a bucket's first
to open an episode it is found out when the last episode of that bucket ends.
Following these ends from bucket to bucket, a few rows each, gives every
bucket's first episode, and from there the buckets are worked out apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.ordered import previous_value
from rillet.session import stage

_JUMP = "info string, _b long, t long, seq long, before double, value double, end_t long, end_seq long"
_EXITS = ", exit_t long, exit_seq long, may_be_first boolean"
#: Comes before any delivery number: an end with it does not include readings at its time.
_BEFORE_ALL = -(2**63)


def _jumps(table: pa.Table, threshold: float, horizon_us: int, bucket_us: int) -> pa.Table:
    """The jumps of one bucket, and how an episode that opens there would go on."""
    table = table.sort_by([("t", "ascending"), ("seq", "ascending")])
    t, seq, value, before, own = (table.column(name).to_numpy() for name in ("t", "seq", "value", "before", "own"))
    with np.errstate(invalid="ignore"):
        jumps = np.flatnonzero(own & (np.abs(value - before) > threshold))
        ends, following = [], []
        for at, limit in zip(jumps, np.searchsorted(t, t[jumps] + horizon_us), strict=True):
            back = np.flatnonzero(np.abs(value[at + 1 : limit] - before[at]) <= threshold)
            if len(back):
                limit = at + 2 + back[0]
                ends.append((t[limit - 1], seq[limit - 1]))
            else:
                ends.append((t[at] + horizon_us, _BEFORE_ALL))
            following.append(np.searchsorted(jumps, limit))
    exits = list(ends)
    for k in reversed(range(len(jumps))):
        if following[k] < len(jumps):
            exits[k] = exits[following[k]]
    # An episode of an earlier bucket may still be open within the horizon, but not at the first jump after it.
    late = t[jumps] >= table.column("_b")[0].as_py() * bucket_us + horizon_us
    first = ~late | (np.cumsum(late) == 1)
    (end_t, end_seq), (exit_t, exit_seq) = (np.array(x, np.int64).reshape(-1, 2).T for x in (ends, exits))
    found = table.select(["info", "_b", "t", "seq", "before", "value"]).take(pa.array(jumps))
    for name, column in {"end_t": end_t, "end_seq": end_seq, "exit_t": exit_t, "exit_seq": exit_seq, "may_be_first": first}.items():
        found = found.append_column(name, pa.array(column))
    return found


def _first_episodes(table: pa.Table) -> pa.Table:
    """The jump that opens the first episode of each of a sensor's buckets, if any does."""
    table = table.sort_by([("t", "ascending"), ("seq", "ascending")])
    free, done, found = (_BEFORE_ALL, _BEFORE_ALL), None, []
    names = ("_b", "t", "seq", "exit_t", "exit_seq")
    for row, (bucket, *at, exit_t, exit_seq) in enumerate(zip(*(table.column(n).to_pylist() for n in names), strict=True)):
        if bucket != done and tuple(at) > free:
            found.append(row)
            free, done = (exit_t, exit_seq), bucket
    return table.take(pa.array(found, pa.int64())).select(["info", "_b", "t", "seq"])


def _episodes(table: pa.Table) -> pa.Table:
    """The jumps of one bucket that open an episode."""
    table = table.sort_by([("t", "ascending"), ("seq", "ascending")])
    free, found = (table.column("first_t")[0].as_py(), table.column("first_seq")[0].as_py() - 1), []
    for row, (t, seq, *end) in enumerate(zip(*(table.column(n).to_pylist() for n in ("t", "seq", "end_t", "end_seq")), strict=True)):
        if (t, seq) > free:
            found.append(row)
            free = tuple(end)
    return table.take(pa.array(found, pa.int64())).drop_columns(["first_t", "first_seq"])


def jump_episodes(
    readings: DataFrame, threshold: float = 5.0, horizon: str = "15 seconds", bucket: str = "1 hour"
) -> DataFrame:
    """One row per episode: ``seq, info, opened_at, before, value, outcome, ended_at``.

    ``readings`` has ``info, ts, seq, value``, all set; ``seq`` orders readings of
    one time and must differ between them.  A value that differs from the one
    before it by more than ``threshold`` opens an episode.  It ends as ``spike`` at
    the first later reading within the horizon that differs from ``before`` by at
    most the threshold, and that reading opens none; otherwise it ends as ``shift``
    when the horizon has passed.  ``bucket`` must be longer than the horizon.
    """
    horizon_us, bucket_us = interval_micros(horizon), interval_micros(bucket)
    if bucket_us <= horizon_us:
        raise ValueError("bucket must be longer than horizon")
    rows = previous_value(readings, "info", ["ts", "seq"], out="before", initial=None, bucket=bucket).select(
        "info", "_b", F.unix_micros("ts").alias("t"), F.col("seq").cast("long").alias("seq"), "value", "before"
    )
    # Each bucket also sees the readings within the horizon after its end.
    ahead = rows.where(F.pmod("t", F.lit(bucket_us)) < horizon_us).withColumn("_b", F.col("_b") - 1)
    seen = rows.withColumn("own", F.lit(True)).unionByName(ahead.withColumn("own", F.lit(False)))

    def jumps_of(table: pa.Table) -> pa.Table:
        return _jumps(table, threshold, horizon_us, bucket_us)

    jumps = stage(seen.groupBy("info", "_b").applyInArrow(jumps_of, _JUMP + _EXITS), "jumps")
    first = jumps.where("may_be_first").groupBy("info").applyInArrow(_first_episodes, "info string, _b long, t long, seq long")
    first = first.select("info", "_b", F.col("t").alias("first_t"), F.col("seq").alias("first_seq"))
    opened = jumps.drop("exit_t", "exit_seq", "may_be_first").join(first, ["info", "_b"])
    return opened.groupBy("info", "_b").applyInArrow(_episodes, _JUMP).select(
        "seq", "info", F.timestamp_micros("t").alias("opened_at"), "before", "value",
        F.when(F.col("end_seq") == _BEFORE_ALL, "shift").otherwise("spike").alias("outcome"),
        F.timestamp_micros("end_t").alias("ended_at"),
    )
