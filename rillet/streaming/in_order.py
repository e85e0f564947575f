"""Per-sensor rules over a stream whose readings arrive out of order.

Readings are put back in order before a rule sees them.  A sensor's state holds

* ``waiting`` -- readings that an earlier one may still precede, and
* ``memory``  -- the last value handed to the rule, and when its pending deadline
  was armed.

Once the watermark passes a reading's time, anything earlier would be dropped as
late, so all waiting readings up to it go to the rule in ``(ts, seq)`` order.  An
event-time timer at the earliest waiting reading or deadline wakes a sensor that
has gone quiet.

A micro-batch is written before the stream reads it: packed into one row per
sensor and stretch of time, beside the watermark that it will leave behind.  So
only its last few seconds of readings go through the state.

Results are written once, when nothing can change them.  Those that still can
are computed from the checkpointed state when the results are read, which
leaves the state as it is: the stream can go on later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rillet.functions.records import ALERT_SUFFIX
from rillet.functions.time import interval_micros
from rillet.operators.ordered import with_bucket
from rillet.sources.tables import path_exists, stream_folder
from rillet.streaming.jobs import run_until_drained

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WAITING, MEMORY = "t_us long, seq long, value double", "prev double, armed long"
#: Spark drops times up to the epoch from a stream's first micro-batch, and hands
#: over times up to the year 2262.  So the watermark runs on a clock that is a day
#: ahead and stands still outside these bounds.
AHEAD_US, CLOCK_END_US = 86_400_000_000, 9_223_000_000_000_000
PACKED = "info string, clock timestamp, next_ms long, t_us array<long>, seq array<long>, value array<double>"
#: Readings that a rule gets, and rows that it returns, at a time.
PIECE = 100_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

Reading = tuple[int, int, float]
Memory = tuple[float | None, int | None]


class ReadingsInOrder(StatefulProcessor):
    """Base of the rules: keeps the state and hands readings over in order.

    A rule gives the schema of its results and :meth:`fold`, or :meth:`emit` for whole columns.
    """

    schema: str

    def fold(self, key: str, memory: Memory, readings: Iterable[Reading], until_us: float) -> tuple[Memory, list[tuple]]:
        """The memory after ``readings``, with time moved on to ``until_us``, and the rows to emit."""
        raise NotImplementedError

    def emit(self, key: str, memory: Memory, readings: pd.DataFrame, until_us: float) -> tuple[Memory, pd.DataFrame]:
        """As :meth:`fold`, for readings and results in columns."""
        rows = zip(*(readings[name].tolist() for name in ("t_us", "seq", "value")), strict=True)
        memory, found = self.fold(key, memory, rows, until_us)
        return memory, self._frame(found)

    def deadline(self, memory: Memory) -> int | None:
        """When the rule must run again even if no reading comes."""
        return None

    def _frame(self, rows: list[tuple] | dict) -> pd.DataFrame:
        fields = [field.split() for field in self.schema.split(", ")]
        frame = pd.DataFrame(rows, columns=[name for name, _ in fields])
        for name, kind in fields:
            if kind == "timestamp":
                frame[name] = pd.Series(frame[name].to_numpy("datetime64[us]")).dt.tz_localize("UTC")
        return frame

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", WAITING)
        self.memory = handle.getValueState("memory", MEMORY)

    def _hand_over(self, key: str, fresh: pd.DataFrame, watermark_ms: int, next_ms: int = 0) -> Iterator[pd.DataFrame]:
        passed, until = (ms * 1000 - AHEAD_US if ms else float("-inf") for ms in (watermark_ms, max(watermark_ms, next_ms)))
        readings = fresh[fresh["t_us"] > passed]
        if self.waiting.exists():
            known = pd.DataFrame([tuple(row) for row in self.waiting.get()], columns=list(fresh.columns))
            readings = pd.concat([known, readings]) if len(readings) else known
        readings = readings.iloc[np.lexsort([readings[name] for name in ("value", "seq", "t_us")])]
        ready = int((readings["t_us"] <= until).sum())
        memory = tuple(self.memory.get()) if self.memory.exists() else (None, None)
        for start in range(0, max(ready, 1), PIECE):
            end = min(start + PIECE, ready)
            memory, rows = self.emit(key, memory, readings.iloc[start:end], until if end == ready else float("-inf"))
            if len(rows):
                yield rows
        self.memory.update(memory)
        self.waiting.clear()
        left = readings.iloc[ready:]
        if len(left):
            self.waiting.put(list(zip(*(left[name].tolist() for name in left), strict=True)))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        due = [time for time in (int(left["t_us"].iloc[0]) if len(left) else None, self.deadline(memory)) if time is not None]
        if due:
            self.handle.registerTimer(max(1, -(-(min(due) + AHEAD_US) // 1000)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        packed = pd.concat(list(rows))
        fresh = pd.DataFrame({name: np.concatenate(packed[name].tolist()) for name in ("t_us", "seq", "value")})
        yield from self._hand_over(key[0], fresh, timerValues.getCurrentWatermarkInMs(), int(packed["next_ms"].max()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        none = pd.DataFrame({"t_us": np.empty(0, "int64"), "seq": np.empty(0, "int64"), "value": np.empty(0)})
        yield from self._hand_over(key[0], none, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


class RiseAlerts(ReadingsInOrder):
    """A rise arms a deadline unless one is pending, a fall cancels it, and one that is reached alerts."""

    schema = "info string, armed_at timestamp, fired_at timestamp, message string"

    def __init__(self, duration: str = "5 seconds", initial: float | None = 0.0):
        self.duration_us, self.initial = interval_micros(duration), initial

    def deadline(self, memory: Memory) -> int | None:
        return None if memory[1] is None else memory[1] + self.duration_us

    def fold(self, key: str, memory: Memory, readings: Iterable[Reading], until_us: float) -> tuple[Memory, list[tuple]]:
        prev, armed = memory
        prev, fired = self.initial if prev is None else prev, []
        for time, _, value in readings:
            if armed is not None and armed + self.duration_us <= time:
                fired.append(armed)
                armed = None
            if prev is not None and value > prev and armed is None:
                armed = time
            elif prev is not None and value < prev:
                armed = None
            prev = value
        if armed is not None and armed + self.duration_us <= until_us:
            fired.append(armed)
            armed = None
        return (prev, armed), [(key, at, at + self.duration_us, key + ALERT_SUFFIX) for at in fired]


class ValueChanges(ReadingsInOrder):
    """Each reading with the sensor's previous value, as a rise, a fall or flat."""

    schema = "seq long, info string, ts timestamp, value double, prev_value double, change string"

    def __init__(self, initial: float = 0.0):
        self.initial = initial

    def emit(self, key: str, memory: Memory, readings: pd.DataFrame, until_us: float) -> tuple[Memory, pd.DataFrame]:
        value = readings["value"].to_numpy("float64")
        values = np.concatenate([[self.initial if memory[0] is None else memory[0]], value])
        prev = values[:-1]
        change = np.array(["fall", "flat", "rise"], dtype=object)[1 + (value > prev) - (value < prev).astype(int)]
        found = {"seq": readings["seq"].to_numpy(), "info": key, "ts": readings["t_us"].to_numpy(), "value": value,
                 "prev_value": prev, "change": change}
        return (float(values[-1]), None), self._frame(found)


def _clock(time: Column) -> Column:
    """The watermark's clock, in microseconds, at an event time."""
    return F.least(F.greatest(time, F.lit(1000 - AHEAD_US)), F.lit(CLOCK_END_US - AHEAD_US)) + F.lit(AHEAD_US)


def pack_readings(readings: DataFrame, next_ms: int) -> DataFrame:
    """One row per sensor and stretch of time, with its readings as arrays in order."""
    rows = with_bucket(readings).select(
        "info", "_b", F.unix_micros("ts").alias("t_us"), F.col("seq").cast("long"), F.col("value").cast("double")
    )
    packed = rows.groupBy("info", "_b").agg(
        F.timestamp_micros(_clock(F.max("t_us"))).alias("clock"),
        F.sort_array(F.collect_list(F.struct("t_us", "seq", "value"))).alias("_rows"),
    )
    return packed.select("info", "clock", F.lit(next_ms).cast("long").alias("next_ms"), "_rows.t_us", "_rows.seq", "_rows.value")


def emit_in_order(readings: DataFrame, rule: ReadingsInOrder, folder: str, delay: str) -> None:
    """Run ``rule`` over ``info, ts, seq, value`` as a stream, and write its final rows.

    ``micro_batch`` numbers the micro-batches in their order; the stream stops after
    each.  Readings at or before the largest event time of earlier micro-batches, less
    ``delay``, are dropped.  Called again with the same ``folder``, the stream goes on
    with the micro-batches that are new.  A sensor's readings of one micro-batch are
    sorted in one task, so micro-batches must be small enough for that.
    """
    spark = readings.sparkSession
    # The state lives in RocksDB: timers and list state need it.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)

    def run() -> None:
        rows = stream_folder(spark, f"{folder}/packed", PACKED).withWatermark("clock", delay)
        results = rows.groupBy("info").transformWithStateInPandas(
            statefulProcessor=rule, outputStructType=rule.schema, outputMode="Append", timeMode="EventTime"
        )
        writer = results.writeStream.format("parquet").option("path", f"{folder}/emitted").outputMode("append")
        # Opening a part of the state takes longer than most sensors' readings do, and each
        # micro-batch opens all of them: so there are only a few for each core.
        configured = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(configured), 2 * spark.sparkContext.defaultParallelism)))
        try:
            run_until_drained(writer, f"{folder}/checkpoint")
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, configured)

    clocks = readings.groupBy("micro_batch").agg(_clock(F.max(F.unix_micros("ts"))).alias("clock"))
    clocks = clocks.orderBy("micro_batch").collect()
    packed = {row["micro_batch"]: f"{folder}/packed/{row['micro_batch']}" for row in clocks}
    new = {number for number, path in packed.items() if not path_exists(spark, f"{path}/_SUCCESS")}
    if len(new) < len(packed):
        # the last one may have been written just before a stop
        run()
    latest = 0
    for number, clock in clocks:
        latest = max(latest, clock)
        if number in new:
            next_ms = max(0, latest // 1000 - interval_micros(delay) // 1000)
            rows = readings.where(F.col("micro_batch") == number)
            pack_readings(rows, next_ms).write.mode("overwrite").parquet(packed[number])
            run()


def emitted_in_order(spark: SparkSession, rule: ReadingsInOrder, folder: str) -> DataFrame:
    """What has been emitted, and what would be if the stream's input ended here."""
    if not path_exists(spark, f"{folder}/checkpoint/state"):
        return spark.createDataFrame([], rule.schema)

    def state(name: str, column: str) -> DataFrame:
        stored = spark.read.format("statestore").option("stateVarName", name).load(f"{folder}/checkpoint")
        return stored.select("key.info", f"{column}.*")

    def finish(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        remembered = rows["t_us"].isna()
        (prev, armed), = rows.loc[remembered, ["prev", "armed"]].itertuples(index=False) if remembered.any() else [(None, None)]
        memory = None if pd.isna(prev) else float(prev), None if pd.isna(armed) else int(armed)
        waiting = rows.loc[~remembered]
        readings = pd.DataFrame({"t_us": waiting["t_us"].astype("int64"), "seq": waiting["seq"].astype("int64"), "value": waiting["value"]})
        return rule.emit(key[0], memory, readings.sort_values(["t_us", "seq", "value"]), float("inf"))[1]

    left = state("waiting", "list_element").unionByName(state("memory", "value"), allowMissingColumns=True)
    # times as text, as pandas turns whole numbers beside nulls into inexact doubles
    left = left.withColumns({name: F.col(name).cast("string") for name in ("t_us", "seq", "armed")})
    return spark.read.schema(rule.schema).parquet(f"{folder}/emitted").unionByName(
        left.repartition(2 * spark.sparkContext.defaultParallelism, "info").groupBy("info").applyInPandas(finish, rule.schema)
    )
