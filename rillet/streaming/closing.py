"""Sliding windows that a stream emits once, when its watermark closes them.

The watermark trails the largest event time among the readings that arrived
before the current instant.  Each micro-batch adds its readings to the windows
still open, and writes those that no later reading can enter as closed.  The open
windows are written beside them under the batch's number, for the next one.  So
state is as large as the open windows, a batch run again replaces only its own
output, and readings of one instant may fall into two batches.

Files must come in the order in which their readings arrived (see
:mod:`rillet.streaming.arrivals`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.functions.time import interval_micros
from rillet.operators.lateness import closed_windows
from rillet.operators.windows import window_agg
from rillet.sources.tables import path_exists
from rillet.streaming.arrivals import batch_arrivals

_WINDOW = ["info", "window_start", "window_end"]
#: What is known of each window.
MEASURES = {
    "n": ("count", "value"), "min_value": ("min", "value"), "max_value": ("max", "value"), "value_sum": ("sum", "value"),
}
_OPEN = (
    "info string, window_start timestamp, window_end timestamp, n long, min_value double, max_value double, value_sum double"
)
_SCHEMA = f"{_OPEN}, batch int, closed int"


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/windows")


def emit_closed_windows(
    readings: DataFrame, folder: str, delay: str, wanted: Column | None = None
) -> DataStreamWriter:
    """Write count, least and largest value and sum of each sensor's windows to ``folder``.

    ``readings`` is a stream of valid readings with ``info``, ``ts``, ``value``
    and ``arrived``.  Of the closed windows only those that meet ``wanted`` are
    written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        timed, reached = batch_arrivals(batch, batch_id, folder)
        windows = window_agg(timed.withColumn("_closed", closed_windows(delay=delay)), MEASURES, skip="_closed")
        if batch_id:
            before = batch.sparkSession.read.schema(f"{_OPEN}, closed int").parquet(f"{folder}/windows/batch={batch_id - 1}")
            still_open = before.where("closed = 0").drop("closed")
            windows = windows.unionByName(still_open).groupBy(*_WINDOW).agg(
                *[F.sum(name).alias(name) if kind in ("count", "sum") else getattr(F, kind)(name).alias(name)
                  for name, (kind, _) in MEASURES.items()]
            )
        closed = F.lit(False)
        if reached is not None:
            closed = F.unix_micros("window_end") <= F.lit(reached - interval_micros(delay))
        kept = ~closed | (F.lit(True) if wanted is None else wanted)
        windows.where(kept).withColumn("closed", closed.cast("int")).write.mode("overwrite").partitionBy(
            "closed"
        ).parquet(f"{folder}/windows/batch={batch_id}")

    def add(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select("info", "ts", "value", "arrived").persist()
        try:
            write(seen, batch_id)
        finally:
            seen.unpersist()

    return readings.writeStream.foreachBatch(add)


def emitted_windows(spark: SparkSession, folder: str, wanted: Column | None = None) -> DataFrame:
    """All windows closed so far, and those still open with what they hold now.

    Open windows are only read here, not emitted: if more readings come, they
    go on and are emitted when they close.
    """
    if not path_exists(spark, f"{folder}/windows"):
        return spark.createDataFrame([], _SCHEMA).drop("batch", "closed")
    found = _windows(spark, folder)
    latest = found.agg(F.max("batch")).first()[0]
    found = found.where((F.col("closed") == 1) | (F.col("batch") == F.lit(latest).cast("int")))
    return found.where(F.lit(True) if wanted is None else wanted).drop("batch", "closed")
