"""The watermark of a stream as of each reading's arrival, across micro-batches.

Spark moves its own watermark between micro-batches only.  Here a reading is
judged by the largest event time among the readings that arrived before it, in
its own micro-batch or an earlier one.  What the next micro-batch needs to know
is written under the batch's number: the largest event times at and before the
last instant of arrival.  A batch run again replaces only its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.functions.time import interval_micros
from rillet.operators.lateness import arrival_watermark

#: Readings that later steps should take at a time.
READINGS_PER_BATCH = 20_000_000


def batch_arrivals(batch: DataFrame, batch_id: int, folder: str) -> tuple[DataFrame, int | None]:
    """A micro-batch's rows with ``wm_us``, the largest event time that had arrived before each.

    Also returns the largest event time before the last instant of arrival: every
    later reading will have at least that.  ``batch`` has ``ts`` and ``arrived`` and
    should be cached.  Micro-batches must come in order of arrival; if one holds
    readings from before an earlier one's last, that is an error.
    """
    spark, seen = batch.sparkSession, batch.withColumn("in_batch", F.lit(True))
    if batch_id:
        times = spark.read.parquet(f"{folder}/times/batch={batch_id - 1}").select("ts", "arrived")
        before, first = (df.agg(F.unix_micros(f("arrived"))).first()[0] for df, f in ((times, F.max), (batch, F.min)))
        if None not in (before, first) and first < before:
            raise ValueError(
                "files must come in order of arrival: this micro-batch has readings that arrived before "
                "the last of an earlier one. Give the files in that order, or more of them at a time."
            )
        seen = seen.unionByName(times, allowMissingColumns=True)
    last = seen.agg(F.unix_micros(F.max("arrived"))).first()[0]
    at_last = F.unix_micros("arrived").eqNullSafe(F.lit(last).cast("long"))
    times_path = f"{folder}/times/batch={batch_id}"
    seen.groupBy(at_last.alias("at_last")).agg(
        F.max("arrived").alias("arrived"), F.max("ts").alias("ts")
    ).write.mode("overwrite").parquet(times_path)
    reached = spark.read.parquet(times_path).where("not at_last").select(F.unix_micros("ts")).first()
    timed = arrival_watermark(seen, F.lit(True)).where("in_batch").drop("in_batch")
    return timed, reached[0] if reached else None


def keep_on_time(readings: DataFrame, folder: str, delay: str) -> DataStreamWriter:
    """Write a stream's readings to ``folder/on_time``, without those later than ``delay`` when they arrive.

    A long backlog is cut by event time: ``micro_batch`` numbers parts of bounded size, in order.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            timed, _ = batch_arrivals(batch, batch_id, folder)
            late = F.unix_micros("ts") <= F.col("wm_us") - F.lit(interval_micros(delay))
            time, parts = F.unix_micros("ts"), -(-batch.count() // READINGS_PER_BATCH)
            shares = [part / parts for part in range(1, parts)]
            cuts = batch.select(time.cast("double").alias("time")).approxQuantile("time", shares, 0.001) if shares else []
            number = sum(((time > F.lit(int(cut))).cast("long") for cut in cuts), F.lit(batch_id << 20).cast("long"))
            kept = timed.where(~F.coalesce(late, F.lit(False))).select("info", "ts", "seq", "value", number.alias("micro_batch"))
            kept.write.mode("overwrite").parquet(f"{folder}/on_time/{batch_id}")
        finally:
            batch.unpersist()

    return readings.writeStream.foreachBatch(keep)
