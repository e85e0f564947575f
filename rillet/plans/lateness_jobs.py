"""Jobs over readings in order of arrival, under a watermark.

A reading is late for a window once the watermark -- the largest event time
among valid readings that arrived strictly earlier, minus the delay -- has
reached the window's end.  The jobs with a ``run_folder`` are streams that emit
each result once, when no later reading can change it; called again with the
same folder, they go on where they stopped.  The other jobs replay the whole
table as a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators import trends, windows
from rillet.operators.lateness import arrival_watermark, closed_windows, delay_costs
from rillet.plans.common import read_table
from rillet.session import run_dir, stage
from rillet.sources.readings import valid_readings, valid_value, with_event_time
from rillet.sources.tables import path_exists, stream_table
from rillet.streaming.arrivals import keep_on_time
from rillet.streaming.closing import emit_closed_windows, emitted_windows
from rillet.streaming.in_order import ReadingsInOrder, RiseAlerts, ValueChanges, emit_in_order, emitted_in_order
from rillet.streaming.jobs import run_until_drained


ON_TIME = "info string, ts timestamp, seq long, value double, micro_batch long"
_BESIDES_MIN = ("n", "max_value", "value_sum")


def _with_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings with ``wm_us``, the watermark base when each arrived."""
    typed = with_event_time(read_table(spark, base, "readings").select(
        "seq", "time", "info", "value", "arrived"
    ))
    valid = F.col("ts").isNotNull() & valid_value("value")
    flagged = typed.withColumn("_valid", valid)
    return arrival_watermark(flagged, F.col("_valid")).where(F.col("_valid")).drop("_valid")


def late_readings(spark: SparkSession, base: str, delay: str = "8 seconds") -> DataFrame:
    """Valid readings that missed at least one of their 15 s / 5 s windows."""
    rows = _with_watermark(spark, base).withColumn("missed", closed_windows(delay=delay))
    return rows.where(F.col("missed") > 0).select("seq", "info", "ts", "arrived", "missed")


def watermark_delays(spark: SparkSession, base: str, delays: Sequence[int] = (0, 1, 8, 10, 60, 600, 3600)) -> DataFrame:
    """What each tolerated delay, in seconds, costs in late readings and in incomplete or missing windows."""
    return delay_costs(_with_watermark(spark, base), delays)


def closing_windows(spark: SparkSession, base: str, name: str, delay: str, run_folder: str | None,
                    wanted: Column | None = None) -> DataFrame:
    """Stream the readings into windows that are emitted when they close (see :mod:`rillet.streaming.closing`)."""
    folder = run_folder or run_dir(spark, name)
    readings = valid_readings(stream_table(spark, base, "readings"), keep=("arrived",))
    run_until_drained(emit_closed_windows(readings, folder, delay, wanted), f"{folder}/checkpoint")
    return emitted_windows(spark, folder, wanted)


def watermark_periodic_min(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Sliding minimum under a watermark one second behind the largest time seen."""
    return closing_windows(spark, base, "watermark_periodic_min", "1 second", run_folder).drop(*_BESIDES_MIN)


def watermark_bounded_min(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    """Sliding minimum tolerating eight seconds of disorder."""
    return closing_windows(spark, base, "watermark_bounded_min", "8 seconds", run_folder).drop(*_BESIDES_MIN)


def window_stats_late(spark: SparkSession, base: str, run_folder: str | None = None, delay: str = "8 seconds") -> DataFrame:
    """Count, minimum, maximum, sum and mean of the readings each window still accepted."""
    found = closing_windows(spark, base, "window_stats_late", delay, run_folder)
    return found.withColumn("value_avg", F.col("value_sum") / F.col("n"))


def window_corrections(spark: SparkSession, base: str, delay: str = "8 seconds") -> DataFrame:
    """Windows whose published minimum is missing or too high because readings came too late.

    Only windows that readings missed can be wrong, so the final minimum comes
    from the published one and those few readings.
    """
    rows = stage(_with_watermark(spark, base).withColumn("_closed", closed_windows(delay=delay)), "arrivals")
    published = windows.sliding_min(rows, skip="_closed").select(
        "info", "window_start", F.col("min_value").alias("published_min")
    )
    closed = F.unix_micros("window_end") <= F.col("wm_us") - F.lit(interval_micros(delay))
    missed = windows.assign_windows(rows.where(F.col("_closed") > 0)).where(closed)
    late = missed.groupBy("info", "window_start", "window_end").agg(F.min("value").alias("late_min"))
    wrong = F.col("published_min").isNull() | (F.col("late_min") < F.col("published_min"))
    return late.join(published, ["info", "window_start"], "left").where(wrong).select(
        "info", "window_start", "window_end", "published_min", F.col("late_min").alias("final_min")
    )


def jump_detect_stream(spark: SparkSession, base: str, run_folder: str | None = None,
                       threshold: float = 5.0, delay: str = "8 seconds") -> DataFrame:
    """Windows whose accepted readings range over more than ``threshold``."""
    jumps = F.col("max_value") - F.col("min_value") > F.lit(float(threshold))
    return closing_windows(spark, base, "jump_detect_stream", delay, run_folder, jumps).drop("n", "value_sum")


def on_time_in_order(spark: SparkSession, base: str, name: str, rule: ReadingsInOrder, delay: str,
                     run_folder: str | None) -> DataFrame:
    """Stream the readings, without late ones, through a rule that sees each sensor's in order of event time."""
    folder = run_folder or run_dir(spark, name)
    readings = valid_readings(stream_table(spark, base, "readings"), keep=("arrived",))
    run_until_drained(keep_on_time(readings, folder, delay), f"{folder}/checkpoint-arrivals")
    if path_exists(spark, f"{folder}/on_time"):
        on_time = spark.read.schema(ON_TIME).option("recursiveFileLookup", True).parquet(f"{folder}/on_time")
        emit_in_order(on_time, rule, folder, delay)
    return emitted_in_order(spark, rule, folder)


def rise_alert_stream(spark: SparkSession, base: str, run_folder: str | None = None, delay: str = "8 seconds") -> DataFrame:
    """Rise alerts over the readings a stream with an 8 s watermark keeps, each emitted once."""
    return on_time_in_order(spark, base, "rise_alert_stream", RiseAlerts(), delay, run_folder)


def value_change_stream(spark: SparkSession, base: str, run_folder: str | None = None, delay: str = "8 seconds") -> DataFrame:
    """Each reading labelled against its sensor's previous one, once no earlier reading can still come."""
    return on_time_in_order(spark, base, "value_change_stream", ValueChanges(), delay, run_folder)


def rise_alert_live(spark: SparkSession, base: str, run_folder: str | None = None, micro_batch: Column | None = None,
                    delay: str = "8 seconds") -> DataFrame:
    """Alerts raised live, in micro-batches with a stop after each, beside those of the whole table at once.

    ``micro_batch`` gives the number of a reading's micro-batch, by default the day
    on which it arrived.  ``found_in`` says whether an alert was found ``live``, in
    ``batch`` or in ``both``: late readings make the difference.
    """
    folder = run_folder or run_dir(spark, "rise_alert_live")
    if not path_exists(spark, f"{folder}/readings/_SUCCESS"):
        number = F.unix_date(F.to_date("arrived")) if micro_batch is None else micro_batch
        valid = valid_readings(read_table(spark, base, "readings"), keep=("arrived",))
        numbered = valid.withColumn("micro_batch", number.cast("long")).drop("arrived")
        numbered.write.mode("overwrite").partitionBy("micro_batch").parquet(f"{folder}/readings")
    readings = spark.read.schema(ON_TIME).parquet(f"{folder}/readings")
    emit_in_order(readings, RiseAlerts(), folder, delay)
    live = emitted_in_order(spark, RiseAlerts(), folder).withColumn("live", F.lit(True))
    whole = trends.rise_alert(readings.drop("micro_batch")).withColumn("whole", F.lit(True))
    found_in = F.when(F.col("whole").isNull(), "live").when(F.col("live").isNull(), "batch").otherwise("both")
    return live.join(whole, ["info", "armed_at", "fired_at", "message"], "full").select(
        "info", "armed_at", "fired_at", "message", found_in.alias("found_in")
    )
