"""Jobs over the raw readings feed (``readings`` table).

Each job takes the session and the folder holding the tables, and returns its
result as a DataFrame.  Valid readings have an event time parsed from
``time`` and a value that is neither null nor NaN; the key is the sensor name
``info`` exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.records import record_line
from rillet.functions.time import event_time
from rillet.operators import alert_quality as quality
from rillet.operators import episodes, exact, grid, keyed, rolling, steps, trends, windows
from rillet.operators.dedup import first_deliveries
from rillet.operators.sessions import sessions
from rillet.plans.common import read_table, save_lines, save_split, save_table
from rillet.session import stage
from rillet.sinks.text import delimited_line
from rillet.sources.readings import typed_readings, valid_readings, valid_value, with_event_time


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


def _valid(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid_readings(_readings(spark, base), keep=keep)


def sliding_min(spark: SparkSession, base: str) -> DataFrame:
    """Minimum per sensor over 15 s windows sliding by 5 s; also written as
    text lines through a single writer."""
    result = save_table(spark, windows.sliding_min(_valid(spark, base)), "sliding_min")
    line = delimited_line("info", "window_start", "window_end", "min_value")
    save_lines(spark, result, line, "sliding_min-lines", writers=1)
    return result


def tumbling_min(spark: SparkSession, base: str, size: str = "15 seconds") -> DataFrame:
    """Minimum per sensor over non-overlapping windows of ``size``."""
    return windows.tumbling_min(_valid(spark, base), size=size)


def window_range(spark: SparkSession, base: str) -> DataFrame:
    """Count, minimum and maximum per sensor and sliding window."""
    return windows.window_range(_valid(spark, base))


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, minimum, maximum, sum and mean per sensor and sliding window."""
    return windows.window_stats(_valid(spark, base))


def sensor_sessions(spark: SparkSession, base: str, gap: str = "15 seconds") -> DataFrame:
    """Each sensor's reporting periods, split at silences longer than ``gap``."""
    return sessions(_valid(spark, base), gap=gap)


def jump_detect(spark: SparkSession, base: str, threshold: float = 5.0) -> DataFrame:
    """Sensor windows whose value range exceeds ``threshold``."""
    return windows.jump_detect(_valid(spark, base), threshold=threshold)


def sliding_window_assign(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with a time, once per covering 15 s / 5 s window."""
    typed = _readings(spark, base).withColumn("ts", event_time("time"))
    return windows.assign_windows(typed.select("seq", "info", "ts", "value")).select(
        "seq", "info", "ts", "value", "window_start", "window_end"
    )


def sensor_value_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each reading projected to ``seq, info, value``."""
    return keyed.sensor_value_pairs(_readings(spark, base))


def sensor_value_sum(spark: SparkSession, base: str) -> DataFrame:
    """Count and sum of usable values per sensor."""
    return keyed.keyed_sum(_readings(spark, base))


def value_change(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reading labelled rise, fall or flat against its predecessor."""
    return trends.value_change(_valid(spark, base)).select(
        "seq", "info", "ts", "value", "prev_value", "change"
    )


def rise_alert(spark: SparkSession, base: str) -> DataFrame:
    """Sustained-rise alerts (5 s of event time); messages also written as text
    lines through a single writer."""
    alerts = save_table(spark, trends.rise_alert(_valid(spark, base)), "rise_alert")
    save_lines(spark, alerts, "message", "rise_alert-lines", writers=1)
    return alerts


def rise_alert_no_initial(spark: SparkSession, base: str) -> DataFrame:
    """Sustained-rise alerts where a sensor's first reading never arms."""
    return trends.rise_alert(_valid(spark, base), initial=None)


def rise_alert_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Sustained-rise alerts timed by arrival rather than event time."""
    arrivals = (
        _readings(spark, base)
        .where(valid_value("value"))
        .select("seq", "info", F.col("arrived").alias("ts"), "value")
    )
    return trends.rise_alert(arrivals)


def processing_time_min(spark: SparkSession, base: str) -> DataFrame:
    """Sliding minimum per sensor over windows of arrival time."""
    arrivals = _readings(spark, base).where(valid_value("value")).withColumn("ts", F.col("arrived"))
    return windows.sliding_min(arrivals)


def jump_detect_processing_time(spark: SparkSession, base: str, threshold: float = 5.0) -> DataFrame:
    """Arrival-time windows of a sensor whose value range exceeds ``threshold``."""
    arrivals = _readings(spark, base).where(valid_value("value")).withColumn("ts", F.col("arrived"))
    return windows.jump_detect(arrivals, threshold=threshold)


def active_sensors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct reporting sensors per UTC hour."""
    return windows.distinct_per_window(_valid(spark, base), "info", "1 hour")


def event_time_parse(spark: SparkSession, base: str, unit: str = "ms") -> DataFrame:
    """Each reading's event time parsed from its text under ``unit``."""
    return _readings(spark, base).select("seq", "time", event_time("time", unit).alias("ts"))


def readings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed valid readings; invalid rows are set aside beside them with a reason."""
    typed = typed_readings(_readings(spark, base)).select("seq", "time", "info", "ID", "value", "ts", "reason")
    good, _ = save_split(spark, typed, "readings_ingest", F.col("reason").isNotNull())
    return good.drop("reason")


def readings_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each reading once: the delivery with the smallest ``seq``."""
    return first_deliveries(_readings(spark, base))


def text_sink(spark: SparkSession, base: str, writers: int | None = None) -> DataFrame:
    """Every reading written as a ``DataReading(...)`` text line."""
    path = save_lines(spark, _readings(spark, base), record_line(), "readings-text", writers=writers)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def jump_episodes(spark: SparkSession, base: str, threshold: float = 5.0, horizon: str = "15 seconds") -> DataFrame:
    """Sudden jumps, as passing spikes or lasting shifts by whether the value returns within ``horizon``."""
    return episodes.jump_episodes(_valid(spark, base), threshold, horizon)


def jump_onset(spark: SparkSession, base: str, threshold: float = 5.0) -> DataFrame:
    """For each sensor window that jumps, the reading at which its range first exceeds ``threshold``."""
    return windows.jump_onset(_valid(spark, base), threshold)


def day_range(spark: SparkSession, base: str, size: str = "24 hours", slide: str = "1 minute") -> DataFrame:
    """Rolling low and high of each sensor, with the time each was first reached."""
    return rolling.rolling_range(_valid(spark, base), size, slide)


def daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Summary per sensor and UTC day without re-deliveries; its exact sums are the same on every run."""
    finite = valid_value("value") & (F.abs("value") < F.lit(float("inf")))
    once = with_event_time(first_deliveries(_readings(spark, base).where(finite)))
    return exact.daily_report(once.where(F.col("ts").isNotNull()))


def minute_series(spark: SparkSession, base: str, hold: str = "5 minutes") -> DataFrame:
    """All sensors on one minute grid, each value carried on until it is ``hold`` old."""
    return grid.last_on_grid(_valid(spark, base), hold=hold)


def alert_quality(spark: SparkSession, base: str, threshold: float = 5.0, within: str = "1 minute") -> DataFrame:
    """Per sensor, how many alerts a jump followed, and how many jumps an alert had warned of."""
    return quality.alert_quality(_valid(spark, base), threshold, within)


def unusual_steps(spark: SparkSession, base: str, factor: float = 8.0, least_steps: int = 100) -> DataFrame:
    """Steps beyond the limit learnt from each sensor's own steps; the limits are written as a table."""
    found = stage(steps.with_steps(_valid(spark, base)), "sensor-steps")
    limits = save_table(spark, steps.step_limits(found, factor, least_steps), "unusual_steps-limits")
    return steps.unusual_steps(found, limits)
