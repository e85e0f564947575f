"""How well the sustained-rise alert foretells jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.ordered import previous_value
from rillet.operators.trends import rise_alert
from rillet.operators.windows import floor_div
from rillet.session import stage


def jumps(linked: DataFrame, threshold: float = 5.0) -> DataFrame:
    """``info, ts`` of readings that differ from the sensor's previous one, ``prev_value``, by more than ``threshold``."""
    step = F.abs(F.col("value") - F.col("prev_value"))
    # equal infinite values differ by NaN, which Spark takes for larger than any number
    return linked.where((step > F.lit(float(threshold))) & ~F.isnan(step)).select("info", "ts")


def alert_quality(readings: DataFrame, threshold: float = 5.0, within: str = "1 minute") -> DataFrame:
    """Per sensor: alerts, those followed by a jump ``within`` that time, jumps, and those with such an alert before.

    Alerts and jumps meet in time buckets as long as ``within``.  What belongs
    together lies in one bucket or in neighbouring ones, so each jump is also
    shown to the bucket before and each alert to the one after.
    """
    reach = interval_micros(within)
    first = F.col("prev_value").isNull()
    linked = previous_value(readings, "info", ("ts", "seq"), initial=None)
    # alerts, jumps and the list of sensors all come from these rows
    linked = stage(linked.where(first | (F.col("value") != F.col("prev_value"))), "linked-readings")
    alerts = rise_alert(linked, linked=True).select("info", F.unix_micros("fired_at").alias("alert"), F.lit(None).cast("long").alias("jump"))
    found = jumps(linked, threshold).select("info", F.lit(None).cast("long").alias("alert"), F.unix_micros("ts").alias("jump"))
    events = alerts.unionByName(found).withColumn("at", F.coalesce("alert", "jump"))
    own = floor_div(F.col("at"), reach)
    beside = own + F.when(F.col("alert").isNull(), -1).otherwise(1)
    shown = events.withColumn("own", own).withColumn("bucket", F.explode(F.array(own, beside)))

    bucket = Window.partitionBy("info", "bucket").orderBy("at")
    next_jump = F.min("jump").over(bucket.rangeBetween(0, Window.unboundedFollowing))
    last_alert = F.max("alert").over(bucket.rangeBetween(Window.unboundedPreceding, 0))
    judged = shown.withColumns({"next_jump": next_jump, "last_alert": last_alert}).where(F.col("bucket") == F.col("own"))
    counts = {
        "n_alerts": F.col("alert").isNotNull(),
        "n_useful": F.col("next_jump") - F.col("alert") <= F.lit(reach),
        "n_jumps": F.col("jump").isNotNull(),
        "n_warned": F.col("jump") - F.col("last_alert") <= F.lit(reach),
    }
    per_sensor = judged.groupBy("info").agg(*[F.count_if(test).alias(name) for name, test in counts.items()])
    # sensors without alerts and jumps count as well
    silent = linked.where(first).select("info", *[F.lit(0).cast("long").alias(name) for name in counts])
    return per_sensor.unionByName(silent).groupBy("info").agg(*[F.sum(name).alias(name) for name in counts])
