"""Jobs that bring the readings of all feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.time import event_time
from rillet.operators.windows import floor_div
from rillet.plans.common import read_table, save_table
from rillet.session import stage
from rillet.sources.kafka import READINGS_TOPIC, frame_readings, of_topic, unique_frames
from rillet.sources.mixed import ingest_mixed
from rillet.sources.readings import reading_file_rows, valid_value, with_event_time

_DAY_US = 86_400_000_000


def all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Usable readings of all feeds as ``feed, info, ts, value``.

    The feeds are ``readings``, ``files`` (a file uploaded twice counts once), ``topic``
    (a message delivered twice counts once) and ``mixed``.  A reading needs a
    sensor, an event time and a value that is a number.
    """
    # of members with the same name in an object the last one counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    frames = unique_frames(of_topic(read_table(spark, base, "kafka_records"), READINGS_TOPIC))
    # written first: parsed members inside the event time's expression would be too much code for one method
    members = stage(ingest_mixed(read_table(spark, base, "mixed_feed")).select("r_info", "r_time", "r_value"), "mixed-readings")
    mixed = members.select(F.col("r_info").alias("info"), event_time("r_time").alias("ts"), F.col("r_value").alias("value"))
    feeds = {
        "readings": with_event_time(read_table(spark, base, "readings")),
        "files": reading_file_rows(read_table(spark, base, "reading_lines"))[0],
        "topic": frame_readings(frames).where("status = 'reading'"),
        "mixed": mixed,
    }
    together = None
    for name, rows in feeds.items():
        rows = rows.select(F.lit(name).alias("feed"), "info", "ts", "value")
        together = rows if together is None else together.unionByName(rows)
    return together.where(F.col("info").isNotNull() & F.col("ts").isNotNull() & valid_value("value"))


def feed_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many readings each feed has of every sensor and day, and the range of their values.

    The readings of all feeds are also written as one table that names each one's feed.
    """
    together = save_table(spark, all_feeds(spark, base), "feed_coverage-readings")
    day = F.date_from_unix_date(floor_div(F.unix_micros("ts"), _DAY_US).cast("int"))
    counts = {"n_readings": "readings", "n_files": "files", "n_topic": "topic", "n_mixed": "mixed"}
    return together.groupBy("info", day.alias("day")).agg(
        *[F.count_if(F.col("feed") == feed).alias(name) for name, feed in counts.items()],
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
