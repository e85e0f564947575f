"""Values of jobs whose result no SQL statement states: text lines, estimates,
generated readings and rows set aside."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.plans import readings_jobs, walk_jobs
from rillet.sources.readings import valid_readings
from rillet.sources.tables import read_table


def _parsed(line: str) -> str:
    """The line with its value as Python writes it, whatever form it had."""
    head, value = line.removesuffix(")").rsplit(",", 1)
    return f"{head},{value if value == 'null' else float(value)}"


def test_every_reading_is_written_as_a_line(spark, small):
    rows = pq.read_table(f"{small}/readings.parquet", columns=["time", "info", "ID", "value"]).to_pylist()
    expected = Counter(
        "DataReading(" + ",".join("null" if field is None else str(field) for field in row.values()) for row in rows
    )
    found = readings_jobs.text_sink(spark, small, writers=1)
    assert Counter(_parsed(row.line) for row in found.collect()) == expected
    assert found.select(F.input_file_name()).distinct().count() == 1


def test_estimated_sensors_are_near_the_true_number(spark, small):
    hour = F.date_trunc("hour", "ts")
    exact = valid_readings(read_table(spark, small, "readings")).groupBy(hour.alias("hour")).agg(F.countDistinct("info"))
    exact = dict(map(tuple, exact.collect()))
    found = {row.window_start: row.n_sensors for row in readings_jobs.active_sensors_approx(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[at] - n) <= max(2, 0.05 * n) for at, n in exact.items())


def test_valid_and_set_aside_readings_are_the_input(spark, small):
    written = f"{spark.conf.get('spark.checkpoint.dir')}/readings_ingest-*/set_aside=1"
    before = set(glob.glob(written))
    main = readings_jobs.readings_ingest(spark, small)
    (aside,) = set(glob.glob(written)) - before
    bad = spark.read.parquet(aside)
    assert bad.where("reason is null").isEmpty() and not bad.isEmpty()
    seqs = Counter(row.seq for row in main.select("seq").union(bad.select("seq")).collect())
    assert seqs == Counter(pq.read_table(os.path.join(small, "readings.parquet")).column("seq").to_pylist())


def test_minima_of_generated_readings(spark, small):
    walk = walk_jobs.random_walk(spark, small, sensors=1).select(F.unix_micros("ts").alias("at"), "value").toPandas()
    step, size = 5_000_000, 15_000_000
    starts = pd.concat([walk.assign(start=walk["at"] // step * step - back) for back in range(0, size, step)])
    expected = starts.groupby("start")["value"].min().to_dict()
    found = walk_jobs.walk_sliding_min(spark, small, sensors=1).select(F.unix_micros("window_start"), "min_value")
    assert dict(found.toPandas().itertuples(index=False, name=None)) == expected
