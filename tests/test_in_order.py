"""Rules over streams whose readings arrive out of order: any split and any stop give the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.operators import trends
from rillet.plans import lateness_jobs
from rillet.streaming import arrivals
from rillet.streaming.in_order import AHEAD_US, RiseAlerts, ValueChanges

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _invented_readings(seed=3):
    """Made-up readings in order of arrival, some of them seconds late, with times before 1970 and after 2262."""
    lot, rows = random.Random(seed), []
    for sensor in ("a", "b", "汇流"):
        time, value = 0, 0.0
        for _ in range(90):
            time += lot.choice([0, 500, 1000, 2000, 6000])
            value += lot.choice([-1.0, 0.0, 1.0, 1.0])
            arrived = time + lot.choice([100, 100, 100, 4000, 9000, 30000])
            rows.append([str(int(START.timestamp() * 1000) + time), sensor, value, START + dt.timedelta(milliseconds=arrived // 500 * 500)])
    rows += [["-1", "a", 7.0, START], ["-1", "old", 1.0, START], ["N/A", "a", 1.0, START], ["1", "a", None, START]]
    rows.sort(key=lambda row: row[3])
    rows.append(["99999999999999", "b", 1.0, rows[-1][3] + dt.timedelta(hours=1)])
    return [[seq, time, sensor, "m", value, arrived] for seq, (time, sensor, value, arrived) in enumerate(rows)]


def _write(rows, path):
    names = ("seq", "time", "info", "ID", "value", "arrived")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], list(names)), str(path))


def _rows(df):
    return Counter(str(row) for row in df.select([F.col(c).cast("string") for c in sorted(df.columns)]).collect())


@pytest.mark.parametrize("job", [lateness_jobs.rise_alert_stream, lateness_jobs.value_change_stream])
def test_stopped_and_resumed_equals_one_run(spark, tmp_path, job):
    rows = _invented_readings()
    folder, whole, run_folder = tmp_path / "readings.parquet", tmp_path / "whole", str(tmp_path / "run")
    folder.mkdir()
    whole.mkdir()
    _write(rows, whole / "readings.parquet")
    emitted = []
    for k, (start, end) in enumerate([(0, 60), (60, 61), (61, 190), (190, len(rows))]):
        _write(rows[start:end], folder / f"part-{k}.parquet")
        resumed = job(spark, str(tmp_path), run_folder=run_folder)
        emitted.append(_rows(spark.read.parquet(f"{run_folder}/emitted")))
    assert _rows(resumed) == _rows(job(spark, str(whole)))
    assert all(before <= after for before, after in zip(emitted, emitted[1:])) and emitted[0] < emitted[-1] <= _rows(resumed)
    assert max(emitted[-1].values()) == 1


def test_files_out_of_order_are_an_error(spark, tmp_path):
    rows = _invented_readings()
    folder, run_folder = tmp_path / "readings.parquet", str(tmp_path / "run")
    folder.mkdir()
    _write(rows[100:200], folder / "part-0.parquet")
    lateness_jobs.watermark_bounded_min(spark, str(tmp_path), run_folder=run_folder)
    _write(rows[:100], folder / "part-1.parquet")
    with pytest.raises(Exception, match="order of arrival"):
        lateness_jobs.watermark_bounded_min(spark, str(tmp_path), run_folder=run_folder)


def _alerts(readings):
    """Armed times of one sensor's alerts over readings in order, row by row."""
    rule = RiseAlerts()
    return {(row[0], row[1]) for sensor in {r[0] for r in readings}
            for row in rule.fold(sensor, (None, None), sorted(r[1:] for r in readings if r[0] == sensor), float("inf"))[1]}


def test_live_alerts_beside_batch_alerts(spark, tmp_path):
    rows = _invented_readings(8)
    _write(rows, tmp_path / "readings.parquet")
    part = 40
    found = lateness_jobs.rise_alert_live(spark, str(tmp_path), micro_batch=F.floor(F.col("seq") / part)).collect()
    valid = [(seq, info, int(time) * 1000, value) for seq, time, info, _, value, _ in rows if value is not None and time.lstrip("-").isdigit()]
    kept = []
    for seq, info, time, value in valid:
        before = [t for s, _, t, _ in valid if s // part < seq // part]
        if not before or time > max(before) - 8_000_000:
            kept.append((info, time, seq, value))
    live, whole = _alerts(kept), _alerts([(info, time, seq, value) for seq, info, time, value in valid])
    expected = {(*key, "both" if key in live & whole else "live" if key in live else "batch") for key in live | whole}
    epoch = dt.datetime(1970, 1, 1)
    assert {(r["info"], (r["armed_at"] - epoch) // dt.timedelta(microseconds=1), r["found_in"]) for r in found} == expected
    assert {r["found_in"] for r in found} == {"both", "live", "batch"} and len(found) == len(expected)


def test_state_has_few_parts_for_each_core(spark, tmp_path):
    _write(_invented_readings(), tmp_path / "readings.parquet")
    option, run_folder = "spark.sql.shuffle.partitions", tmp_path / "run"
    configured = spark.conf.get(option)
    spark.conf.set(option, "50")
    try:
        lateness_jobs.rise_alert_live(spark, str(tmp_path), run_folder=str(run_folder), micro_batch=F.lit(1))
        assert spark.conf.get(option) == "50"
    finally:
        spark.conf.set(option, configured)
    parts = [path for path in (run_folder / "checkpoint/state/0").iterdir() if path.name.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism


def test_long_backlog_is_taken_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "READINGS_PER_BATCH", 100)
    _write(_invented_readings(5), tmp_path / "readings.parquet")
    run_folder = tmp_path / "run"
    found = _rows(lateness_jobs.value_change_stream(spark, str(tmp_path), run_folder=str(run_folder)))
    kept = spark.read.option("recursiveFileLookup", True).parquet(str(run_folder / "on_time"))
    assert len(list((run_folder / "packed").iterdir())) == kept.select("micro_batch").distinct().count() == 3
    assert found == _rows(trends.value_change(kept).drop("micro_batch"))


class _Held:
    """Stands in for the state of one sensor."""

    def __init__(self):
        self.rows, self.timers = [], []

    def exists(self):
        return bool(self.rows)

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = list(rows)

    def clear(self):
        self.rows = []

    def update(self, row):
        self.last = row

    def listTimers(self):
        return list(self.timers)

    def deleteTimer(self, timer):
        self.timers.remove(timer)

    def registerTimer(self, timer):
        self.timers.append(timer)


def test_only_the_last_seconds_wait_in_the_state():
    rule = ValueChanges()
    rule.waiting, rule.memory, rule.handle = _Held(), _Held(), _Held()
    times = np.arange(100_000) * 1_000_000
    fresh = pd.DataFrame({"t_us": times, "seq": np.arange(100_000), "value": np.arange(100_000) % 7.0})
    next_ms = (int(times[-1]) + AHEAD_US) // 1000 - 8000
    found = pd.concat(rule._hand_over("a", fresh.sample(frac=1, random_state=1), 0, next_ms))
    assert [row[0] for row in rule.waiting.rows] == times[-8:].tolist()
    assert found["seq"].tolist() == list(range(99_992)) and found["prev_value"].tolist()[:3] == [0.0, 0.0, 1.0]
