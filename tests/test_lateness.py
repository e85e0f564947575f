"""Arrival-order watermarks against a brute force, and the streaming window
operators against the same rule on scripted micro-batches."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.operators.lateness import arrival_watermark, closed_windows

EPOCH = dt.datetime(2026, 2, 1)


def test_arrival_watermark_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        arrived = rnd.randint(0, 600)  # seconds; ties on purpose
        ts = arrived - rnd.choice([0, 0, 1, 3, 20, 200])
        ok = rnd.random() > 0.1
        rows.append((i, EPOCH + dt.timedelta(seconds=ts), EPOCH + dt.timedelta(seconds=arrived), ok))
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, arrived timestamp, ok boolean")
    for bucket in ["1 minute", "7 seconds"]:
        got = {r["seq"]: r["wm_us"] for r in
               arrival_watermark(df, F.col("ok"), bucket=bucket).collect()}
        for seq, ts, arrived, _ok in rows:
            earlier = [t for _s, t, a, k in rows if k and a < arrived]
            exp = None if not earlier else int((max(earlier) - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
            assert got[seq] == exp, (bucket, seq)


def test_closed_windows_counts(spark):
    base = dt.datetime(1970, 1, 1)
    rows = [(1, 103, 118), (2, 80, 118), (3, 119, 118), (4, 100, None)]
    df = spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=t), None if w is None else w * 1_000_000) for i, t, w in rows],
        "seq int, ts timestamp, wm_us bigint",
    )
    got = {r["seq"]: r["c"] for r in df.select("seq", closed_windows(delay="8 seconds").alias("c")).collect()}
    # W - delay = 110: windows ending at or before 110 are closed.
    assert got == {1: 2, 2: 3, 3: 0, 4: 0}


def test_watermarked_stream_late_script(spark, tmp_path):
    """Five micro-batches with an 8 s watermark, one file each."""
    from rillet.streaming.jobs import watermarked_window_min

    batches = [
        [("a", 100, 5.0)], [("a", 118, 7.0)], [("a", 119, 8.0)],
        [("a", 103, 1.0), ("a", 80, 0.0)], [("z", 1000, 0.0)],
    ]
    src = tmp_path / "src"
    src.mkdir()
    schema = "info string, ts timestamp, value double"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    query = (
        watermarked_window_min(stream, "8 seconds").writeStream.outputMode("append")
        .format("memory").queryName("late_script")
        .option("checkpointLocation", str(tmp_path / "ckpt")).start()
    )
    try:
        for i, batch in enumerate(batches):
            table = pa.table({
                "info": [k for k, _s, _v in batch],
                "ts": pa.array([s * 1_000_000 for _k, s, _v in batch], pa.timestamp("us", tz="UTC")),
                "value": [v for _k, _s, v in batch],
            })
            pq.write_table(table, str(src / f"b{i}.parquet"))
            query.processAllAvailable()
    finally:
        query.stop()
    out = spark.sql("SELECT * FROM late_script WHERE info = 'a'").collect()
    got = {int((r["window_start"] - dt.datetime(1970, 1, 1)).total_seconds()): r["min_value"] for r in out}
    assert got == {90: 5.0, 95: 5.0, 100: 1.0, 105: 7.0, 110: 7.0, 115: 7.0}
