"""Window assignment and aggregation against hand-worked cases and a brute
force over random rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from rillet.operators import windows

EPOCH = dt.datetime(1970, 1, 1)


def _rows(spark, readings):
    """readings: (key, seconds, value) -> DataFrame info, ts, value, seq."""
    data = [(k, EPOCH + dt.timedelta(seconds=s), float(v), i) for i, (k, s, v) in enumerate(readings)]
    return spark.createDataFrame(data, "info string, ts timestamp, value double, seq bigint")


def _by_start(df, col):
    return {(r["info"], int((r["window_start"] - EPOCH).total_seconds())): r[col] for r in df.collect()}


def test_sliding_min_worked_case(spark):
    df = _rows(spark, [("a", 0, 5), ("a", 4, 3), ("a", 5, 4), ("a", 15, 9), ("b", 7, -1)])
    got = _by_start(windows.sliding_min(df), "min_value")
    assert got == {
        ("a", -10): 3, ("a", -5): 3, ("a", 0): 3, ("a", 5): 4, ("a", 10): 9, ("a", 15): 9,
        ("b", -5): -1, ("b", 0): -1, ("b", 5): -1,
    }


def test_window_end_is_size_after_start(spark):
    df = _rows(spark, [("a", 3, 1)])
    for r in windows.sliding_min(df).collect():
        assert r["window_end"] - r["window_start"] == dt.timedelta(seconds=15)


def test_jump_detect_cases(spark):
    # One 15 s tumbling window each; threshold 5 is strict.
    cases = {
        "p": [32.6, 31.6, 33.6, 34.6],  # range 3: discard
        "q": [1, 9],  # 8: emit
        "r": [9, 1],  # 8: emit
        "s": [6, 1],  # exactly 5: discard
        "t": [-8, -7],  # 1: discard
        "u": [20],  # one reading: discard
    }
    rows = [(k, i, v) for k, vs in cases.items() for i, v in enumerate(vs)]
    out = windows.jump_detect(_rows(spark, rows), threshold=5.0, size="15 seconds", slide="15 seconds")
    assert sorted(r["info"] for r in out.collect()) == ["q", "r"]


def _brute(readings, size, slide):
    acc = defaultdict(list)
    for k, s, v in readings:
        start = (s // slide) * slide
        w = start
        while w > s - size:
            acc[(k, w)].append(v)
            w -= slide
    return acc


def test_window_stats_match_brute_force(spark):
    rnd = random.Random(3)
    readings = [(rnd.choice("abc"), rnd.randint(-40, 400), rnd.randint(-20, 20)) for _ in range(400)]
    df = _rows(spark, readings)
    for size, slide in [(15, 5), (15, 15), (10, 4)]:
        expected = _brute(readings, size, slide)
        out = windows.window_stats(df, size=f"{size} seconds", slide=f"{slide} seconds").collect()
        got = {(r["info"], int((r["window_start"] - EPOCH).total_seconds())): r for r in out}
        assert set(got) == set(expected), (size, slide)
        for key, vs in expected.items():
            r = got[key]
            assert (r["n"], r["min_value"], r["max_value"]) == (len(vs), min(vs), max(vs))
            assert abs(r["value_sum"] - sum(vs)) < 1e-9
            assert abs(r["value_avg"] - sum(vs) / len(vs)) < 1e-9


def test_assign_windows_three_per_row(spark):
    df = _rows(spark, [("a", 0, 1), ("a", 7, 2), ("a", -3, 3)])
    out = windows.assign_windows(df).collect()
    assert len(out) == 9
    for r in out:
        assert r["window_start"] <= r["ts"] < r["window_end"]


def test_skip_leaves_closed_windows(spark):
    base = _rows(spark, [("a", 103, 1), ("a", 100, 5)])
    from pyspark.sql import functions as F

    skipped = base.withColumn("closed", F.when(F.col("value") == 1, 2).otherwise(0))
    got = _by_start(windows.sliding_min(skipped, skip="closed"), "min_value")
    # 103 only counts in [100, 115); 100 counts in all of its windows.
    assert got == {("a", 90): 5, ("a", 95): 5, ("a", 100): 1}


def test_plan_has_no_python_and_partitioned_shuffles(spark):
    df = _rows(spark, [("a", 0, 1)])
    plan = windows.sliding_min(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan
