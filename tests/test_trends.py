"""Value changes and the rise alert against hand-worked cases and a
row-by-row model of the alert's state machine."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rillet.operators import ordered, trends

EPOCH = dt.datetime(2026, 2, 1)
SUFFIX = "温度连续上升！"


def _df(spark, rows):
    """rows: (key, seconds, seq, value) -> readings DataFrame."""
    data = [(k, EPOCH + dt.timedelta(seconds=s), q, float(v)) for k, s, q, v in rows]
    return spark.createDataFrame(data, "info string, ts timestamp, seq bigint, value double")


def model(rows, duration, initial=0.0):
    """Row-by-row alert state machine: returns {(key, armed_seconds)}."""
    out = set()
    by_key = {}
    for k, s, q, v in rows:
        by_key.setdefault(k, []).append((s, q, v))
    for k, rs in by_key.items():
        rs.sort()
        prev, pending = initial, None
        for s, _q, v in rs:
            if pending is not None and pending + duration <= s:
                out.add((k, pending))
                pending = None
            if prev is not None:
                if v > prev and pending is None:
                    pending = s
                elif v < prev:
                    pending = None
            prev = v
        if pending is not None:
            out.add((k, pending))
    return out


def _alerts(df):
    got = set()
    for r in df.collect():
        assert r["message"] == r["info"] + SUFFIX
        assert r["fired_at"] - r["armed_at"] == dt.timedelta(seconds=5)
        got.add((r["info"], (r["armed_at"] - EPOCH).total_seconds()))
    return got


# (readings as second:value, expected armed seconds)
CASES = {
    "climb re-arms": ("0:1 2:2 4:3 6:4 8:5 10:6", {0, 6}),
    "fall cancels": ("0:5 2:6 4:4", set()),
    "plateau": ("0:5 2:5 4:5 6:5", {0}),
    "positive first arms": ("0:5", {0}),
    "zero first": ("0:0", set()),
    "negative first": ("0:-3 2:-2", {2}),
    "re-arm after cancel": ("0:5 2:4 4:6 10:1", {4}),
    "fall at deadline": ("0:5 5:1", {0}),
}


@pytest.mark.parametrize("bucket", ["10 minutes", "2 seconds"])
def test_rise_alert_worked_cases(spark, bucket):
    rows = []
    for i, (name, (text, _)) in enumerate(CASES.items()):
        for j, tok in enumerate(text.split()):
            s, v = tok.split(":")
            rows.append((name, int(s), i * 100 + j, float(v)))
    got = _alerts(trends.rise_alert(_df(spark, rows), bucket=bucket))
    expected = {(name, float(a)) for name, (_, arms) in CASES.items() for a in arms}
    assert got == expected


def test_rise_alert_matches_model_random(spark):
    rnd = random.Random(11)
    rows = []
    seq = 0
    for key in ["a", "b", "c", "汇流"]:
        t = rnd.randint(0, 5)
        v = 0.0
        for _ in range(300):
            t += rnd.choice([0, 1, 1, 2, 3, 5, 7, 40])
            v += rnd.choice([-1, 0, 1, 1, 2])
            rows.append((key, t, seq, v))
            seq += 1
    rnd.shuffle(rows)
    df = _df(spark, rows)
    for bucket, initial in [("10 minutes", 0.0), ("3 seconds", 0.0), ("7 seconds", None)]:
        got = _alerts(trends.rise_alert(df, bucket=bucket, initial=initial))
        assert got == {(k, float(s)) for k, s in model(rows, 5, initial)}, bucket


def test_rise_alert_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    steps = st.lists(
        st.tuples(st.integers(0, 7), st.integers(-2, 2)), min_size=1, max_size=25
    )

    @settings(max_examples=8, deadline=None)
    @given(st.lists(steps, min_size=1, max_size=3))
    def check(series):
        rows, seq = [], 0
        for i, s in enumerate(series):
            t, v = 0, 0.0
            for dt_, dv in s:
                t += dt_
                v += dv
                rows.append((f"k{i}", t, seq, v))
                seq += 1
        got = _alerts(trends.rise_alert(_df(spark, rows), bucket="4 seconds"))
        assert got == {(k, float(s)) for k, s in model(rows, 5)}

    check()


def test_value_change_across_buckets(spark):
    rows = [("a", s, i, v) for i, (s, v) in enumerate([(0, 1), (1, 1), (9, 0), (30, 4), (31, 5)])]
    rows.append(("b", 3, 99, -2.0))
    out = trends.value_change(_df(spark, rows), bucket="2 seconds").collect()
    got = {r["seq"]: (r["prev_value"], r["change"]) for r in out}
    assert got == {
        0: (0.0, "rise"), 1: (1.0, "flat"), 2: (1.0, "fall"), 3: (0.0, "rise"), 4: (4.0, "rise"),
        99: (0.0, "fall"),
    }


def test_long_climb_is_cut_at_buckets(spark):
    """Climbs over many buckets, one ended by a fall that cancels across a bucket end."""
    rows = [("steady", 0.7 * i, i, i) for i in range(3000)]
    rows += [("uneven", 1.3 * i + (i % 7) * 0.15, i, i) for i in range(1500)]
    rows += [("falls", 2 * i, i, i) for i in range(61)] + [("falls", 121, 61, 0)]
    expected = {(k, round(s, 6)) for k, s in model(rows, 5)}
    for bucket in ("1 minute", "3 seconds"):
        assert _alerts(trends.rise_alert(_df(spark, rows), bucket=bucket)) == expected


def test_neighbours_across_buckets(spark):
    """Buckets of one row, of several and of none; a null key has no neighbours in other buckets."""
    times = [0, 1, 2, 15, 47, 48, 60]
    rows = [(key, s, seq, s + 1) for key in ("a", "b", None) for seq, s in enumerate(times)]
    data = _df(spark, rows)
    before = {(r["info"], r["seq"]): r["prev_value"] for r in ordered.previous_value(data, "info", ["ts", "seq"], bucket="10 seconds").collect()}
    linked = ordered.neighbours(ordered.with_bucket(data, bucket="10 seconds"), "info", ["ts", "seq"], ["value"])
    beside = {(r["info"], r["seq"]): tuple(x and x["value"] for x in (r["_prev"], r["_next"])) for r in linked.collect()}
    assert len(before) == len(beside) == len(rows)
    for key in ("a", "b", None):
        for seq, s in enumerate(times):
            near = [t for t in times if key or t // 10 == s // 10]
            prev, after = max((t + 1.0 for t in near if t < s), default=None), min((t + 1.0 for t in near if t > s), default=None)
            assert before[key, seq] == (prev or 0.0) and beside[key, seq] == (prev, after)
