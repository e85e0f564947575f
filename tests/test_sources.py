"""Reading files, the mixed feed, Kafka frames and the random walk, each
checked against a plain-Python model over the small tables."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

from rillet.plans import  text_jobs, walk_jobs


def _table(small, name):
    return pq.read_table(f"{small}/{name}.parquet").to_pylist()


def _fields(line: str) -> list[str]:
    """Split on commas outside double quotes; drop leading spaces and quotes."""
    out, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    cleaned = []
    for f in out:
        f = f.lstrip(" ")
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        cleaned.append(f)
    return cleaned


def _double(text: str):
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|[+-]?(NaN|Infinity)", t):
        return None
    return float(t.rstrip("dDfF"))


def _kind(payload):
    if payload is None:
        return "missing"
    try:
        v = json.loads(payload)
    except ValueError:
        return "invalid"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    return {str: "string", type(None): "null", list: "array", dict: "object"}[type(v)]


def test_random_walk_exact_and_bounded(spark, small):
    readings = _table(small, "readings")
    lo = min(r["arrived"] for r in readings)
    hi = max(r["arrived"] for r in readings)
    start_ms = int(lo.timestamp() * 1000)
    ticks = int((hi.timestamp() * 1e6 - start_ms * 1000) // 2_000_000) + 1
    walk = walk_jobs.random_walk(spark, small, sensors=10, seed=3)
    assert walk.count() == 10 * ticks
    sample = walk.where("seq <= 25 or seq > %d" % (10 * ticks - 5)).collect()
    for r in sample:
        k, i = (r["seq"] - 1) // 10, (r["seq"] - 1) % 10 + 1
        assert r["info"] == f"测试数据{i}" and r["ID"] == "volt"
        assert r["time"] == str(start_ms + 2000 * k)
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    steps = walk.withColumn(
        "d", F.col("value") - F.lag("value").over(Window.partitionBy("info").orderBy("seq"))
    ).where(F.col("d").isNotNull())
    m, mean, var = steps.agg(F.count("d"), F.avg("d"), F.var_samp("d")).first()
    assert abs(mean) <= 4 / math.sqrt(m)
    assert abs(var - 1) <= 4 * math.sqrt(2 / m)
    first = walk.where(F.col("seq") <= 10).agg(F.avg("value")).first()[0]
    assert abs(first - 36) <= 4 * math.sqrt(2 / 10)
    again = walk_jobs.random_walk(spark, small, sensors=10, seed=3).where("seq <= 50")
    assert sorted(again.collect()) == sorted(walk.where("seq <= 50").collect())


def test_approximate_text_jobs(spark, small):
    counts = {r["word"]: r["cnt"] for r in text_jobs.word_count(spark, small).collect()}
    n = sum(counts.values())
    hh = {r["word"]: r["est_cnt"] for r in text_jobs.top_words_approx(spark, small).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in hh
        if c < (0.001 - 0.0001) * n:
            assert w not in hh
    for w, est in hh.items():
        assert counts[w] - 0.0001 * n <= est <= counts[w]
    nd = text_jobs.distinct_words_approx(spark, small).first()["n_distinct"]
    assert abs(nd - len(counts)) <= 0.05 * len(counts)


def _file_readings_model(small):
    """Valid readings of the uploaded files: (info, ts_us, file, line_no, value)."""
    import datetime as dt

    rows = {(r["file"], r["line_no"]): r["line"] for r in _table(small, "reading_lines")}
    out = []
    for (file, line_no), line in rows.items():
        line = line[:-1] if line.endswith("\r") else line
        line = line[1:] if line.startswith("\ufeff") else line
        f = _fields(line) if line else []
        if len(f) != 4 or f == ["time", "info", "ID", "value"] or _double(f[3]) is None:
            continue
        value = _double(f[3])
        if math.isnan(value):
            continue
        if re.fullmatch(r"-?[0-9]+", f[0]):
            ts = int(f[0]) * 1000
        elif re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", f[0]):
            y, m, d = map(int, f[0].split("-"))
            try:
                ts = int((dt.datetime(y, m, d) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
            except ValueError:
                continue
        else:
            continue
        out.append((f[1], ts, file, line_no, value))
    return out
