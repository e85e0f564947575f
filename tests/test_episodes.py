"""Jump episodes, jump onsets and rolling ranges against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from rillet.operators import episodes, rolling, windows

START = dt.datetime(2026, 2, 1)
READINGS = "seq long, info string, ts timestamp, value double"


@pytest.fixture(scope="module")
def readings():
    """Invented readings: steps of many sizes, equal times, silences, times before 1970 and an infinite value."""
    lot, rows = random.Random(11), []
    for sensor in ("a", "b", "汇流"):
        time, value = -20.0 if sensor == "b" else 0.0, 20.0
        for _ in range(400):
            time += lot.choice([0, 0, 0.25, 1, 2, 2, 5, 15, 40])
            value += lot.choice([0, 0, 1, -1, 5, -5, 6, -6, 12, -12])
            rows.append((sensor, START + dt.timedelta(seconds=time), value))
    rows += [("old", dt.datetime(1969, 12, 31, 23, 59, s), float(s % 3 * 9)) for s in range(30, 60)]
    rows += [("odd", START + dt.timedelta(seconds=s), v) for s, v in enumerate([1.0, float("inf"), float("inf"), 1.0, 1.0])]
    lot.shuffle(rows)
    return [(seq, *row) for seq, row in enumerate(rows)]


def _in_order(rows):
    sensors = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], row[2], row[0])):
        sensors[row[1]].append(row)
    return sensors


def _episodes(rows, threshold, horizon):
    found = []
    for sensor, own in _in_order(rows).items():
        last, opened = None, None

        def close(outcome, at, sensor=sensor):
            seq, _, ts, value = opened[0]
            found.append((seq, sensor, ts, opened[1], value, outcome, at))

        for row in own:
            if opened and row[2] >= opened[0][2] + horizon:
                close("shift", opened[0][2] + horizon)
                opened = None
            if opened:
                if abs(row[3] - opened[1]) <= threshold:
                    close("spike", row[2])
                    opened = None
            elif last is not None and abs(row[3] - last) > threshold:
                opened = row, last
            last = row[3]
        if opened:
            close("shift", opened[0][2] + horizon)
    return sorted(found)


@pytest.mark.parametrize("bucket", ["16 seconds", "1 minute", "1 hour"])
def test_episodes_equal_row_by_row_version(spark, readings, bucket):
    found = episodes.jump_episodes(spark.createDataFrame(readings, READINGS), bucket=bucket)
    expected = _episodes(readings, 5.0, dt.timedelta(seconds=15))
    assert sorted(map(tuple, found.collect())) == expected
    assert {row[5] for row in expected} == {"spike", "shift"}


def test_episodes_need_a_bucket_longer_than_the_horizon(spark, readings):
    df = spark.createDataFrame(readings, READINGS)
    with pytest.raises(ValueError):
        episodes.jump_episodes(df, bucket="15 seconds")
    assert episodes.jump_episodes(df.where("false")).count() == 0


def _windows(rows, size, slide):
    epoch, held = dt.datetime(1970, 1, 1), defaultdict(list)
    for sensor, own in _in_order(rows).items():
        for row in own:
            last = (row[2] - epoch) // slide
            for k in range(size // slide):
                start = epoch + (last - k) * slide
                held[sensor, start, start + size].append(row)
    return held


def test_onset_equals_row_by_row_version(spark, readings):
    expected = []
    for window, own in _windows(readings, dt.timedelta(seconds=15), dt.timedelta(seconds=5)).items():
        for k, (seq, _, ts, value) in enumerate(own):
            values = [row[3] for row in own[: k + 1]]
            if max(values) - min(values) > 5.0:
                expected.append((*window, seq, ts, value, min(values), max(values)))
                break
    df = spark.createDataFrame(readings, READINGS)
    assert sorted(map(tuple, windows.jump_onset(df).collect())) == sorted(expected)
    assert len(expected) == windows.jump_detect(df).count() > 50


@pytest.mark.parametrize(("size", "slide"), [(60, 1), (60, 20), (30, 30)])
def test_rolling_range_equals_row_by_row_version(spark, readings, size, slide):
    expected = []
    for window, own in _windows(readings, dt.timedelta(seconds=size), dt.timedelta(seconds=slide)).items():
        low, high = min(own, key=lambda row: (row[3], row[2])), min(own, key=lambda row: (-row[3], row[2]))
        expected.append((*window, low[3], low[2], high[3], high[2]))
    found = rolling.rolling_range(spark.createDataFrame(readings, READINGS), f"{size} seconds", f"{slide} seconds")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    with pytest.raises(ValueError):
        rolling.rolling_range(spark.createDataFrame(readings, READINGS), "10 seconds", "3 seconds")
