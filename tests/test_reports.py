"""Daily reports, the minute grid, alert quality, unusual steps, watermark costs and
delivery audits against row-by-row versions, on invented rows."""

from __future__ import annotations

import datetime as dt
import random
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rillet.operators import alert_quality, exact, grid, lateness, steps, trends

START = dt.datetime(2026, 2, 1, 23, 50)
READINGS = "seq long, info string, ts timestamp, value double"
INF = float("inf")


@pytest.fixture(scope="module")
def rows():
    """Steps of many sizes, equal times, silences, and times before 1970."""
    lot, found = random.Random(5), []
    for sensor in ("a", "b", "汇流"):
        time, value = 0.0, 20.0
        for _ in range(600):
            time += lot.choice([0, 0, 0.25, 1, 2, 2, 5, 15, 40, 400])
            value += lot.choice([0, 0, 0.5, -0.5, 1, -1, 5, -5, 6, -40])
            found.append((sensor, START + dt.timedelta(seconds=time), value))
    found += [("old", dt.datetime(1969, 12, 31, 23, 59, s), float(s % 3 * 9)) for s in range(60)]
    found += [("single", START, 1.0)]
    lot.shuffle(found)
    return [(seq, *row) for seq, row in enumerate(found)]


def _sensors(rows):
    sensors = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], row[2], row[0])):
        sensors[row[1]].append(row)
    return sensors


def _bits(value: float) -> bytes:
    return struct.pack("<d", value)


ODD_SUMS = {
    "cancels": [1e308, 1.0, -1e308, 1e-300],
    "tiny": [5e-324, 5e-324, -1.5e-323, 2.2250738585072014e-308],
    "half to even": [9007199254740992.0, 1.0],
    "just above half": [9007199254740992.0, 1.0, 5e-324],
    "too large": [1.7976931348623157e308, 1.7976931348623157e308],
    "too small": [-1.7976931348623157e308, -1.7976931348623157e308],
    "large in between": [1.7976931348623157e308, 1.7976931348623157e308, -1.7976931348623157e308],
    "zeros": [-0.0, 0.0],
    "tenths": [0.1] * 10,
}


def _rounded(total: Fraction) -> float:
    try:
        return float(total)
    except OverflowError:
        return INF if total > 0 else -INF


def test_daily_sums_are_exact_however_rows_are_divided(spark):
    lot = random.Random(3)
    values = dict(ODD_SUMS)
    for n in range(30):
        values[f"random {n}"] = [lot.uniform(-1, 1) * 2.0 ** lot.randint(-1060, 1000) for _ in range(40)]
        values[f"near {n}"] = [lot.uniform(-50, 50) for _ in range(200)]
    rows = [(name, START, value) for name, own in values.items() for value in own]
    results = []
    for parts in (1, 3, 40):
        lot.shuffle(rows)
        data = spark.createDataFrame([(seq, *row) for seq, row in enumerate(rows)], READINGS).repartition(parts)
        results.append({row["info"]: row["value_sum"] for row in exact.daily_report(data).collect()})
    for name, own in values.items():
        expected = _bits(_rounded(sum(map(Fraction, own))))
        assert {_bits(result[name]) for result in results} == {expected}, name


def test_daily_report_rows(spark, rows):
    days = defaultdict(list)
    for sensor, own in _sensors(rows).items():
        for row in own:
            days[sensor, row[2].date()].append(row[3])
    expected = {
        (*key, len(own), own[0], own[-1], min(own), max(own), total := float(sum(map(Fraction, own))), total / len(own))
        for key, own in days.items()
    }
    assert {tuple(row) for row in exact.daily_report(spark.createDataFrame(rows, READINGS)).collect()} == expected


@pytest.mark.parametrize("hold", [1, 5])
def test_minute_grid(spark, rows, hold):
    minute, expected = dt.timedelta(minutes=1), {}
    for sensor, own in _sensors(rows).items():
        for _, _, ts, value in own:
            point = ts.replace(second=0, microsecond=0)
            while point < ts + hold * minute:
                if point >= ts:
                    expected[sensor, point] = (value, ts)
                point += minute
    found = grid.last_on_grid(spark.createDataFrame(rows, READINGS), hold=f"{hold} minutes").collect()
    assert len(found) == len(expected)
    assert {(row["info"], row["minute"]): (row["value"], row["ts"]) for row in found} == expected


def test_minute_grid_needs_whole_steps(spark, rows):
    with pytest.raises(ValueError, match="multiple"):
        grid.last_on_grid(spark.createDataFrame(rows, READINGS), hold="90 seconds")


def test_alert_quality(spark, rows):
    rows = rows + [(10_000 + n, "flat", START + dt.timedelta(seconds=n), INF) for n in range(9)]
    data = spark.createDataFrame(rows, READINGS)
    alerts = defaultdict(list)
    for row in trends.rise_alert(data).collect():
        alerts[row["info"]].append(row["fired_at"])
    expected, reach = set(), dt.timedelta(minutes=1)
    for sensor, own in _sensors(rows).items():
        jumps = [row[2] for before, row in zip(own, own[1:]) if abs(row[3] - before[3]) > 5]
        useful = sum(any(at <= jump <= at + reach for jump in jumps) for at in alerts[sensor])
        warned = sum(any(at <= jump <= at + reach for at in alerts[sensor]) for jump in jumps)
        expected.add((sensor, len(alerts[sensor]), useful, len(jumps), warned))
    assert {tuple(row) for row in alert_quality.alert_quality(data).collect()} == expected
    assert any(0 < useful < n for _, n, useful, _, _ in expected)


def test_alert_quality_reads_its_input_once(spark, tmp_path):
    """Alerts, jumps and the list of sensors come from rows written in one pass; a null sensor starts anew in each time bucket."""
    times = [START + dt.timedelta(seconds=s) for s in (0, 700, 701)]
    own = [(seq, info, ts, value) for info in ("a", None) for seq, (ts, value) in enumerate(zip(times, (1.0, 50.0, 50.0)))]
    spark.createDataFrame([*own, (3, "quiet", START, -1.0)], READINGS).write.parquet(f"{tmp_path}/readings")
    found = alert_quality.alert_quality(spark.read.parquet(f"{tmp_path}/readings"))
    assert {tuple(row) for row in found.collect()} == {("a", 2, 0, 1, 0), (None, 2, 0, 0, 0), ("quiet", 0, 0, 0, 0)}
    assert found.inputFiles() and not [file for file in found.inputFiles() if f"{tmp_path}/" in file]


@pytest.mark.parametrize("factor, least", [(8.0, 100), (2.0, 1)])
def test_unusual_steps(spark, rows, factor, least):
    expected = set()
    for sensor, own in _sensors(rows).items():
        found = [row[3] - before[3] for before, row in zip(own, own[1:])]
        if len(found) < least:
            continue
        place = (len(found) + 1) // 2 - 1
        center = sorted(found)[place]
        limit = factor * sorted(abs(step - center) for step in found)[place]
        expected |= {(row[0], sensor, row[2], before[3], row[3], center, limit)
                     for before, row, step in zip(own, own[1:], found) if abs(step - center) > limit}
    measured = steps.with_steps(spark.createDataFrame(rows, READINGS))
    result = steps.unusual_steps(measured, steps.step_limits(measured, factor, least))
    assert expected and {tuple(row) for row in result.collect()} == expected


def test_watermark_delays(spark, rows):
    lot, delays = random.Random(8), [0, 1, 8, 60, 3600]
    late_by = {row[0]: dt.timedelta(seconds=lot.choice([0, 0, 1, 3, 9, 30, 900])) for row in rows}
    arrived = [(*row, row[2] + late_by[row[0]]) for row in rows]
    data = spark.createDataFrame(arrived, f"{READINGS}, arrived timestamp")
    found = lateness.delay_costs(lateness.arrival_watermark(data, data["value"].isNotNull()), delays).collect()

    epoch, by_arrival, reached, largest = dt.datetime(1970, 1, 1), defaultdict(list), {}, None
    for row in arrived:
        by_arrival[row[4]].append(row)
    for at in sorted(by_arrival):
        for row in by_arrival[at]:
            reached[row[0]] = largest
        largest = max([row[2] for row in by_arrival[at]] + ([largest] if largest else []))
    expected = []
    for delay in delays:
        late, missed = 0, defaultdict(list)
        for seq, sensor, ts, *_ in arrived:
            pane = (ts - epoch) // dt.timedelta(seconds=5)
            ends = [epoch + dt.timedelta(seconds=5 * (pane - n) + 15) for n in range(3)]
            misses = [reached[seq] is not None and end <= reached[seq] - dt.timedelta(seconds=delay) for end in ends]
            late += any(misses)
            for end, miss in zip(ends, misses):
                missed[sensor, end].append(miss)
        expected.append((delay, late, sum(map(any, missed.values())), sum(map(all, missed.values()))))
    assert [tuple(row) for row in found] == expected
    assert expected[0][1] > expected[3][1] > 0


def test_watermark_delays_of_no_readings(spark):
    empty = spark.createDataFrame([], f"{READINGS}, wm_us long")
    assert [tuple(row) for row in lateness.delay_costs(empty, [0, 8]).collect()] == [(0, 0, 0, 0), (8, 0, 0, 0)]


def _ranges(offsets):
    counts, found = Counter(offsets), []
    for offset in range(min(counts), max(counts) + 1):
        if found and found[-1][2] == counts[offset]:
            found[-1][1] = offset
        else:
            found.append([offset, offset, counts[offset]])
    return {tuple(row) for row in found}
