"""Plan checks: batch operators run as JVM expressions with partitioned
shuffles, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from rillet.operators import ordered, text, trends, windows
from rillet.sources.readings import valid_readings
from rillet.sources.tables import read_table
from rillet.sources.text import scan_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def readings(spark, small):
    return valid_readings(read_table(spark, small, "readings"))


@pytest.mark.parametrize("build", [
    lambda r: windows.sliding_min(r),
    lambda r: windows.jump_detect(r),
    lambda r: trends.value_change(r),
    lambda r: trends.rise_alert(r, staged=False),
], ids=["sliding_min", "jump_detect", "value_change", "rise_alert"])
def test_no_python_no_single_partition(readings, build):
    plan = _plan(build(readings))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("build", [
    lambda r: trends.value_change(r),
    lambda r: ordered.neighbours(ordered.with_bucket(r), "info", ["ts", "seq"], ["value"]),
], ids=["value_change", "neighbours"])
def test_ordered_scans_read_their_input_once(readings, build):
    found = build(readings)
    found.collect()
    ran = _plan(found).split("Initial Plan")[0]
    assert ran.count("FileScan") == 1 and "ReusedExchange" in ran


def test_window_scan_prunes_columns(readings):
    plan = _plan(windows.sliding_min(readings))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "arrived" not in schema and "ID" not in schema and "seq" not in schema


def test_word_count_shuffles_twice(spark, small):
    plan = _plan(text.word_count(scan_lines(read_table(spark, small, "text_lines"))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan


def test_windows_are_dealt_before_they_are_combined(readings):
    """Each task would otherwise hold every window of its panes, which few of them share."""
    above = _plan(windows.sliding_min(readings)).split("Generate explode")[0].split("\n")
    steps = [line for line in above if "Exchange" in line or "HashAggregate" in line]
    assert "Exchange hashpartitioning" in steps[-1]


@pytest.mark.parametrize("build", [windows.jump_detect, windows.jump_onset, windows.window_stats])
def test_ranges_and_summaries_are_dealt_before_they_are_combined(readings, build):
    above = _plan(build(readings)).rsplit("Generate explode", 1)[0].split("\n")
    steps = [line for line in above if "Exchange" in line or "HashAggregate" in line]
    assert "Exchange hashpartitioning" in steps[-1]
