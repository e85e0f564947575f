"""Raw text files with line numbers, Kafka options and topic checks, text
outputs through one writer, and keyed-table replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.plans import common
from rillet.sinks.text import read_lines, write_lines
from rillet.sources.readings import reading_file_rows
from rillet.sources.text import read_text_files


def test_read_text_files_numbers_lines(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up reading files: a BOM, Windows line ends, a header and a bad line.
    (folder / "a.txt").write_bytes(
        '\ufefftime, info, ID, value\r\n"2026-2-3", "泵1", "vdc", 1.5\r\n"2026-2-3", "泵1", "vdc", n/a\r\n'
        .encode()
    )
    (folder / "b.txt").write_bytes(b'"1769904022701", "p, 2", "amp", -2\n\n"x", "y"')
    lines = read_text_files(spark, str(folder))
    got = {(r["file"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in lines.collect()}
    assert got[("a.txt", 2)] == '"2026-2-3", "泵1", "vdc", 1.5\r'
    assert ("a.txt", 4) not in got
    assert got[("b.txt", 2)] == "" and got[("b.txt", 3)] == '"x", "y"'
    good, bad = reading_file_rows(lines)
    assert sorted((r["info"], r["value"]) for r in good.collect()) == [("p, 2", -2.0), ("泵1", 1.5)]
    assert sorted((r["file"].rsplit("/", 1)[1], r["line_no"]) for r in bad.collect()) == [
        ("a.txt", 3), ("b.txt", 3)]


def test_lines_are_numbered_across_byte_ranges(spark, tmp_path):
    """Files cut into small ranges, in the middle of lines and characters."""
    contents = {
        "long": b"".join(b"%d \xe6\xb1\x87,\r\n" % i * (i % 3 + 1) for i in range(900)) + b"no line end", "empty": b"",
        "blank": b"\n\n\r\n", "one line": b'"' * 5000 + b"\n", "lone cr": b"a\rb\nc",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
        spark.conf.set("spark.sql.files.openCostInBytes", "100b")
        lines = read_text_files(spark, str(tmp_path))
        found = {(row["file"].rsplit("/", 1)[1].replace("%20", " "), row["line_no"]): row["line"].encode() for row in lines.collect()}
        assert lines.rdd.getNumPartitions() > 5
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {}
    for name, content in contents.items():
        split = content.split(b"\n")
        expected |= {(name, k): line for k, line in enumerate(split[:-1] if split[-1] == b"" else split, 1)}
    assert found == expected


def test_single_writer_text_output(spark, tmp_path):
    df = spark.range(100).select(F.col("id").cast("string").alias("line")).repartition(7)
    write_lines(df, str(tmp_path / "out"), writers=1)
    files = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    assert sorted(int(r["line"]) for r in read_lines(spark, str(tmp_path / "out")).collect()) == list(range(100))


def test_long_text_output_is_written_in_rounds_by_one_writer(spark, monkeypatch):
    monkeypatch.setattr(common, "LINES_PER_ROUND", 30)
    rows = common.save_table(spark, spark.range(100).withColumn("text", F.concat(F.lit("row "), F.col("id"))), "rounds")
    written = spark.read.text(common.save_lines(spark, rows, "text", "rounds-lines", writers=1))
    per_file = written.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 4 and max(row["count"] for row in per_file) < 60
    assert sorted(row["value"] for row in written.collect()) == sorted(f"row {n}" for n in range(100))
