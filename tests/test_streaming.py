"""Streaming pipelines: stream equals batch across micro-batches, restart
from a checkpoint, and a fan-out whose two sinks agree."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rillet.operators import text
from rillet.plans import lateness_jobs
from rillet.sinks.text import delimited_line
from rillet.streaming import jobs


def _split_table(small, name, folder, parts):
    """Write a table as ``parts`` files into ``folder`` (made-up arrival batches)."""
    table = pq.read_table(f"{small}/{name}.parquet")
    folder.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(folder / f"part-{i}.parquet"))
    return table.schema


def _stream(spark, folder, schema_df):
    return spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def _rows(df):
    return Counter(str(row) for row in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize("job", [lateness_jobs.watermark_periodic_min, lateness_jobs.jump_detect_stream])
def test_windows_are_emitted_once_when_closed(spark, small, tmp_path, job):
    """Split in the middle of an arrival instant and stopped in between: the rows of one run over all."""
    table = pq.read_table(f"{small}/readings.parquet").sort_by("arrived")
    # made-up delivery: whole seconds, so that many readings arrive at the same instant
    arrived = table.column("arrived").cast("timestamp[s]", safe=False).cast(table.schema.field("arrived").type)
    table = table.set_column(table.schema.get_field_index("arrived"), "arrived", arrived)
    instants = arrived.to_pylist()
    cuts = [next(k for k in range(at, len(instants)) if instants[k] == instants[k - 1]) for at in (900, 2000)]
    folder, whole = tmp_path / "readings.parquet", tmp_path / "whole"
    folder.mkdir()
    whole.mkdir()
    pq.write_table(table, str(whole / "readings.parquet"))
    run_folder = str(tmp_path / "run")
    emitted = []
    for k, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(instants)], strict=True)):
        pq.write_table(table.slice(start, end - start), str(folder / f"part-{k}.parquet"))
        resumed = _rows(job(spark, str(tmp_path), run_folder=run_folder))
        closed = spark.read.parquet(f"{run_folder}/windows").where("closed = 1")
        emitted.append(_rows(closed.drop("batch", "closed")))
    assert resumed == _rows(job(spark, str(whole)))
    assert 0 < emitted[0].total() < emitted[2].total() and emitted[0] <= emitted[1] <= emitted[2]
    assert closed.groupBy("info", "window_start").count().where("count > 1").isEmpty()


def test_fan_out_sinks_agree(spark, small, tmp_path):
    src = tmp_path / "readings"
    _split_table(small, "readings", src, 3)
    batch_df = spark.read.parquet(f"{small}/readings.parquet")
    cols = ["seq", "time", "info", "ID", "value", "arrived"]
    writer = jobs.fan_out(
        _stream(spark, src, batch_df).select(*cols), str(tmp_path / "text"), str(tmp_path / "table"),
        lambda b: delimited_line(*cols),
    )
    jobs.run_until_drained(writer, str(tmp_path / "ckpt"))
    table_rows = spark.read.parquet(str(tmp_path / "table")).select(*cols)
    text_lines = spark.read.text(str(tmp_path / "text"), lineSep="\n").collect()
    assert table_rows.count() == batch_df.count() == len(text_lines)
    as_text = sorted(r[0] for r in table_rows.select(delimited_line(*cols)).collect())
    assert as_text == sorted(r["value"] for r in text_lines)
