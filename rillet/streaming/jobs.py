"""Structured Streaming versions of the jobs.

Every pipeline here takes a streaming DataFrame (a Kafka topic, a folder of
files, ...) and returns a configured ``DataStreamWriter`` or starts the query.
Checkpoints make each query resume where it stopped; sinks either upsert by
key per micro-batch (:class:`rillet.sinks.keyed_table.KeyedTable`) or append
rows once a watermark has closed them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.functions.text import strip_cr, words
from rillet.sinks.keyed_table import KeyedTable
from rillet.sinks.text import as_lines


def run_until_drained(writer: DataStreamWriter, checkpoint: str, timeout: float | None = None) -> None:
    """Run a query over everything available now, then stop it.

    The checkpoint records offsets and state, so running again later picks up
    only new input.  Raises if the query fails, or if a ``timeout`` in seconds is
    given and it does not finish in time.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        if query.awaitTermination(timeout) is False:
            raise TimeoutError(f"stream did not drain within {timeout} s")
    finally:
        query.stop()


def upsert_into(
    stream: DataFrame,
    table: KeyedTable,
    mode: str = "update",
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Write each micro-batch's rows, or what ``summarize`` makes of them, into
    ``table``; a replayed batch replaces its own rows, so the table never holds
    a batch twice."""
    return stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: table.write_batch(summarize(batch) if summarize else batch, batch_id)
    )


def watermarked_window_agg(
    stream: DataFrame,
    delay: str,
    aggs: dict[str, Callable[[], F.Column]],
    key: str = "info",
    size: str = "15 seconds",
    slide: str = "5 seconds",
) -> DataFrame:
    """Per-key sliding-window aggregates under a watermark ``delay`` behind the
    largest event time seen.  In append mode each window is emitted once, when
    the watermark passes its end, and readings arriving after that are left
    out of it; the state of closed windows is dropped."""
    return (
        stream.withWatermark("ts", delay)
        .groupBy(F.col(key), F.window("ts", size, slide).alias("w"))
        .agg(*[make().alias(name) for name, make in aggs.items()])
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *aggs.keys())
    )


def watermarked_window_min(stream: DataFrame, delay: str = "8 seconds", **kw) -> DataFrame:
    """Sliding minimum per key under a watermark (see :func:`watermarked_window_agg`)."""
    return watermarked_window_agg(stream, delay, {"min_value": lambda: F.min("value")}, **kw)


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running count per word over a stream of ``(file, line_no, line)``.

    A line seen again under the same ``(file, line_no)`` is counted once; the
    seen coordinates live in the state store.
    """
    return (
        lines.dropDuplicates(["file", "line_no"])
        .select(F.explode(words(strip_cr("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def fan_out(
    stream: DataFrame,
    text_path: str,
    table_path: str,
    line: Callable[[DataFrame], F.Column],
) -> DataStreamWriter:
    """Deliver every micro-batch to a text sink and a table sink.

    The batch is cached once and written to both; each sink keeps one folder
    per batch id, so a batch replayed after a failure replaces its own output
    in both sinks instead of duplicating it.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            as_lines(batch, line(batch)).write.mode("overwrite").text(
                f"{text_path}/batch={int(batch_id)}"
            )
            batch.write.mode("overwrite").parquet(f"{table_path}/batch={int(batch_id)}")
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(deliver)
