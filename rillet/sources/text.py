"""Text lines: raw text files or line tables as ``(file, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import strip_cr

LINES_SCHEMA = "file string, line_no int, line string"


def read_text_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file``, ``line_no`` from 1, and ``line``.

    Files are split on LF only, so a CR before the LF stays in the line (a lone CR
    never breaks a line).  Large files are read in byte ranges by several tasks; a
    range's first line number follows from the numbers of lines in the ranges
    before it, which are counted first.
    """
    lines = spark.read.options(**options).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"),
    )
    before = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = ranges.select("file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # A range's lines have consecutive identifiers, as one task reads them in order.
    return lines.join(offsets, ["file", "_start"]).select("file", (F.col("_id") + F.col("_offset")).alias("line_no"), "line")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line`` of each line once: a file uploaded twice counts once.

    Repeats are copies of whole rows, so comparing all columns finds the same ones
    and lets the aggregation hash instead of sorting.
    """
    return lines.select("file", "line_no", "line").distinct()


def scan_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with one trailing carriage return removed."""
    return distinct_lines(lines.select("file", "line_no", "line")).select(
        "file", "line_no", strip_cr("line").alias("line")
    )


def stream_lines(lines_stream: DataFrame) -> DataFrame:
    """Streaming counterpart of :func:`scan_lines` without the cross-batch dedup.

    Repeated ``(file, line_no)`` rows are removed by the keyed sink the stream
    writes to, which keeps streaming state free of one entry per line.
    """
    return lines_stream.select("file", "line_no", strip_cr("line").alias("line"))
