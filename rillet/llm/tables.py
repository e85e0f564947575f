"""Small helpers for tables that several operations use."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import stage

#: A table of at most so many rows may be sent to every executor.
BROADCAST_ROWS = 200_000


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that only few of them are Python objects at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def staged_side(df: DataFrame, name: str, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write a join's smaller side and count it: broadcast if its size is bounded, else joined by shuffle."""
    written = stage(df, name)
    return F.broadcast(written) if written.count() <= most_rows else written
