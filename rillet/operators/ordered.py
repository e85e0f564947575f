"""Per-key ordered scans that stay parallel when one key is very large.

A scan in event order -- "the previous reading of this sensor", "the last
marker so far" -- is naturally a window partitioned by the key.  When one key
holds a large share of the rows, that window sorts all of them in one task.
Here every key is cut into time buckets: the scan runs inside each
``(key, bucket)`` window.  What crosses a bucket boundary is found among the
buckets' first and last rows, in a window per key: at most two rows a bucket, so
their number is bounded by the key's time span rather than by its rows.  Both
windows read the same shuffled rows, and the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rillet.functions.time import interval_micros
from rillet.operators.windows import floor_div

BUCKET = "10 minutes"


def with_bucket(df: DataFrame, ts: str = "ts", bucket: str | Column = BUCKET) -> DataFrame:
    """Add ``_b``, the time bucket of each row.

    Where many rows share one time, ``bucket`` can be a column instead: any whole
    number that never falls as a key's rows go on in order.
    """
    if isinstance(bucket, Column):
        return df.withColumn("_b", bucket.cast("long"))
    return df.withColumn("_b", floor_div(F.unix_micros(F.col(ts)), interval_micros(bucket)))


def order_key(order: Sequence[str]) -> Column:
    """A struct that sorts like the ``order`` columns."""
    return F.struct(*[F.col(c) for c in order])


def _with_ends(rows: DataFrame, inner: WindowSpec) -> DataFrame:
    """Mark the ``_first`` and the ``_last`` row of each bucket."""
    return rows.withColumns({
        "_first": F.row_number().over(inner) == 1, "_last": F.lead(F.lit(True)).over(inner).isNull()
    })


def _across(neighbour: Column, key: str, order: Sequence[str]) -> Column:
    """``neighbour`` among the ends of all of a key's buckets; rows without key or time have none."""
    known = F.col(key).isNotNull() & F.col("_b").isNotNull()
    return F.when(known, neighbour.over(Window.partitionBy(key).orderBy(*order)))


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    out: str = "prev_value",
    initial: float | None = 0.0,
    ts: str = "ts",
    bucket: str | Column = BUCKET,
) -> DataFrame:
    """Add ``out``: the key's previous ``value`` in ``order`` (``initial`` for the first).

    ``order`` must start with the time column ``ts`` and be total within a key.
    The result keeps the ``_b`` bucket column for later scans.
    """
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    rows = _with_ends(with_bucket(df, ts, bucket).withColumn(out, F.lag(value).over(inner)), inner)
    ends = rows.where("_first or _last").withColumn(out, _across(F.lag(value), key, order))
    found = rows.where("not _first").unionByName(ends.where("_first")).drop("_first", "_last")
    return found if initial is None else found.withColumn(out, F.coalesce(out, F.lit(float(initial))))


def neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``fields`` of the key's adjacent rows.

    ``df`` must carry the ``_b`` bucket column; null at the key's first/last row.
    """
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    row = F.struct(*[F.col(f) for f in fields])
    rows = _with_ends(df.withColumns({"_prev": F.lag(row).over(inner), "_next": F.lead(row).over(inner)}), inner)
    ends = rows.where("_first or _last").withColumns({
        "_prev": F.when(F.col("_first"), _across(F.lag(row), key, order)).otherwise(F.col("_prev")),
        "_next": F.when(F.col("_last"), _across(F.lead(row), key, order)).otherwise(F.col("_next")),
    })
    # dealt out like the other rows, so that later steps on (key, bucket) need no shuffle
    return rows.where("not _first and not _last").unionByName(ends.repartition(key, "_b")).drop("_first", "_last")
