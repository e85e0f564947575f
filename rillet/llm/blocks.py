"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group that are compared in one task, on either side.
BLOCK_ROWS = 1000
#: Rows that a task holds at once.
TASK_ROWS = 4000


def deal_in_blocks(
    rows: DataFrame, group: str, member: str, n_rows: int, block_rows: int = BLOCK_ROWS, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Deal the members of groups to tasks (``_task``) so that any two members of a group meet in one.

    A group of more than ``block_rows`` is cut into blocks, and each pair of
    blocks (``_low``, ``_high``) is dealt on its own, so that no group has to fit
    into one task.  Groups of one are left out.  ``n_rows`` is about the number
    of rows.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_rows)
    own = F.pmod(F.xxhash64(member), blocks)
    dealt = (
        rows.join(sizes, group)
        .withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
        .withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")})
        .drop("_size", "_other")
    )
    tasks = max(1, -(-n_rows // task_rows))
    return dealt.withColumn("_task", F.pmod(F.xxhash64(group, "_low", "_high"), F.lit(tasks)))


def compare_in_blocks(
    rows: DataFrame,
    group: str,
    member: str,
    n_rows: int,
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    block_rows: int = BLOCK_ROWS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Apply ``compare`` so that any two members of a group meet in one call.

    ``compare`` gets members of one group and a boolean array that is false for
    those of a first block and true for those of a second; in a call for a single
    block it is all false, and its members are to be compared with each other.
    """
    dealt = deal_in_blocks(rows, group, member, n_rows, block_rows, task_rows)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([(name, "ascending") for name in (group, "_low", "_high")])
        found = [compare(part, second) for part, second in _calls(table, group)]
        return pa.concat_tables(found)

    return dealt.groupBy("_task").applyInArrow(run, schema)


def _calls(table: pa.Table, group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    keys = np.stack([table.column(name).to_numpy() for name in (group, "_low", "_high")])
    second = (table.column("_own").to_numpy() != keys[1])
    edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    for start, end in zip([0, *edges], [*edges, len(second)], strict=True):
        yield table.slice(start, end - start), second[start:end]


def linked_minimum(ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each id the smallest one that it is linked with over any number of links.

    Links are pairs of positions in ``ids``.
    """
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, first, before[second])
        np.minimum.at(lowest, second, before[first])
        if (lowest == before).all():
            return lowest
