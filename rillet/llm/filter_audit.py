"""What each filter of a filter chain removes, in every order of the filters.

The filters applied so far are a state: a set of filters.  An edge leads from a
state to the one with one filter more, and what that filter removes there does
not depend on the order in which the state was reached.  So documents are
counted once per set of filters they fail, those few counts give the removals
of every edge, and each order's steps are edges of its path.

A filter's Shapley value is the mean of its removals over all orders.  The
orders through an edge are the paths that reach its start times the paths that
leave its end, so its removals weighted by that product, summed over the
filter's edges, are the sum over all orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from hashlib import sha256
from itertools import permutations
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import small_batches
from rillet.session import stage

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
MEASURES = (
    "doc_id long, source string, n_words long, n_distinct long, n_chars long, n_capitals long, n_marks long, digest binary"
)
#: Conditions under which a document fails a filter, by the filter's letter.
QUALITY_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_marks > 0",
    "E": "repeated",
}


def count_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """How many orders lead from no filter to each state, and from it to all filters.

    A state is a number whose bit ``i`` says that filter ``i`` has been applied.
    """
    states = range(1 << n_filters)
    reach, leave = [0] * len(states), [0] * len(states)
    reach[0] = leave[-1] = 1
    for state in states[1:]:
        reach[state] = sum(reach[state ^ 1 << i] for i in range(n_filters) if state >> i & 1)
    for state in reversed(states[:-1]):
        leave[state] = sum(leave[state | 1 << i] for i in range(n_filters) if not state >> i & 1)
    return reach, leave


def _edge_effects(spark: SparkSession, n_filters: int) -> DataFrame:
    """For each set of failed filters and each edge: whether such a document is kept, removed, or gone before."""
    reach, leave = count_paths(n_filters)
    rows = []
    for state in range(1 << n_filters):
        for i in range(n_filters):
            if not state >> i & 1:
                paths = reach[state] * leave[state | 1 << i]
                for failed in range(1 << n_filters):
                    there, fails = not failed & state, failed >> i & 1
                    effect = (there and not fails, there and fails, fails and not there, failed == 1 << i)
                    rows.append((failed, state, i, paths, *map(int, effect)))
    schema = "failed int, state int, filter int, paths long, keeps int, removes int, repeats int, alone int"
    return spark.createDataFrame(rows, schema)


def audit_filters(
    rows: DataFrame, filters: Mapping[str, str], part: Column, losses: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per part of the data, order of the filters and step.

    ``filters`` maps a letter to the SQL condition under which a row fails that
    filter; null counts as passed.  ``losses`` names kinds of rows whose removal is
    counted too.  Output: ``part, filter_order, step, kept, removed, redundant``
    (fails the filter, but was removed earlier), ``unique_fails`` (fails no other
    filter), one column for each of ``losses``, and ``shapley``, the filter's
    removals summed over all orders.

    Meant for a handful of filters: there are ``n!`` orders of ``n``.  No rows
    give no parts and so an empty result.
    """
    spark, losses = rows.sparkSession, losses or {}
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())]
    flags = {name: F.when(flag, F.lit(1)).otherwise(F.lit(0)) for name, flag in losses.items()}
    counted = (
        rows.select(part.alias("part"), reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failed"),
                    *[flag.alias(name) for name, flag in flags.items()])
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(name).alias(name) for name in losses])
    )
    # Small enough to send: its size depends on the number of filters alone.
    effects = F.broadcast(_edge_effects(spark, len(filters)))
    edges = counted.join(effects, "failed").groupBy("part", "state", "filter", "paths").agg(
        F.sum(F.col("n") * F.col("keeps")).alias("kept"),
        F.sum(F.col("n") * F.col("removes")).alias("removed"),
        F.sum(F.col("n") * F.col("repeats")).alias("redundant"),
        F.sum(F.col("n") * F.col("alone")).alias("unique_fails"),
        *[F.sum(F.col(name) * F.col("removes")).alias(name) for name in losses],
    )
    all_edges = Window.partitionBy("part", "filter")
    edges = edges.withColumn("shapley", F.sum(F.col("removed") * F.col("paths")).over(all_edges))

    steps = []
    for order in permutations(range(len(filters))):
        name = "".join(list(filters)[i] for i in order)
        for step, i in enumerate(order):
            steps.append((name, step + 1, reduce(or_, (1 << j for j in order[:step]), 0), i))
    paths = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, state int, filter int"))
    return edges.join(paths, ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        column = pc.fill_null(batch.column("text"), "")
        texts = column.cast(pa.binary()).to_pylist()
        words = [text.split() for text in texts]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "source": batch.column("source"),
            "n_words": pa.array(map(len, words), pa.int64()),
            "n_distinct": pa.array([len(set(found)) for found in words], pa.int64()),
            "n_chars": pc.utf8_length(column).cast(pa.int64()),
            "n_capitals": pa.array([len(text) - len(text.translate(None, CAPITALS)) for text in texts], pa.int64()),
            "n_marks": pa.array([len(text) - len(text.translate(None, MARKS)) for text in texts], pa.int64()),
            "digest": pa.array([sha256(text).digest() for text in texts], pa.binary()),
        })


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and what the quality filters look at in each text.

    Adds ``n_words`` and ``n_distinct`` words between ASCII white space, ``n_chars``,
    ``n_capitals`` (A-Z), ``n_marks`` (any of ``#$%&*|``) and ``repeated``: an
    earlier document, one with a smaller ``doc_id``, has the same text.  A null text
    counts as empty.  Rows without ``doc_id`` come after all others, so none is
    earlier than another of them.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    measured = stage(rows.mapInArrow(_measure, MEASURES), "text-measures")
    # Joined by number and digest, not by digest alone, so that copies of one text spread over all tasks.
    first = measured.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"))
    is_first = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    return measured.join(first, is_first, "left").withColumn("repeated", F.col("same").isNull()).drop(
        "digest", "same", "first_id"
    )


def audit_quality_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality filters' interactions per ``source`` (null: empty).

    ``labels`` (``doc_id, quality, toxic``) says which documents are good and which
    toxic; a document labelled more than once is what any of its labels says.
    """
    judged = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    measured = text_measures(documents)
    rows = measured.join(judged, measured["doc_id"] == judged["labelled"], "left")
    return audit_filters(
        rows, QUALITY_FILTERS, F.coalesce("source", F.lit("")),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
