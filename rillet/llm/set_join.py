"""Joining documents with nearly equal sets of word shingles.

Documents with the same set count once.  For the others an index is built: its
lists hold the documents that share a pair of minimum hashes, with their sizes
and a parity bitmap of their sets.  In a list sorted by size, each document is
compared only with the positions whose size can still reach the threshold; the
rest of the list is skipped.  The bitmaps bound the overlap from above, so pairs
that cannot link are dropped before any set is read.

What remains falls into groups of similar sets.  There overlaps are counted
exactly, and the answers for one set are derived from those for the set before
it: only the lists of the shingles in which the two differ are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.blocks import compare_in_blocks, linked_minimum
from rillet.llm.components import connected_components
from rillet.llm.shingles import mix, shingle_set
from rillet.llm.tables import small_batches
from rillet.session import stage

#: Index lists a set is entered in, each under a pair of minimum hashes.  Two sets
#: of similarity 0.8 share none of them with a probability below 1e-7.
LISTS = 16
_SEEDS = mix(np.arange(1, 2 * LISTS + 1, dtype=np.uint64)) | np.uint64(1)
_WORDS = 8
_LINKS = "doc long, low long"


def _entries(found: np.ndarray) -> tuple[list[int], bytes]:
    """The index keys of a set and its parity bitmap of 512 bits."""
    lows = np.array([(found * seed ^ (found * seed >> np.uint64(29))).min() for seed in _SEEDS])
    pairs = mix(lows[::2] * np.uint64(3) + lows[1::2]) + np.arange(LISTS, dtype=np.uint64)
    parity = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return pairs.view(np.int64).tolist(), np.packbits(parity.astype(bool)).tobytes()


def _describe(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its set's size, two hashes of the whole set, its index keys and bitmap."""
    for batch in small_batches(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            found = shingle_set(text, size)
            if not len(found):
                rows.append((0, 0, 0, [], b""))
                continue
            keys, bitmap = _entries(found)
            whole = [int(np.bitwise_xor.reduce(mix(found + np.uint64(k))).view(np.int64)) for k in (1, 2)]
            rows.append((len(found), *whole, keys, bitmap))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n", "set_a", "set_b", "keys", "bitmap"])


def _links_table(ids: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.Table:
    """Each linked member with the smallest id of its part of the links."""
    low = linked_minimum(ids, first, second)
    linked = low != ids
    return pa.table({"doc": pa.array(ids[linked], pa.int64()), "low": pa.array(low[linked], pa.int64())})


def _possible_links(threshold: float, members: pa.Table, second: np.ndarray) -> pa.Table:
    """Links between members of one index list whose sizes and bitmaps allow the threshold."""
    sizes = members.column("n").to_numpy()
    order = np.argsort(sizes, kind="stable")
    sizes, side = sizes[order], second[order]
    ids = members.column("doc_id").to_numpy()[order]
    bits = np.frombuffer(b"".join(members.column("bitmap").to_pylist()), np.uint64).reshape(-1, _WORDS)[order]
    ends = np.searchsorted(sizes, sizes / threshold + 1e-9, side="right")
    cross = second.any()
    left, right = [], []
    for at in range(len(ids)):
        span = slice(at + 1, ends[at])
        apart = np.bitwise_count(bits[span] ^ bits[at]).sum(axis=1)
        near = apart <= (1 - threshold) / (1 + threshold) * (sizes[span] + sizes[at]) + 1e-9
        if cross:
            near &= side[span] != side[at]
        found = np.flatnonzero(near) + at + 1
        left.append(np.full(len(found), at))
        right.append(found)
    return _links_table(ids, np.concatenate(left), np.concatenate(right))


def _exact_links(percent: int, members: pa.Table, second: np.ndarray) -> pa.Table:
    """Links between members of a group of similar sets, by exact overlaps.

    Members are taken in an order that puts similar sets next to each other.
    The overlaps of a set with all others come from those of the set before it
    by adding and taking away the index lists of the differing shingles.
    """
    ids = members.column("doc_id").to_numpy()
    sets = [np.frombuffer(data, np.uint64) for data in members.column("shingles").to_pylist()]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    universe, places = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(places, kind="stable")
    lists = np.repeat(np.arange(len(sets)), sizes)[by_shingle]
    ends = np.cumsum(np.bincount(places, minlength=len(universe)))
    starts = np.concatenate(([0], ends[:-1]))
    local = np.split(places, np.cumsum(sizes)[:-1])

    def count(shingles: np.ndarray) -> np.ndarray:
        begin, size = starts[shingles], ends[shingles] - starts[shingles]
        last = np.cumsum(size)
        at = np.arange(last[-1] if len(last) else 0) + np.repeat(begin - last + size, size)
        return np.bincount(lists[at], minlength=len(sets))

    cross = second.any()
    left, right = [], []
    before, shared = np.empty(0, np.int64), np.zeros(len(sets), np.int64)
    for at in np.lexsort((sizes, [int(x[0]) for x in sets])).tolist():
        now = local[at]
        common = np.isin(now, before, assume_unique=True)
        if 2 * common.sum() > len(before):
            gone = before[~np.isin(before, now, assume_unique=True)]
            shared = shared + count(now[~common]) - count(gone)
        else:
            shared = count(now)
        before = now
        linked = 100 * shared >= percent * (sizes + sizes[at] - shared)
        if cross:
            linked &= second != second[at]
        linked[at] = False
        found = np.flatnonzero(linked)
        left.append(np.full(len(found), at))
        right.append(found)
    return _links_table(ids, np.concatenate(left), np.concatenate(right))


def _with_sets(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [shingle_set(text, size).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [batch.column("component"), batch.column("doc_id"), pa.array(sets, pa.binary())],
            names=["component", "doc_id", "shingles"],
        )


def join_similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their distinct shingles have a Jaccard similarity of
    at least ``percent`` hundredths.  ``component_id`` is the smallest document
    reachable by links, the document itself included.  A text with fewer words
    than a shingle is one shingle; null and blank texts have none and link with
    nothing.  Rows that repeat a ``doc_id`` are kept.  Rows without one are not
    compared: their ``component_id`` is null.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    described = stage(
        texts.mapInArrow(
            partial(_describe, shingle_words),
            "doc_id long, n long, set_a long, set_b long, keys array<long>, bitmap binary",
        ),
        "shingle-sets",
    )
    same = ["n", "set_a", "set_b"]
    # all documents of a set have its keys and bitmap, so any of them serves
    distinct = (
        described.where("n > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.first("bitmap").alias("bitmap"))
    )
    index = distinct.select("doc_id", "n", "bitmap", F.explode("keys").alias("key"))
    threshold = percent / 100
    possible = compare_in_blocks(
        index, "key", "doc_id", LISTS * described.count(), partial(_possible_links, threshold), _LINKS, task_rows=20_000
    )
    groups = stage(connected_components(possible), "similar-groups")
    members = texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id").select("component", "doc_id", "text")
    sets = members.mapInArrow(partial(_with_sets, shingle_words), "component long, doc_id long, shingles binary")
    links = compare_in_blocks(
        sets, "component", "doc_id", groups.count(), partial(_exact_links, percent), _LINKS, task_rows=1000
    )
    found = connected_components(links)
    first = distinct.select(*same, F.col("doc_id").alias("node")).join(found, "node", "left")
    first = first.select(*same, F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        described.select("doc_id", *same).join(first, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    )
