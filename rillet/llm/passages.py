"""Removing passages that repeat earlier text.

A byte goes if it lies in a string of ``PASSAGE_BYTES`` bytes that also starts
earlier, in a document with a smaller number or further up in the same one.

No two places are compared unless they may match.  Every string of that length
is filed under an anchor: of the short byte runs in it, the one with the lowest
hash.  Equal strings have equal anchors.  Neighbouring strings mostly share their
anchor and make one stretch of text.  Stretches that repeat an earlier one as a
whole are found by their hashes, in sorted order.  Where stretches with the same
anchor differ, at the edges of repeated passages, a suffix array over their texts
decides: in suffix order, ties by position, the previous smaller position shows
whether the longest previous factor reaches the full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.blocks import deal_in_blocks
from rillet.llm.shingles import mix
from rillet.session import stage

PASSAGE_BYTES = 100
ANCHOR_BYTES = 28
#: Texts are read in parts of so many bytes, which bounds the memory for long ones.
PART_BYTES = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_STRETCH = "doc_id long, anchor long, start long, strings long"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's factor and of its inverse."""
    n = PART_BYTES + PASSAGE_BYTES + 1
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, x)))) for x in (_STEP, inverse))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray) -> np.ndarray:
    """Rows (anchor, hash, start, strings) of the stretches of a text of at least ``PASSAGE_BYTES`` bytes.

    A stretch holds ``strings`` strings that begin at ``start`` and the bytes after it.
    """
    found = []
    for begin in range(0, len(data) - PASSAGE_BYTES + 1, PART_BYTES):
        part = data[begin : begin + PART_BYTES + PASSAGE_BYTES - 1]
        power, inverse = _powers()
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_LETTERS[part] * power[: len(part)])))
        places = np.arange(len(part) - ANCHOR_BYTES + 1)
        hashes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[places])
        lowest = _lowest(hashes & ~_PLACE | places.astype(np.uint64), PASSAGE_BYTES - ANCHOR_BYTES + 1)
        anchor = (lowest & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        strings = np.diff(start, append=len(anchor))
        end = start + strings + PASSAGE_BYTES - 1
        whole = mix((sums[end] - sums[start]) * inverse[start] + mix((strings * 1024 + anchor[start] - start).astype(np.uint64)))
        found.append(np.stack([hashes[anchor[start]].view(np.int64), whole.view(np.int64), start + begin, strings]))
    return np.concatenate(found, axis=1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = [_bytes(text) for text in part.column("text").to_pylist()]
            long = [k for k, data in enumerate(texts) if len(data) >= PASSAGE_BYTES]
            if long:
                rows = [stretches(texts[k]) for k in long]
                ids = np.repeat(part.column("doc_id").to_numpy()[long], [row.shape[1] for row in rows])
                columns = [ids, *np.concatenate(rows, axis=1)]
                yield pa.record_batch(list(map(pa.array, columns)), names=["doc_id", "anchor", "hash", "start", "strings"])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, hash and position, those that repeat one as a whole or differ from one.

    Repeats get ``anchor`` null.  The first stretch of an anchor waits until
    another one shows up; nothing else is kept between batches.
    """
    last = first = waiting = None
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        if not rows.shape[1]:
            continue
        doc, anchor, whole, start, _ = rows
        if last is None:
            last = np.array([0, ~anchor[0], 0, 0, 0])
        new_anchor = anchor != np.concatenate(([last[1]], anchor[:-1]))
        new_hash = new_anchor | (whole != np.concatenate(([last[2]], whole[:-1])))
        leads = np.flatnonzero(new_hash)
        lead = np.maximum.accumulate(np.where(new_hash, np.arange(len(doc)), -1))
        known = first if first is not None else rows[:, 0]
        first_doc, first_start = (np.where(lead < 0, known[k], rows[k][lead]) for k in (0, 3))
        repeated = ~new_hash & ((doc != first_doc) | (start != first_start))
        open_ = np.zeros(len(doc), bool)
        open_[leads] = ~new_anchor[leads] | np.append(~new_anchor[leads[1:]], False)[: len(leads)]
        out = [rows[:, repeated | open_]]
        kept = repeated[repeated | open_]
        if len(leads):
            if waiting is not None and not new_anchor[leads[0]]:
                out.insert(0, waiting[:, None])
                kept = np.append(False, kept)
            waiting = rows[:, leads[-1]] if new_anchor[leads[-1]] else None
            first = rows[:, leads[-1]]
        last = rows[:, -1]
        doc, anchor, _, start, strings = np.concatenate(out, axis=1)
        yield pa.record_batch(
            [pa.array(doc), pa.array(anchor, mask=kept), pa.array(start), pa.array(strings)],
            names=["doc_id", "anchor", "start", "strings"],
        )


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the stretches that need a closer look."""
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            data = _bytes(text).tobytes()
            for span in spans:
                if span["anchor"] is not None:
                    at = span["start"]
                    rows.append((doc, span["anchor"], at, data[at : at + span["strings"] + PASSAGE_BYTES - 1]))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.record_batch(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["doc_id", "anchor", "start", "bytes"]
        )


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each suffix by its first ``length`` bytes, equal ones alike, by prefix doubling.

    Suffixes shorter than ``length`` have no defined rank.
    """
    ranks, span = data.astype(np.int64), 1
    while span < length:
        step = min(span, length - span)
        ranks = np.append(ranks, np.zeros(step, np.int64))
        pairs = ranks[:-step] * (ranks.max() + 1) + ranks[step:]
        span += step
        # the first bytes fit into a number as they are
        ranks = pairs if span < 4 else np.unique(pairs, return_inverse=True)[1]
    return ranks


def earlier_factors(docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and offset of each string whose longest previous factor has the full length."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = sizes - PASSAGE_BYTES + 1
    stretch = np.repeat(np.arange(len(texts)), strings)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(strings) - strings, strings)
    ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), PASSAGE_BYTES)
    ranks = ranks[np.repeat(np.cumsum(sizes) - sizes, strings) + offset]
    doc, start = docs[stretch], starts[stretch] + offset
    order = np.lexsort((start, doc, ranks))
    # in suffix order with ties by position, the first of equal strings is the earliest
    lead = np.maximum.accumulate(np.where(np.diff(ranks[order], prepend=-1) != 0, np.arange(len(order)), 0))
    # places that are given twice do not repeat themselves
    found = order[(doc[order] != doc[order[lead]]) | (start[order] != start[order[lead]])]
    return stretch[found], offset[found]


def _repeated_strings(table: pa.Table) -> pa.Table:
    """Runs of repeated strings in the stretches of one task; all matches between them are real ones."""
    docs, starts = (table.column(name).to_numpy() for name in ("doc_id", "start"))
    stretch, offset = earlier_factors(docs, starts, table.column("bytes").to_pylist())
    places = np.unique(np.stack([stretch, offset]), axis=1) if len(stretch) else np.empty((2, 0), np.int64)
    new = np.flatnonzero((np.diff(places[0], prepend=-1) != 0) | (np.diff(places[1], prepend=-9) != 1))
    return pa.table({
        "doc_id": docs[places[0, new]],
        "start": starts[places[0, new]] + places[1, new],
        "strings": np.diff(new, append=places.shape[1]),
    })


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            kept, removed = [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist(), strict=True):
                data = _bytes(text)
                if not runs:
                    kept.append(data.tobytes())
                    removed.append([])
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                starts = np.array([run["start"] for run in runs])
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + [run["strings"] + PASSAGE_BYTES - 1 for run in runs], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist())
            spans = pa.array([[(a, b) for a, b in spans] for spans in removed], span)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(kept, pa.binary()), spans], names=["doc_id", "kept", "removed"]
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` bytes of its text and ``removed`` spans (bytes, end exclusive) of every document.

    Texts are judged as they are given, not by what is left of them.  Null texts
    count as empty.  Rows that repeat a ``doc_id`` do not repeat each other.
    """
    # null numbers come first and are joined like others
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = documents.select(number.alias("doc_id"), "text")
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filed = (
        texts.mapInArrow(_file_stretches, "doc_id long, anchor long, hash long, start long, strings long")
        .repartition(parts, "anchor")
        .sortWithinPartitions("anchor", "hash", "doc_id", "start")
    )
    compared = filed.mapInArrow(_compare_stretches, _STRETCH)
    spans = stage(
        compared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("spans")), "stretches"
    )
    unclear = spans.where(F.exists("spans", lambda s: s["anchor"].isNotNull()))
    count = F.size(F.filter("spans", lambda s: s["anchor"].isNotNull()))
    n_unclear = unclear.agg(F.sum(count)).first()[0] or 0
    cut = stage(
        texts.join(unclear, "doc_id").select("doc_id", "text", "spans")
        .mapInArrow(_cut_stretches, "doc_id long, anchor long, start long, bytes binary"),
        "stretch-texts",
    )
    dealt = deal_in_blocks(cut, "anchor", "doc_id", n_unclear, task_rows=2000)
    edges = dealt.groupBy("_task").applyInArrow(_repeated_strings, "doc_id long, start long, strings long")
    whole = spans.select("doc_id", F.inline("spans")).where("anchor is null").select("doc_id", "start", "strings")
    runs = whole.unionByName(edges).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    result = texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, "doc_id long, kept binary, removed array<struct<start:long,end:long>>"
    )
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
