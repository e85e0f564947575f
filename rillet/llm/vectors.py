"""Finding near-duplicate embeddings.

Each vector is turned by a random rotation and reduced to the signs of its
coordinates, with a correction factor: the inner product of the turned vector
and its signs.  Code and factor give an unbiased estimate of the vector's cosine
with any other, and a bound on the estimate's error.  Only pairs whose cosine
may reach the threshold within that bound are computed exactly, in double
precision.

Which pairs are looked at comes from several tables of buckets.  In each, a
vector's bucket is made of the nearest axes after further random rotations; the
number of tables follows from how often vectors at the threshold share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.blocks import compare_in_blocks, linked_minimum
from rillet.llm.components import connected_components
from rillet.session import stage

#: Share of pairs exactly at the threshold that meet in at least one table.
RECALL = 0.999
#: Buckets hold about so many unrelated vectors.
BUCKET_VECTORS = 32
#: Width of the error bound in standard errors of an estimate.
BOUND_WIDTH = 5.0


@lru_cache(maxsize=512)
def rotation(dim: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of vectors with ``dim`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng([dim, number]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def nearest_axis(turned: np.ndarray) -> np.ndarray:
    """For each row the number of the nearest of the 2 * dim signed axes."""
    at = np.abs(turned).argmax(axis=1)
    return 2 * at + (turned[np.arange(len(turned)), at] < 0)


@lru_cache(maxsize=64)
def bucket_plan(dim: int, threshold: float, axes: int) -> int:
    """Tables needed for ``RECALL`` when a bucket is made of ``axes`` nearest axes; measured on random pairs."""
    rng = np.random.default_rng(dim)
    a, b = rng.standard_normal((2, 20_000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    norm = np.linalg.norm(b, axis=1, keepdims=True)
    b = threshold * a + np.sqrt(1 - threshold**2) * np.divide(b, norm, out=np.zeros_like(b), where=norm > 1e-9)
    shared = float(np.mean(nearest_axis(a) == nearest_axis(b))) ** axes
    return 1 if shared >= RECALL else ceil(log(1 - RECALL) / log(1 - shared))


def _bucket_keys(unit: np.ndarray, tables: int, axes: int) -> np.ndarray:
    """The key of each vector in each table."""
    dim = unit.shape[1]
    keys = np.empty((len(unit), tables), np.int64)
    for table in range(tables):
        key = np.full(len(unit), dim * 1000 + table, np.int64)
        for k in range(axes):
            key = key * (2 * dim) + nearest_axis(unit @ rotation(dim, 1 + table * axes + k))
        keys[:, table] = key
    return keys


def _enter_buckets(threshold: float, n_vectors: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and table; vectors of each length have their own buckets."""
    for whole in batches:
        for at in range(0, len(whole), 2000):
            batch = whole.slice(at, 2000)
            ids, copies = (batch.column(name).to_numpy() for name in ("vec_id", "copies"))
            vectors = batch.column("embedding").to_pylist()
            dims = np.fromiter(map(len, vectors), np.int64, len(vectors))
            for dim in np.unique(dims).tolist():
                rows = np.flatnonzero(dims == dim)
                data = np.array([vectors[k] for k in rows], np.float64)
                unit = data / np.abs(data).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                axes = max(1, ceil(log(max(2, n_vectors / BUCKET_VECTORS)) / log(max(2, 2 * dim))))
                keys = _bucket_keys(unit, tables := bucket_plan(dim, threshold, axes), axes)
                packed = [row.tobytes() for row in unit]
                all_keys = [row.tobytes() for row in keys]
                yield pa.record_batch(
                    [
                        pa.array(keys.T.ravel()),
                        pa.array(np.repeat(np.arange(tables), len(rows))),
                        pa.array(np.tile(ids[rows], tables)),
                        pa.array(np.tile(copies[rows], tables)),
                        pa.array(packed * tables, pa.binary()),
                        pa.array(all_keys * tables, pa.binary()),
                    ],
                    names=["bucket", "table", "vec_id", "copies", "unit", "keys"],
                )


def possible_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair's cosine may reach the threshold, judged by the left side's binary codes.

    ``left`` and ``right`` are unit vectors.  The signs of a turned vector, as a
    unit vector, have the inner product ``factor`` with it; the inner product of
    the signs with another vector, divided by ``factor``, estimates the cosine
    without bias, with a standard error that ``factor`` also gives.
    """
    dim = left.shape[1]
    turn = rotation(dim, 0)
    turned = left @ turn
    codes = np.where(turned < 0, -1.0, 1.0) / np.sqrt(dim)
    factor = (codes * turned).sum(axis=1, keepdims=True)
    estimate = codes @ (right @ turn).T / factor
    error = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, dim - 1))
    # at cosine c only the part sqrt(1 - c^2) of the other vector that is off this one adds to the error
    return estimate + BOUND_WIDTH * error * np.sqrt(1 - threshold**2) >= threshold - 1e-9


def _linked(threshold: float, members: pa.Table, second: np.ndarray) -> pa.Table:
    """For each member its links that no earlier table shows, and the smallest member linked with it."""
    ids, copies = (members.column(name).to_numpy() for name in ("vec_id", "copies"))
    unit = np.frombuffer(b"".join(members.column("unit").to_pylist())).reshape(len(ids), -1)
    table = members.column("table")[0].as_py()
    sides = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(ids)),) * 2
    first, other = np.nonzero(possible_pairs(unit[sides[0]], unit[sides[1]], threshold))
    first, other = sides[0][first], sides[1][other]
    if not second.any():
        # a pair counts if either side's code allows it
        first, other = np.unique(np.sort(np.stack([first, other]), axis=0), axis=1)
        first, other = first[first != other], other[first != other]
    near = np.concatenate(
        [np.einsum("ij,ij->i", unit[a], unit[b]) for a, b in _parts(first, other)] or [np.empty(0)]
    ) >= threshold
    first, other = first[near], other[near]
    low = linked_minimum(ids, first, other)
    links = np.zeros(len(ids), np.int64)
    keys = np.frombuffer(b"".join(members.column("keys").to_pylist()), np.int64).reshape(len(ids), -1)[:, :table]
    for a, b in _parts(first, other):
        new = ~(keys[a] == keys[b]).any(axis=1)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
    kept = (links > 0) | (low != ids)
    return pa.table({"vec_id": ids[kept], "links": links[kept], "low": low[kept]})


def _parts(first: np.ndarray, other: np.ndarray, size: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for at in range(0, len(first), size):
        yield first[at : at + size], other[at : at + size]


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their cosine is at least ``threshold``.  ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest vector
    reachable by links, and ``kept`` marks the vector that stands for its
    component.  Vectors that are null, empty or zero, or hold null or non-finite
    numbers, link with nothing; so do vectors of different lengths.  Equal vectors
    are compared once and counted as often as they occur.  Rows without ``vec_id``
    are not compared: they have no links and no component, and are kept.  Vectors
    under one ``vec_id`` are one node, so each has the links of all of them.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    sound = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    ) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    distinct = stage(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    n_vectors = distinct.count()
    buckets = distinct.mapInArrow(
        partial(_enter_buckets, threshold, n_vectors),
        "bucket long, table long, vec_id long, copies long, unit binary, keys binary",
    )
    found = stage(
        compare_in_blocks(
            buckets, "bucket", "vec_id", 16 * n_vectors, partial(_linked, threshold), "vec_id long, links long, low long"
        ),
        "vector-links",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vec_id", "low"))
    groups = (
        distinct.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    known = F.col("vec_id").isNotNull()
    component = F.when(known, F.coalesce("component_id", "vec_id"))
    return rows.join(groups, "embedding", "left").select(
        "vec_id",
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
