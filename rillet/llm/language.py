"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams (one to three
letters, word boundaries included) in rank order.  A text is given the
language whose profile is nearest to the text's own by the out-of-place
distance: the sum of rank differences, with the full profile length for an
n-gram that the profile lacks.

Counts run over the whole training table as one aggregation; only the top
``PROFILE_SIZE`` n-grams per language reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import small_batches

PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Stands for any run of characters that are not letters.
_EDGE = 1
_BITS = 21

Profiles = dict[str, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text, repeats included.

    Null, empty and letterless texts have none.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    chars = np.where(_letters()[points], points, _EDGE).astype(np.int64)
    chars = np.concatenate(([_EDGE], chars, [_EDGE]))
    inside = chars != _EDGE
    chars = chars[np.concatenate(([True], inside[1:] | inside[:-1]))]
    if len(chars) < 3:
        return np.empty(0, np.int64)
    pairs = chars[:-1] << _BITS | chars[1:]
    triples = (pairs[:-1] << _BITS | chars[2:])[chars[1:-1] != _EDGE]
    return np.concatenate((chars[chars != _EDGE], pairs, triples))


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> Profiles:
    """Each language's ``size`` most frequent n-grams, as sorted codes with ranks.

    Rows with a null text or language teach nothing.  Equal counts rank by
    n-gram code, so profiles do not depend on the order of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # few texts at a time, as their n-grams take many times their room
        for batch in small_batches(batches, 200):
            found = defaultdict(list)
            for name, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found[name].append(text_ngrams(value))
            for name, parts in found.items():
                codes, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch(
                    [pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts, pa.int64())],
                    names=["lang", "code", "n"],
                )

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    total = (
        rows.mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = total.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    by_lang = defaultdict(list)
    for row in top.select("lang", "code", "place").collect():
        by_lang[row.lang].append((row.code, row.place - 1))
    return {name: np.array(sorted(pairs), np.int64).T for name, pairs in sorted(by_lang.items())}


def nearest_profile(text: str | None, profiles: Profiles, size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The nearest language and one minus its distance as a share of the largest possible.

    A text without letters, or a model without languages, gives ``und`` and 0.
    Of equally near languages the first in name order is taken.
    """
    codes, counts = np.unique(text_ngrams(text), return_counts=True)
    if not len(codes) or not profiles:
        return UNDETERMINED, 0.0
    codes = codes[np.lexsort((codes, -counts))[:size]]
    places = np.arange(len(codes))
    best, least = UNDETERMINED, np.inf
    for name, (known, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        off = np.where(known[at] == codes, np.abs(ranks[at] - places), size).sum()
        if off < least:
            best, least = name, off
    return best, float(1 - least / (size * len(codes)))


def identify(df: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of those names are replaced."""
    kept = df.drop("lang_pred", "score")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [nearest_profile(value, profiles) for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([name for name, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(label, schema)


def keep_identified(
    df: DataFrame,
    profiles: Profiles,
    languages: Collection[str] | None = None,
    least_score: float = 0.0,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The rows whose text is in one of ``languages`` (default: in any), with a score of ``least_score`` or more.

    Rows without a ``lang`` get the one found; everything else stays as it is.  A
    model without languages cannot tell, so then every text with letters stays.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = batch.column(text).to_pylist()
            if not profiles:
                yield batch.filter(pa.array([len(text_ngrams(value)) > 0 for value in values], pa.bool_()))
                continue
            found = [nearest_profile(value, profiles) for value in values]
            wanted = [
                name != UNDETERMINED and score >= least_score and (languages is None or name in languages)
                for name, score in found
            ]
            place = batch.schema.get_field_index(lang)
            known = batch.column(place)
            names = pa.array([name for name, _ in found], known.type)
            labelled = batch.set_column(place, batch.schema.field(place), pc.coalesce(known, names))
            yield labelled.filter(pa.array(wanted, pa.bool_()))

    return df.mapInArrow(keep, df.schema)
