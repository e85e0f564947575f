"""Word jobs over text lines: tokenizing, counting, top-k and sketches.

Counting is a ``groupBy(word)`` with map-side partial aggregation: a word that
makes up a large share of the text is reduced to one partial count per task
before the shuffle, so skewed frequencies do not gather in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import words


def tokenize(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token: the input columns but ``line``, plus ``pos`` and ``token``."""
    keep = [c for c in lines.columns if c != line]
    return lines.select(
        *keep, F.posexplode(words(line)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def word_stream(lines: DataFrame, line: str = "line") -> DataFrame:
    """The words of all lines as a single ``word`` column."""
    return lines.select(F.explode(words(line)).alias("word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct word: ``word, cnt``."""
    return word_stream(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, cnt``.

    Ties go to the smaller word in UTF-8 byte order.  The limit runs as a
    per-partition top-k followed by a merge of ``k`` rows per partition.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    ranked = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"), "word", "cnt"
    )


def heavy_hitters(counts: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all words: ``word, est_cnt``.

    The counts are exact, which meets any error allowance; the total is one
    scalar aggregate.
    """
    total = counts.agg(F.sum("cnt").alias("n")).first()["n"] or 0
    return counts.where(F.col("cnt") >= F.lit(phi * total)).select(
        "word", F.col("cnt").alias("est_cnt")
    )


def distinct_words(lines: DataFrame, rsd: float = 0.01, line: str = "line") -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++): one row ``n_distinct``."""
    return word_stream(lines, line).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("n_distinct")
    )
