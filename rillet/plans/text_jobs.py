"""Word jobs over the operators' shift logs (``text_lines``) and ``documents``.

A shift-log row is one line of a file; a file uploaded twice repeats its
rows exactly, so lines are taken once per ``(file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import text
from rillet.plans.common import read_table, save_table
from rillet.sources.text import scan_lines


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return scan_lines(read_table(spark, base, "text_lines"))


def text_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct line, with one trailing carriage return removed."""
    return _lines(spark, base)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """One row per space-separated token: ``file, line_no, pos, token``."""
    return text.tokenize(_lines(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct word, written as a table."""
    return save_table(spark, text.word_count(_lines(spark, base)), "word_count")


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their rank."""
    return text.top_words(text.word_count(_lines(spark, base)), k)


def top_words_approx(spark: SparkSession, base: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all words, with their counts."""
    counts = save_table(spark, text.word_count(_lines(spark, base)), "word_count")
    return text.heavy_hitters(counts, phi)


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct words."""
    return text.distinct_words(_lines(spark, base))


def documents_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word count over documents split into lines on LF."""
    docs = read_table(spark, base, "documents").select("text")
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line"))
    return text.word_count(lines)
