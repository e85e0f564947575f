"""Line and word expressions shared by the text jobs.

A word is what a plain single-space splitter produces: the separator is one
U+0020 space, so doubled and leading spaces give empty words while trailing
spaces are dropped first.  Tabs, punctuation, case and Unicode form are kept
inside words.  A line holding only spaces has no words at all; an empty line
has exactly one, the empty word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (a Windows line end)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte-order mark."""
    return F.regexp_replace(_col(line), r"\A\x{FEFF}", "")


def words(line: Column | str) -> Column:
    """Array of the space-separated words of a line (see the module notes).

    Returns an empty array for a spaces-only line and ``[""]`` for an empty
    one.  Null lines give null, which ``explode`` turns into no rows.
    """
    c = _col(line)
    trimmed = F.regexp_replace(c, r" +\z", "")
    return F.when(
        (c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))
