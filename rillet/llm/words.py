"""Texts as arrays of word numbers, split and numbered by Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of at most so many bytes are split at a time, unless a single one is longer.
PIECE_BYTES = 24 << 20


class NumberedWords(NamedTuple):
    """Words of some texts, one text after the other."""

    numbers: np.ndarray  #: each word's place in ``words``
    sizes: np.ndarray  #: words of each text
    words: pa.Array  #: the different words, and the empty word


def text_pieces(batches: Iterator[pa.RecordBatch], most_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def number_words(texts: pa.Array, letters: bytes) -> NumberedWords:
    """Split texts at ASCII white space, after replacing each byte by the one at its place in ``letters``.

    ``letters`` must leave bytes above 127 as they are.  A null text has no words.
    """
    whole = pc.fill_null(texts, "").cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
    _, ends, data = whole.buffers()
    replaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(letters))
    split = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(whole), ends, replaced))
    coded = split.flatten().dictionary_encode()
    words, numbers = coded.dictionary, coded.indices.to_numpy()
    # white space at the ends of a text gives empty words
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    real = numbers != empty
    text = np.repeat(np.arange(len(whole)), np.diff(split.offsets.to_numpy()))
    return NumberedWords(numbers[real], np.bincount(text[real], minlength=len(whole)), words)


def count_sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in rising order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.diff(first, append=len(keys))
