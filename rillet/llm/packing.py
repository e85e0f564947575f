"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size, and each group is
packed on its own: whole sequences are cut from long documents, and the rests
go into sequences by first-fit decreasing.  A tournament tree over the room
left in each sequence finds the first one with enough room in logarithmic
time.  The few sequences of a group that stay badly filled are taken apart,
and their tokens are cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.words import number_words, text_pieces

SEQUENCE_TOKENS = 4096
GROUP_DOCUMENTS = 2000
#: Texts of so many bytes are tokenized at a time.
TEXT_BYTES = 4 << 20
#: A sequence filled less than this is taken apart.
LEAST_FILL = 0.97
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


#: How byte-level vocabularies write the bytes that Latin-1 has no printed character for.
_UNPRINTED = dict(zip([*range(0x80, 0xA1), 0xAD], range(256 + 34, 256 + 68), strict=True))


class WordCache:
    """Token ids of words.

    For byte-level tokenizers that ignore case.  Each new word is tokenized once,
    and words of letters skip the tokenizer's normalization, which changes nothing
    in them but their case.  Beyond ``most_words`` only those asked for again since
    the last time are kept, which bounds the cache's memory.
    """

    def __init__(self, tokenizer: Tokenizer, most_words: int = 300_000):
        self.tokenizer, self.model, self.most_words = tokenizer, tokenizer.model, most_words
        self.places: dict[bytes, int] = {}
        self.again: set[bytes] = set()
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _tokenize(self, word: bytes) -> list[int]:
        if word.isalpha():
            return [token.id for token in self.model.tokenize(word.lower().decode())]
        text = word.decode()
        # a capital sigma or dotted I becomes something else within a word than alone
        if text.isalpha() and "Σ" not in text and "İ" not in text and is_normalized("NFC", text):
            plain = text.lower().encode().decode("latin-1").translate(_UNPRINTED)
            return [token.id for token in self.model.tokenize(plain)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words)), strict=True))
        self.ends = np.concatenate((self.ends, np.cumsum(sizes) + self.ends[-1]))
        self.ids = np.concatenate((self.ids, ids))

    def spans(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids begin in ``ids``, and how many it has; valid until the next call."""
        if len(self.places) > self.most_words:
            kept = list(self.again)
            begin, sizes = self._find(kept)
            ids = gather(self.ids, begin, sizes)
            self.places, self.again, self.ends, self.ids = {}, set(), self.ends[:1], self.ids[:0]
            self._add(kept, ids, sizes)
        new = [word for word in words if word not in self.places]
        if len(new) < len(words):
            self.again.update(set(words).difference(new))
        found = [self._tokenize(word) for word in new]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._add(new, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes)
        return self._find(words)

    def _find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        return self.ends[at], self.ends[at + 1] - self.ends[at]


def gather(values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)]


def split_marks(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space before commas and full stops that are tokens of their own.

    Such a mark lies between a letter and a space or line break.
    """
    texts = texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer((texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes().lower(), np.uint8)
    marks = np.flatnonzero((data == 44) | (data == 46))
    start, end = (ends[np.searchsorted(ends, marks, "right") + k] for k in (-1, 0))
    marks = marks[(marks >= start + 2) & (marks + 1 < end)]
    two_before, before, after = (data[marks + k] for k in (-2, -1, 1))
    latin = (before >= 128) & (two_before == 0xC3) & (before != 0x97) & (before != 0xB7)
    marks = marks[((after == 32) | (after == 10)) & ((before >= 97) & (before <= 122) | latin)]
    moved = ends + np.searchsorted(marks, ends)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(moved), pa.py_buffer(np.insert(data, marks, 32))
    )


def encode_texts(texts: pa.Array, cache: WordCache, end_id: int) -> pa.Array:
    """Each text's token ids and ``end_id`` as bytes; white space must be no token."""
    numbers, sizes, words = number_words(texts, bytes(range(256)))
    begin, lengths = cache.spans(words.cast(pa.large_binary()).to_pylist())
    # the end of a text is one more word, whose id lies behind those of the cache
    begin, lengths = np.append(begin, len(cache.ids)), np.append(lengths, 1)
    text_ends = np.cumsum(sizes)
    numbers = np.insert(numbers, text_ends, len(words))
    ids = gather(np.append(cache.ids, np.uint32(end_id)), begin[numbers], lengths[numbers])
    n_ids = np.append(0, np.cumsum(lengths[numbers]))[np.append(0, text_ends + np.arange(1, len(sizes) + 1))]
    data = pa.py_buffer(ids.astype("<u4"))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * n_ids), data]).cast(pa.binary())


@lru_cache(maxsize=2)
def _word_cache(tokenizer_json: str) -> WordCache:
    return WordCache(Tokenizer.from_str(tokenizer_json))


def tokenize_documents(df: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and ``end_id``, little-endian 32-bit integers.

    A null text counts as empty.  ``tokenizer_json`` is the content of a
    byte-level tokenizer file that ignores case and white space.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(shared.value)
        for batch in text_pieces(batches, TEXT_BYTES):
            # in special tokens such as <|endoftext|> case matters
            special = pc.fill_null(pc.match_substring(batch.column("text"), "<|"), False)
            for part, split in ((pc.invert(special), split_marks), (special, lambda texts: texts)):
                rows = batch.filter(part)
                if len(rows):
                    ids = encode_texts(split(pc.fill_null(rows.column("text"), "")), cache, end_id)
                    yield pa.record_batch([rows.column("doc_id"), ids], names=["doc_id", "ids"])

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def first_fit_decreasing(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Bins of at most ``room``: each item, largest first, goes to the first bin with room for it.

    Inner nodes of the tree hold the most room of any bin below them, so the
    way down to the first bin with enough room takes one comparison a level.
    """
    width = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * width)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < width:
            node *= 2
            if tree[node] < size:
                node += 1
        if node - width == len(bins):
            bins.append([])
        bins[node - width].append(item)
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins


def _largest_power(n: int) -> int:
    return 1 << (n.bit_length() - 1)


def plan_sequences(sizes: np.ndarray, room: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) that hold each token of each document once."""
    whole = [[(doc, start, room)] for doc, n in enumerate(sizes.tolist()) for start in range(0, n - room + 1, room)]
    rest = sizes % room
    docs = np.flatnonzero(rest)
    packed, loose = [], []
    for items in first_fit_decreasing(rest[docs], room):
        pieces = [(int(doc), int(sizes[doc] - rest[doc]), int(rest[doc])) for doc in docs[items]]
        (packed if sum(n for *_, n in pieces) >= LEAST_FILL * room else loose).append(pieces)
    left = sum(n for pieces in loose for *_, n in pieces)
    sequence, space = [], 0
    for doc, start, n in chain.from_iterable(loose):
        while n:
            if not space:
                sequence, space = [], min(room, _largest_power(left))
                packed.append(sequence)
            took = min(n, space)
            sequence.append((doc, start, took))
            start, n, space, left = start + took, n - took, space - took, left - took
    return whole + packed


def _pack_group(room: int, table: pa.Table) -> pa.Table:
    """The pieces of one group; its number makes its sequences' ids unique."""
    group = table.column("group")[0].as_py()
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("ids", "ascending")])
    doc_ids, ids = (table.column(name).take(order).to_pylist() for name in ("doc_id", "ids"))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    rows = []
    for number, pieces in enumerate(plan_sequences(sizes, room)):
        offset = 0
        for doc, start, n in pieces:
            part = ids[doc][4 * start : 4 * (start + n)]
            rows.append((doc_ids[doc], start, n, part, int(sizes[doc]), group << 32 | number, offset))
            offset += n
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def pack_documents(
    tokenized: DataFrame, n_documents: int, room: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS
) -> DataFrame:
    """One row per piece of a document: its token ids and its place in a sequence.

    ``tokenized`` has ``doc_id`` and ``ids`` with at least one token a row.
    ``n_documents`` is its number of rows; it sets how many groups there are.
    Rows are packed as they are: repeated ones stay apart, as other documents
    do.  ``room`` must be a power of two.
    """
    groups = max(1, -(-n_documents // group_documents))
    dealt = tokenized.withColumn("group", F.pmod(F.xxhash64("doc_id", F.crc32("ids"), F.lit(7)), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        return _pack_group(room, table)

    return dealt.groupBy("group").applyInArrow(pack, PIECES)
