"""Formatting conversations as training texts with a loss mask.

A conversation becomes one string of turns, each ``<|turn|>role<|text|>...<|end|>``.
Control strings inside roles and texts, the template's own and those of other
common chat formats, get a backslash after their first character (and one more
if backslashes stand there already), so a text can never end its turn and every
text can be read back exactly.

The strings are assembled by column: the lengths of all segments of a batch give
their offsets, and each kind of segment is scattered into one preallocated
buffer that becomes the result's Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of the template and of other common chat formats.
CONTROL = (
    TURN, TEXT, END,
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
)
TRAINED_ROLE = "assistant"

_RESTS = "|".join(re.escape(text[1:]) for text in CONTROL)
_ESCAPE = rf"([<\[])(\\*)({_RESTS})"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>"


def unescape(text: str) -> str:
    """The text or role as it was before formatting."""
    return _UNESCAPE.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _scatter(buffer: np.ndarray, at: np.ndarray, sizes: np.ndarray, source: np.ndarray, begin: np.ndarray) -> None:
    """Copy segments of ``source`` that begin at ``begin`` to the positions ``at`` of ``buffer``."""
    ends = np.cumsum(sizes)
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    buffer[np.repeat(at, sizes) + inside] = source[np.repeat(begin, sizes) + inside]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A large_string column's bytes and offsets."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Formatted texts and loss spans (in characters, end exclusive) of lists of (turn, role, text)."""
    counts = turns.value_lengths().to_numpy(zero_copy_only=False)
    flat = turns.flatten()
    roles, texts = (pc.fill_null(flat.field(name).cast(pa.large_string()), "") for name in ("role", "text"))
    trained = pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False)
    marks = [pa.scalar(mark).as_py().encode() for mark in (TURN, TEXT, END)]
    parts = [pc.replace_substring_regex(column, _ESCAPE, r"\1\\\2\3") for column in (roles, texts)]
    (role_data, role_at), (text_data, text_at) = map(_bytes_of, parts)
    n = len(flat)
    fixed = [np.full(n, len(mark)) for mark in marks]
    sizes = np.stack([fixed[0], np.diff(role_at), fixed[1], np.diff(text_at), fixed[2]], axis=1)
    ends = np.cumsum(sizes).reshape(n, 5)
    starts = ends - sizes
    buffer = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for column, mark in zip((0, 2, 4), marks, strict=True):
        buffer[starts[:, column][:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(buffer, starts[:, 1], sizes[:, 1], role_data, role_at[:-1])
    _scatter(buffer, starts[:, 3], sizes[:, 3], text_data, text_at[:-1])

    last = np.concatenate(([0], np.cumsum(counts)))
    offsets = np.concatenate(([0], ends[:, -1]))[last] if n else np.zeros(len(counts) + 1, np.int64)
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(buffer)]
    )
    # spans count characters: all bytes but the continuation bytes of UTF-8
    role_chars, text_chars = (pc.utf8_length(part).to_numpy(zero_copy_only=False) for part in parts)
    turn_chars = role_chars + text_chars + sum(map(len, marks))
    before = np.concatenate(([0], np.cumsum(turn_chars)))
    text_start = before[:-1] - np.repeat(before[last[:-1]], counts) + role_chars + len(marks[0]) + len(marks[1])
    spans = pa.StructArray.from_arrays(
        [pa.array(text_start[trained], pa.int64()), pa.array((text_start + text_chars)[trained], pa.int64())],
        names=["start", "end"],
    )
    kept = np.concatenate(([0], np.cumsum(trained)))[last].astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(kept), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` of the assistant's texts in it.

    Turns are taken in order of ``turn``, nulls first; rows that share a turn
    number are ordered by role and text, and repeated rows stay.  Null roles
    and texts count as empty.  Spans are in characters, end exclusive, and hold
    the escaped texts.  All turns of one conversation become one row, so a
    conversation has to fit into one.
    """
    row = F.struct("turn", "role", "text")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                formatted, spans = assemble(part.column("turns"))
                yield pa.record_batch(
                    [part.column("conv_id").cast(pa.int64()), formatted.cast(pa.string()), spans],
                    names=["conv_id", "formatted", "loss_spans"],
                )

    return whole.mapInArrow(build, FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, to compare with their source.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss mask,
    unescaped and joined.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                turns = read_turns(text)
                trained = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(part.encode("utf-8", "replace")).hexdigest() for part in (whole, trained)]
                rows.append((conv_id, len(turns), digests[0], len(trained), digests[1], len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
