"""Finding personal data in texts: exact patterns plus a segment model.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual
written forms are found by pattern and check.  A semi-Markov conditional
random field then looks at what is left around digits and ``@`` signs.  It
scores whole candidate segments by features of the entire span (how many digits,
which separators, a fitting checksum, a telling word before it), and dynamic
programming over segments of bounded length chooses boundaries and kinds
jointly.  It adds spans such as phone numbers without a country code or
addresses written as ``name at host dot com``.

The model is trained when first needed, on invented examples made here.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import small_batches

KINDS = ("email", "ip", "card", "phone")
#: Tokens in the longest segment that the model considers.
LONGEST_SEGMENT = 14

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text hold data of a kind."""

    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a domain after it and at least one fitting character before it, in linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > done and _LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of all kinds by pattern and check, ordered by start and kind."""
    found = [Span(start, 0, end) for start, end in _emails(text)]
    if re.search("[0-9]", text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
        for m in _CARD.finditer(text):
            if 14 <= len(m[0]) and 14 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
                found.append(Span(m.start(), 2, m.end()))
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


# --- the segment model ---------------------------------------------------------------

_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|[^\S\n]+|\n|\w")
_CUES = {
    "email": 0, "mail": 0, "write": 0, "contact": 0,
    "ip": 1, "server": 1, "host": 1, "address": 1,
    "card": 2, "visa": 2, "mastercard": 2, "credit": 2,
    "phone": 3, "call": 3, "tel": 3, "telephone": 3, "mobile": 3, "fax": 3,
}
_WRITTEN_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]+ ?(?:\(at\)|\[at\]| at |@) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]+)+"
)
#: How addresses end whose signs are all written out, as in "jo at corp dot org"; other words may just be prose.
_ENDINGS = frozenset("com org net edu gov info biz io eu uk de fr es ch nl ca au jp cn".split())
_LOCAL_PHONE = re.compile(r"(?:\+|00)?(?:[0-9]{1,3}[ .-])?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,5}){1,4}")
_DATE = re.compile(r"(?:[0-9]{4}([-./ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./ ])[0-9]{1,2}\2[0-9]{2,4})(?![0-9])")


def _is_written_email(span: str) -> bool:
    if not _WRITTEN_EMAIL.fullmatch(span):
        return False
    if "@" in span or "(" in span or "[" in span:
        return True
    return "dot" in span.lower() and span.rpartition(" ")[2].lower() in _ENDINGS


def _cue(before: str) -> int:
    """The kind that the last word before a span announces, or -1.  A number is a telephone's only if that is said."""
    words = re.search(r"(?:([A-Za-z]+) )?([A-Za-z]+)[^A-Za-z]{0,3}\Z", before)
    if not words:
        return -1
    word = words[2].lower()
    return _CUES.get((words[1] or "").lower() if word == "number" else word, -1)


def segment_features(text: str, start: int, end: int) -> list[float]:
    """Features of the whole span ``text[start:end]`` and of what stands around it."""
    span = text[start:end]
    n = sum(c.isdigit() for c in span)
    cue = _cue(text[max(0, start - 24) : start])
    cut = (start > 0 and text[start - 1].isalnum() and span[0].isalnum()) or (
        end < len(text) and text[end].isalnum() and span[-1].isalnum()
    )
    number = n == len(span.replace(" ", "").replace("-", "")) and span[0].isdigit()
    return [
        1.0,
        float(_is_written_email(span)),
        float(_IP.fullmatch(span) is not None and _is_ip(span)),
        float(number and 13 <= n <= 19 and passes_luhn(_digits(span))),
        float(number and 13 <= n <= 19),
        float(9 <= n <= 15 and _LOCAL_PHONE.fullmatch(span) is not None),
        float("(" in span or span.startswith(("+", "00"))),
        float(_DATE.match(span) is not None),
        float(cut),
        *(float(cue == kind) for kind in range(len(KINDS))),
        float(n == 0),
    ]


def _segments(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Tokens of a text, its candidate segments by token and their features."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    candidates, rows = [], []
    for i, (start, _) in enumerate(tokens):
        if text[start].isspace() or text[start] in ").,;:-":
            continue
        for j in range(i + 2, min(i + LONGEST_SEGMENT, len(tokens)) + 1):
            end = tokens[j - 1][1]
            if text[end - 1] == "\n":
                break
            if text[end - 1].isalnum() and (text[start] in "+(" or text[start].isalnum()):
                candidates.append((i, j))
                rows.append(segment_features(text, start, end))
    return tokens, candidates, np.array(rows)


def _best_segments(n: int, candidates: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The highest-scoring way to cut ``n`` tokens into segments of a kind and single other tokens."""
    ending: list[list[tuple[int, float, int]]] = [[] for _ in range(n + 1)]
    for (i, j), row in zip(candidates, scores, strict=True):
        if row.max() > 0:
            ending[j].append((i, float(row.max()), int(row.argmax())))
    best, back = [0.0] * (n + 1), [(0, -1)] * (n + 1)
    for j in range(1, n + 1):
        best[j], back[j] = best[j - 1], (j - 1, -1)
        for i, score, kind in ending[j]:
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, kind)
    found, j = [], n
    while j:
        i, kind = back[j]
        if kind >= 0:
            found.append((i, j, kind))
        j = i
    return found[::-1]


def _expected(n: int, candidates: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Each segment's and kind's probability, by the forward and backward sums over all ways to cut."""
    before, after = np.zeros(n + 1), np.zeros(n + 1)
    total = np.logaddexp.reduce(scores, axis=1)
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    starting: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, j) in enumerate(candidates):
        ending[j].append(k)
        starting[i].append(k)
    for j in range(1, n + 1):
        before[j] = np.logaddexp.reduce([before[j - 1], *(before[candidates[k][0]] + total[k] for k in ending[j])])
    for i in range(n - 1, -1, -1):
        after[i] = np.logaddexp.reduce([after[i + 1], *(after[candidates[k][1]] + total[k] for k in starting[i])])
    around = np.array([before[i] + after[j] for i, j in candidates])
    return np.exp(scores + around[:, None] - before[n])


def invented_examples(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up training lines with their spans (start, end, kind): personal data in several spellings, and
    numbers that are none."""
    rng = random.Random(seed)

    def number(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        digits = "4" + number(14)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return rng.choice(("", " ", "-")).join(digits[k : k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = "2" + number(2), number(3), number(4)
        return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+1 ({a}) {b}-{c}", f"0044 {a} {b} {c}", f"{a} {b} {c}"))

    def email() -> str:
        at, dot = rng.choice(((" at ", " dot "), ("@", "."), (" (at) ", " (dot) "), ("[at]", "[dot]")))
        return f"{word()}{at}{word()}{dot}{rng.choice(('com', 'org', 'net'))}"

    def ip() -> str:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))

    def other() -> str:
        return rng.choice((
            f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}", f"{number(1)}.{number(2)}", f"{number(3)} {number(3)}",
            number(rng.randint(1, 12)), f"{number(2)}:{number(2)}", f"v{number(1)}.{number(1)}.{number(2)}",
            f"{number(5)}-{number(3)}", f"{word()} at {word()}", f"{word()}{number(4)}", f"${number(3)},{number(3)}",
            number(16), f"{number(4)} {number(4)} {number(4)}", f"number {number(4)} {number(4)} {number(4)}",
            f"{word()} at {word()} dot {word()}", f"token = \"{number(12)}f{number(9)}\"",
        ))

    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += "".join(word() + " " for _ in range(rng.randint(0, 2)))
            kind = rng.randrange(-4, 4)
            if kind >= 0 and rng.random() < 0.4:
                text += rng.choice([cue for cue, of in _CUES.items() if of == kind]) + rng.choice((" ", ": "))
            made = (email, ip, card, phone)[kind]() if kind >= 0 else other()
            if kind >= 0:
                spans.append((len(text), len(text) + len(made), kind))
            text += made + rng.choice((" ", ", ", ". "))
        examples.append((text, spans))
    return examples


@lru_cache(maxsize=1)
def trained_weights(examples: int = 400, passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights by feature and kind, fitted by gradient steps on the likelihood of the invented examples."""
    prepared = []
    for text, spans in invented_examples(examples, seed):
        tokens, candidates, features = _segments(text)
        if not candidates:
            continue
        true = np.zeros((len(candidates), len(KINDS)))
        wanted = {(start, end): kind for start, end, kind in spans}
        for k, (i, j) in enumerate(candidates):
            if (kind := wanted.get((tokens[i][0], tokens[j - 1][1]))) is not None:
                true[k, kind] = 1
        prepared.append((len(tokens), candidates, features, true))
    weights = np.zeros((prepared[0][2].shape[1], len(KINDS)))
    weights[0] = -3
    squares = np.full_like(weights, 1e-6)
    for _ in range(passes):
        for n, candidates, features, true in prepared:
            step = features.T @ (true - _expected(n, candidates, features @ weights)) - 1e-4 * weights
            squares += step**2
            weights += 0.5 * step / np.sqrt(squares)
    return weights


def model_spans(text: str, taken: list[Span], weights: np.ndarray) -> list[Span]:
    """What the segment model finds in the parts of a text that ``taken`` spans leave, near digits and ``@``."""
    found = []
    edges = [0, *(x for span in sorted(taken) for x in (span.start, span.end)), len(text)]
    for begin, end in zip(edges[::2], edges[1::2], strict=True):
        at = begin
        for zone in _zones(text, begin, end):
            if zone[0] < at:
                continue
            part = text[zone[0] : zone[1]]
            tokens, candidates, features = _segments(part)
            if candidates:
                for i, j, kind in _best_segments(len(tokens), candidates, features @ weights):
                    found.append(Span(zone[0] + tokens[i][0], kind, zone[0] + tokens[j - 1][1]))
            at = zone[1]
    return found


_SIGN = re.compile(r"[0-9][0-9 ().-]{7,}[0-9]|@|[(\[ ](?:at|dot)[)\] ]", re.IGNORECASE)
_MARGIN = 40


def _zones(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches around long numbers, ``@`` and written-out ``at ... dot``; stretches that touch are one."""
    start = stop = -1
    for sign in _SIGN.finditer(text, begin, end):
        if sign[0][1:-1].lower() == "at" and not re.search(r"\bdot\b", text[sign.end() : sign.end() + 40], re.IGNORECASE):
            continue
        low, high = max(begin, sign.start() - _MARGIN), min(end, sign.end() + _MARGIN)
        if low > stop:
            if stop > 0:
                yield start, stop
            start = low
        stop = high
    if stop > 0:
        yield start, stop


def find_personal_data(df: DataFrame) -> DataFrame:
    """``doc_id`` with ``base`` and ``added`` spans (kind, start, end in characters, end exclusive) of each text.

    ``base`` are the spans by pattern, ``added`` those of the segment model,
    which never overlap base ones.  A null text counts as empty.
    """
    weights = trained_weights()
    spans = "array<struct<kind:string,start:long,end:long>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches):
            base, added = [], []
            for text in batch.column("text").to_pylist():
                known = pattern_spans(text or "")
                base.append(known)
                added.append(model_spans(text or "", _merged(known), weights))
            columns = [pa.array([[(s.kind, s.start, s.end) for s in x] for x in side], kind) for side in (base, added)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "base", "added"])

    rows = df.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(find, f"doc_id long, base {spans}, added {spans}")


def summarize(found: DataFrame) -> DataFrame:
    """Base spans of each document counted by kind and digested, and all spans as text.

    A span is written ``kind:start:end``; spans are ordered by start and kind.
    """

    def written(spans: Column) -> Column:
        place = F.array(*map(F.lit, KINDS))
        keyed = F.transform(
            spans, lambda s: F.struct(s["start"], F.array_position(place, s["kind"]), s["end"], s["kind"])
        )
        return F.array_join(
            F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.concat("base", "added")).alias("spans"),
    )


def _merged(spans: list[Span]) -> list[Span]:
    """Spans with overlapping ones joined."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def mask_text(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each span replaced by its kind in angle brackets, such as ``<email>``."""
    if not text:
        return text
    known = pattern_spans(text)
    parts, at = [], 0
    for span in _merged(known + model_spans(text, _merged(known), weights)):
        parts += [text[at : span.start], f"<{span.kind}>"]
        at = span.end
    return "".join([*parts, text[at:]])


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; null texts stay null."""
    weights = trained_weights()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = batch.schema.get_field_index(text)
            masked = pa.array([mask_text(value, weights) for value in batch.column(at).to_pylist()], pa.string())
            columns = [masked if k == at else column for k, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return df.mapInArrow(mask, df.schema)
