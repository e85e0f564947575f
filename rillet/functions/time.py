"""Event-time columns derived from the text ``time`` field of a reading.

Readings carry their event time as text in one of two encodings: epoch
milliseconds (``"1769904183453"``) or an unpadded calendar date
(``"2026-2-3"``).  Everything else -- padded numbers, decimals, scientific
notation, ``N/A`` -- is not a time and yields a null timestamp.  All parsing
is done with built-in expressions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits only.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A four-digit year, then a month and a day of one or two digits.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Milliseconds that a timestamp can hold, but for the last year at either end:
# windows around such an instant must be timestamps as well.
_MOST_MS = (2**63 - 1) // 1000 - 366 * 86_400_000

UNITS = ("ms", "s", "date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_to_ts(text: Column | str) -> Column:
    """UTC midnight of a ``yyyy-M-d`` text, or null when it is not a real date.

    The date is converted through ``unix_date`` so the result does not depend
    on the session time zone.
    """
    t = _col(text)
    day = F.try_to_date(t, "yyyy-M-d")
    return F.when(
        t.rlike(DATE_TEXT) & day.isNotNull(),
        F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400)),
    )


def epoch_text_to_ts(text: Column | str, unit: str = "ms") -> Column:
    """Timestamp of an integer epoch text in ``ms`` or ``s``; null otherwise."""
    t = _col(text)
    n = t.try_cast("long")
    if unit == "ms":
        ms = n
    elif unit == "s":
        ms = F.try_multiply(n, F.lit(1000))
    else:
        raise ValueError(f"unit must be 'ms' or 's', got {unit!r}")
    return F.when(
        t.rlike(INTEGER_TEXT) & ms.between(-_MOST_MS, _MOST_MS),
        F.timestamp_millis(ms),
    )


def event_time(text: Column | str = "time", unit: str = "ms") -> Column:
    """Event time of a reading's text ``time`` field under an explicit unit.

    ``ms`` and ``s``: integer text is epoch milliseconds or seconds, and a
    ``yyyy-M-d`` date is its UTC midnight.  ``date``: only the date form parses.
    Anything else, null included, gives null.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")
    if unit == "date":
        return date_text_to_ts(text)
    return F.coalesce(epoch_text_to_ts(text, unit), date_text_to_ts(text))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def interval_micros(duration: str) -> int:
    """Length of a simple duration such as ``"15 seconds"`` in microseconds."""
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
        "week": 7 * 86_400_000_000,
    }
    if unit not in scale:
        raise ValueError(f"unsupported duration {duration!r}")
    return int(float(amount) * scale[unit])
