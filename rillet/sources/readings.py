"""Conforming raw feeds to the typed readings schema.

A typed reading is ``seq, time, info, ID, value, ts``: the four fields of the
record as stored, plus the event time parsed from ``time`` and a delivery
number that breaks ties between equal times.  A reading is *valid* when it has
an event time and a value that is neither null nor NaN; only valid readings
enter the time-series operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rillet.functions.records import is_header, with_reading_fields
from rillet.functions.text import strip_bom, strip_cr
from rillet.functions.time import event_time

READINGS_SCHEMA = "seq bigint, time string, info string, ID string, value double, ts timestamp"
RAW_READINGS_SCHEMA = (
    "seq bigint, time string, info string, ID string, value double, arrived timestamp"
)


def valid_value(value: Column | str = "value") -> Column:
    """True when a measurement is present and a number (not NaN)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)


def invalid_reason(ts: Column | str = "ts", value: Column | str = "value") -> Column:
    """Why a reading is not usable, or null when it is valid."""
    t = F.col(ts) if isinstance(ts, str) else ts
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(t.isNull(), F.lit("no event time"))
        .when(v.isNull(), F.lit("no value"))
        .when(F.isnan(v), F.lit("value is NaN"))
    )


def with_event_time(df: DataFrame, unit: str = "ms", source: str = "time") -> DataFrame:
    """Add the ``ts`` event-time column parsed from ``source`` under ``unit``."""
    return df.withColumn("ts", event_time(source, unit))


def with_processing_time(df: DataFrame, clock: str | None = None) -> DataFrame:
    """Use arrival time as the clock: ``ts`` is ``clock`` or, if none, now."""
    return df.withColumn("ts", F.col(clock) if clock else F.current_timestamp())


def typed_readings(raw: DataFrame, unit: str = "ms") -> DataFrame:
    """All rows with ``ts`` and a ``reason`` column (null for valid rows)."""
    return with_event_time(raw, unit).withColumn("reason", invalid_reason())


def conform_readings(raw: DataFrame, unit: str = "ms") -> tuple[DataFrame, DataFrame]:
    """Split a raw readings feed into typed valid rows and a quarantine.

    The main output has the readings schema; the quarantine keeps the same
    columns plus ``reason``.  Together they hold every input row exactly once.
    """
    typed = typed_readings(raw, unit)
    cols = ["seq", "time", "info", "ID", "value", "ts"]
    main = typed.where(F.col("reason").isNull()).select(*cols)
    quarantine = typed.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return main, quarantine


def valid_readings(raw: DataFrame, unit: str = "ms", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows of a raw readings feed as ``seq, info, ts, value`` (+ ``keep``)."""
    typed = with_event_time(raw, unit)
    return typed.where(F.col("ts").isNotNull() & valid_value("value")).select(
        "seq", "info", "ts", "value", *keep
    )


def readings_from_events(events: DataFrame) -> DataFrame:
    """Read the shared events table as readings of one sensor per user.

    ``info`` is the user id as decimal text, ``seq`` the event id and ``ts``
    the event time read as UTC.  Rows without user, time or a usable value are
    left out.
    """
    ts = F.col("ts")
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        # The wall-clock value is read as UTC whatever the session time zone:
        # its text with a UTC designator is exact (no DST gaps or overlaps).
        ts = F.concat(ts.cast("string"), F.lit("Z")).cast("timestamp")
    return (
        events.select(
            F.col("event_id").alias("seq"),
            F.col("user_id").cast("string").alias("info"),
            ts.alias("ts"),
            F.col("value").cast("double").alias("value"),
        )
        .where(F.col("info").isNotNull() & F.col("ts").isNotNull() & valid_value("value"))
    )


def parse_reading_lines(lines: DataFrame, clean: bool = True) -> DataFrame:
    """Classify and parse reading-file lines ``(file, line_no, line)``.

    ``clean`` first drops a byte-order mark and a carriage return from each line.

    Adds ``status``: ``reading`` for a well-formed line (four fields, numeric
    value), ``empty`` and ``header`` for lines that carry no reading, and
    ``malformed`` for everything else.  Parsed fields and ``ts`` are filled for
    readings.
    """
    return (
        with_reading_fields(lines, "line", from_file=clean)
        .withColumn(
            "status",
            F.when(F.col("_p.empty"), F.lit("empty"))
            .when(is_header(F.col("_p")), F.lit("header"))
            .when(
                (F.col("_p.n_fields") == 4) & F.col("_p.value").isNotNull(),
                F.lit("reading"),
            )
            .otherwise(F.lit("malformed")),
        )
        .select(
            "file",
            "line_no",
            "line",
            "status",
            F.col("_p.time").alias("time"),
            F.col("_p.info").alias("info"),
            F.col("_p.ID").alias("ID"),
            F.col("_p.value").alias("value"),
        )
        .withColumn("ts", event_time("time", "ms"))
    )


def reading_file_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings of reading-file lines, and the quarantined malformed lines.

    Exact repeats of a ``(file, line_no)`` are one line.  Empty and header
    lines are skipped; malformed lines keep their file and line number.
    """
    parsed = parse_reading_lines(lines.select("file", "line_no", "line").distinct())
    good = parsed.where(F.col("status") == "reading").select(
        "file", "line_no", "time", "info", "ID", "value", "ts"
    )
    bad = parsed.where(F.col("status") == "malformed").select("file", "line_no", "line")
    return good, bad


def parse_reading_files(lines: DataFrame) -> DataFrame:
    """As :func:`parse_reading_lines`, for the lines of :func:`rillet.sources.text.read_text_files`.

    Each invalid UTF-8 sequence becomes U+FFFD.  A byte-order mark is dropped at the
    start of a file only.
    """
    text = strip_cr(F.make_valid_utf8("line"))
    text = F.when(F.col("line_no") == 1, strip_bom(text)).otherwise(text)
    return parse_reading_lines(lines.withColumn("line", text), clean=False)
