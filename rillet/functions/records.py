"""Reading records as text: the quoted, comma-separated line form and the
printed ``DataReading(...)`` form, plus the alert message.

Reading lines look like ``"2026-2-3", "pump7", "vdc", 46.2``: four fields
separated by commas that lie outside double quotes, optional spaces after each
comma, strings double-quoted.  Parsing stays in JVM regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import strip_bom, strip_cr

# Suffix appended to a sensor name in an alert ("temperature keeps rising!").
ALERT_SUFFIX = "温度连续上升！"

# The field names of a reading, in line order.
READING_FIELDS = ("time", "info", "ID", "value")

# A comma and the field after it.  Quotes open and close from left to right; one
# that is never closed reaches to the end.  Nothing is read twice.
_NEXT_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: Column | str) -> Column:
    """A raw file line without one trailing CR and without a leading BOM."""
    return strip_bom(strip_cr(line))


def split_fields(line: Column | str) -> Column:
    """Array of the comma-separated fields of a line; quoted commas stay."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_NEXT_FIELD), F.lit(1))


def field_text(field: Column) -> Column:
    """A field's text: leading spaces dropped, then enclosing quotes dropped."""
    unspaced = F.regexp_replace(field, r"\A +", "")
    return F.when(
        unspaced.rlike(r'\A"[\s\S]*"\z') & (F.length(unspaced) >= 2),
        F.regexp_extract(unspaced, r'\A"([\s\S]*)"\z', 1),
    ).otherwise(unspaced)


def parse_reading_text(line: Column | str) -> Column:
    """Struct ``(n_fields, time, info, ID, value_text, value)`` of a reading line.

    ``value`` is the fourth field read as a double, null when it does not
    parse.  The caller decides validity from ``n_fields`` and ``value``.
    """
    fields = split_fields(line)
    parts = [field_text(F.get(fields, i)) for i in range(4)]
    return F.struct(
        F.size(fields).alias("n_fields"),
        parts[0].alias("time"),
        parts[1].alias("info"),
        parts[2].alias("ID"),
        parts[3].alias("value_text"),
        parts[3].try_cast("double").alias("value"),
    )


def with_reading_fields(df: DataFrame, line: str, out: str = "_p", from_file: bool = True) -> DataFrame:
    """Add struct ``out`` as :func:`parse_reading_text` of ``line``.

    Lines from files are cleaned of a byte-order mark and a carriage return first.

    The cleaned line and its field array are computed once, in their own
    projections, so each regular expression runs once per row and the
    generated code stays small.
    """
    staged = df.withColumn("_line", clean_line(line) if from_file else _col(line)).withColumn(
        "_fields", split_fields("_line")
    ).withColumn(
        "_texts", F.transform(F.slice("_fields", 1, 4), field_text)
    )
    texts = F.col("_texts")
    value_text = F.get(texts, 3)
    return staged.withColumn(
        out,
        F.struct(
            F.size("_fields").alias("n_fields"),
            F.get(texts, 0).alias("time"),
            F.get(texts, 1).alias("info"),
            F.get(texts, 2).alias("ID"),
            value_text.alias("value_text"),
            value_text.try_cast("double").alias("value"),
            (F.col("_line") == F.lit("")).alias("empty"),
        ),
    ).drop("_line", "_fields", "_texts")


def is_header(parsed: Column) -> Column:
    """True for a header line naming the four reading fields."""
    return (
        (parsed["n_fields"] == 4)
        & (parsed["time"] == "time")
        & (parsed["info"] == "info")
        & (parsed["ID"] == "ID")
        & (parsed["value_text"] == "value")
    )


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def double_text(value: Column | str) -> Column:
    """Shortest text of a double that parses back to the same value.

    Spark's cast of a double to string follows Java's ``Double.toString``
    rules, which round-trip; NaN prints as ``NaN`` and null as ``null``.
    """
    return _text_or_null(_col(value).cast("string"))


def record_line(
    time: Column | str = "time",
    info: Column | str = "info",
    ident: Column | str = "ID",
    value: Column | str = "value",
) -> Column:
    """The printed record form ``DataReading(time,info,ID,value)``."""
    return F.concat(
        F.lit("DataReading("),
        _text_or_null(_col(time)),
        F.lit(","),
        _text_or_null(_col(info)),
        F.lit(","),
        _text_or_null(_col(ident)),
        F.lit(","),
        double_text(value),
        F.lit(")"),
    )


def alert_message(key: Column | str = "info") -> Column:
    """Alert text: the sensor name followed by the rising-temperature suffix."""
    return F.concat(_col(key), F.lit(ALERT_SUFFIX))
