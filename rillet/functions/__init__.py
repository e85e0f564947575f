"""Column expressions: event time, words, reading records and codecs."""
from rillet.functions.records import (
    ALERT_SUFFIX,
    alert_message,
    clean_line,
    double_text,
    parse_reading_text,
    record_line,
)
from rillet.functions.text import strip_bom, strip_cr, words
from rillet.functions.time import event_time, interval_micros, micros

__all__ = [
    "ALERT_SUFFIX",
    "alert_message",
    "clean_line",
    "double_text",
    "event_time",
    "interval_micros",
    "micros",
    "parse_reading_text",
    "record_line",
    "strip_bom",
    "strip_cr",
    "words",
]
