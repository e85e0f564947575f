"""Column expressions: event time, words, reading lines, records, codecs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions import event_time, parse_reading_text, record_line, words
from rillet.functions.records import clean_line, is_header

UTC = dt.timezone.utc


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def test_event_time_units(spark):
    rows = [
        ("1769904183453",), ("-1",), ("2026-2-3",), ("2026-02-03",), ("2026-2-30",),
        (" 1769904183453 ",), ("1.770e+12",), ("1769904183453.0",), ("N/A",), ("",), (None,),
        ("+12",), ("99999999999999999999",), ("12026-2-3",),
    ]
    df = spark.createDataFrame(rows, "time string").select(
        "time",
        event_time("time", "ms").alias("ms"),
        F.when(~F.col("time").startswith("1769"), event_time("time", "s")).alias("s"),
        event_time("time", "date").alias("date"),
    )
    got = {r["time"]: (r["ms"], r["s"], r["date"]) for r in df.collect()}
    assert got["1769904183453"][0] == _ts(1769904183453)
    assert got["1769904183453"][1] is None  # beyond year 9999 in seconds
    assert got["1769904183453"][2] is None
    assert got["-1"][0] == _ts(-1)
    assert got["-1"][1] == _ts(-1000)
    midnight = dt.datetime(2026, 2, 3)
    assert got["2026-2-3"] == (midnight, midnight, midnight)
    assert got["2026-02-03"] == (midnight, midnight, midnight)
    for junk in ("2026-2-30", " 1769904183453 ", "1.770e+12", "1769904183453.0", "N/A", "",
                 None, "+12", "99999999999999999999", "12026-2-3"):
        assert got[junk] == (None, None, None), junk


# Expected tokens of the single-space splitter, including its edge cases.
SPLITS = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("? ¿ café café", ["?", "¿", "café", "café"]),
]


def java_split(line: str) -> list[str]:
    """Model of a regex split on one space that drops trailing empty tokens."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_words_edge_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLITS], "line string")
    got = {r["line"]: r["w"] for r in df.select("line", words("line").alias("w")).collect()}
    for line, expected in SPLITS:
        assert got[line] == expected, line
        assert java_split(line) == expected, line


def test_words_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(["a", "b", " ", "\t", "é", "?", "\r"])
    lines_strategy = st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=40)

    @settings(max_examples=5, deadline=None)
    @given(lines_strategy)
    def check(lines):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
        got = {r["i"]: r["w"] for r in df.select("i", words("line").alias("w")).collect()}
        for i, s in enumerate(lines):
            assert got[i] == java_split(s), repr(s)

    check()


def test_reading_line_parse(spark):
    rows = [
        ('"2026-2-2", "电流互感器000-013", "vdc", 39.0\r',),
        ('2026-2-2, "dock4-000-016-amp, 备用", "amp", 37.8',),
        ('\ufefftime, info, ID, value',),
        ('"2026-2-5", "压力计000-000", "amp", n/a',),
        ('"2026-2-5", "压力计000-000", "amp"',),
        ('"2026-2-6", "p", "vdc", 34.2, "extra"',),
        ('"1769904022701",  "x", "vdc",   -3',),
    ]
    df = spark.createDataFrame(rows, "line string").select(
        parse_reading_text(clean_line("line")).alias("p")
    )
    got = [r["p"] for r in df.collect()]
    assert (got[0]["n_fields"], got[0]["time"], got[0]["info"], got[0]["ID"], got[0]["value"]) == (
        4, "2026-2-2", "电流互感器000-013", "vdc", 39.0)
    assert got[1]["info"] == "dock4-000-016-amp, 备用" and got[1]["n_fields"] == 4
    assert got[2]["time"] == "time" and got[2]["value_text"] == "value"
    assert got[3]["value"] is None
    assert got[4]["n_fields"] == 3
    assert got[5]["n_fields"] == 5
    assert got[6]["time"] == "1769904022701" and got[6]["value"] == -3.0
    header = spark.createDataFrame([rows[2]], "line string").select(
        is_header(parse_reading_text(clean_line("line"))).alias("h")
    )
    assert header.first()["h"] is True


def test_record_line(spark):
    df = spark.createDataFrame(
        [("2024-11-2", "泵七", "rpm", 18.25), (None, "a", None, float("nan")), ("1", "b", "c", None),
         ("1", "b", "c", 1e-7)],
        "time string, info string, ID string, value double",
    )
    lines = [r[0] for r in df.select(record_line()).collect()]
    assert lines[0] == "DataReading(2024-11-2,泵七,rpm,18.25)"
    assert lines[1] == "DataReading(null,a,null,NaN)"
    assert lines[2] == "DataReading(1,b,c,null)"
    assert float(lines[3].rsplit(",", 1)[1].rstrip(")")) == 1e-7


def test_events_time_read_as_utc(spark):
    from rillet.sources.readings import readings_from_events

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Shanghai"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            ev = spark.sql(
                "SELECT 1L AS event_id, TIMESTAMP_NTZ'2024-11-03 01:30:00' AS ts, 5L AS user_id, 1.0D AS value"
            )
            us = readings_from_events(ev).select(F.unix_micros("ts")).first()[0]
            assert us == 1730597400000000, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_event_times_at_the_ends(spark):
    """Any instant that a timestamp holds counts, and its windows can be computed."""
    texts = ["253402300800000", "9223372036854775807", "9190000000000000", "-9190000000000000", "1769904183453\n", "2026-2-3\r"]
    df = spark.createDataFrame([(t,) for t in texts], "time string").withColumn("ts", event_time("time", "ms"))
    got = [r[0] for r in df.select(F.unix_millis("ts")).collect()]
    assert got == [253402300800000, None, 9190000000000000, -9190000000000000, None, None]
    assert df.select(F.unix_micros(F.window("ts", "15 hours", "5 hours")["end"])).count() == 9


def test_lines_full_of_quotes(spark):
    """Deliberately broken lines, made up for the test, neither fail nor count as readings."""
    rows = [('"' * 100_000,), ('"a", ' * 20_000,), ('"1769904183453, a, b, 4',), ('a,"b,c"d,,"',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(parse_reading_text("line")["n_fields"]).collect()]
    assert got == [1, 20_001, 1, 4]


def test_text_after_a_json_value_is_invalid(spark):
    from rillet.sources.mixed import ingest_mixed

    cases = {"1 2": "invalid", '{"a":1} x': "invalid", "[1] ]": "invalid", " 7 ": "integer", '1, "x":2': "invalid", "1],[2": "invalid",
             '{"value":1}': "object", None: "missing"}
    df = spark.createDataFrame([(c,) for c in cases], "payload string")
    assert {r.payload: r.kind for r in ingest_mixed(df).select("payload", "kind").collect()} == cases
