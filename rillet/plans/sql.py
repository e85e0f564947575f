"""DuckDB SQL stating what the jobs return, over the tables registered as
views under their own names.  The tests run these next to the Spark jobs and
compare the results; they are written for clarity, not for scale (the rise
alert, for one, is a recursive query).

Times are DuckDB ``TIMESTAMP`` values in UTC built from epoch microseconds.
"""

from __future__ import annotations

# Event time of a reading's text: integer text is epoch milliseconds, a
# yyyy-M-d date is its UTC midnight, anything else is null.
_TS = """CASE
    WHEN regexp_full_match(time, '-?[0-9]+')
         AND try_cast(time AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
      THEN make_timestamp(try_cast(time AS BIGINT) * 1000)
    WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN try_strptime(time, '%Y-%m-%d')
  END"""

# Valid readings: an event time and a value that is neither null nor NaN.
_VALID = f"""typed AS (SELECT *, {_TS} AS ts FROM readings),
valid AS (SELECT * FROM typed
          WHERE ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))"""

# Readings on the arrival clock: every row with a usable value.
_ARRIVALS = """valid AS (SELECT seq, info, value, arrived::TIMESTAMP AS ts FROM readings
           WHERE value IS NOT NULL AND NOT isnan(value))"""

# Shared events as readings of one sensor per user.
_EVENTS = """valid AS (SELECT event_id AS seq, CAST(user_id AS VARCHAR) AS info,
                  ts::TIMESTAMP AS ts, value FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
             AND NOT isnan(value))"""


def _windows(source: str, size_us: int, slide_us: int, aggs: str, where: str = "") -> str:
    """Per (info, window) aggregates of ``valid`` rows; ``w`` has one row per
    reading and covering window, ``p`` being the window start in slides."""
    k = size_us // slide_us
    return f"""WITH {source},
w AS (SELECT v.*, CAST(floor(epoch_us(v.ts) / {slide_us}.0) AS BIGINT) - j AS p
      FROM valid v, range({k}) t(j))
SELECT info, make_timestamp(p * {slide_us}) AS window_start,
       make_timestamp(p * {slide_us} + {size_us}) AS window_end, {aggs}
FROM w GROUP BY info, p {where}"""


_S15, _S5 = 15_000_000, 5_000_000
_MIN = "min(value) AS min_value"
_RANGE = "min(value) AS min_value, max(value) AS max_value"

SLIDING_MIN = _windows(_VALID, _S15, _S5, _MIN)
TUMBLING_MIN = _windows(_VALID, _S15, _S15, _MIN)
WINDOW_RANGE = _windows(_VALID, _S15, _S5, "count(*) AS n, " + _RANGE)
WINDOW_STATS = _windows(
    _VALID, _S15, _S5,
    "count(*) AS n, " + _RANGE + ", sum(value) AS value_sum, sum(value) / count(*) AS value_avg",
)
SENSOR_SESSIONS = f"""WITH {_VALID},
gaps AS (SELECT *, lag(ts) OVER (PARTITION BY info ORDER BY ts, seq) AS before FROM valid),
numbered AS (SELECT *, count(*) FILTER (before IS NULL OR epoch_us(ts) - epoch_us(before) > 15000000)
               OVER (PARTITION BY info ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM gaps),
found AS (SELECT info, min(ts) AS started, max(ts) AS ended, count(*) AS n,
                 min(value) AS min_value, max(value) AS max_value FROM numbered GROUP BY info, session)
SELECT *, lag(ended) OVER (PARTITION BY info ORDER BY started) AS previous_end FROM found"""
JUMP_DETECT = _windows(_VALID, _S15, _S5, _RANGE, "HAVING max(value) - min(value) > 5.0")
PROCESSING_TIME_MIN = _windows(_ARRIVALS, _S15, _S5, _MIN)
JUMP_DETECT_PROCESSING_TIME = _windows(
    _ARRIVALS, _S15, _S5, _RANGE, "HAVING max(value) - min(value) > 5.0"
)
EVENTS_SLIDING_MIN = _windows(_EVENTS, _S15, _S5, _MIN)
EVENTS_WINDOW_GROUPS = _windows(_EVENTS, 15 * 3_600_000_000, 5 * 3_600_000_000, "count(*) AS n")
EVENTS_WINDOW_RANGE = _windows(_EVENTS, 86_400_000_000, 86_400_000_000, _RANGE)
EVENTS_JUMP_DETECT = _windows(
    _EVENTS, 86_400_000_000, 86_400_000_000, _RANGE, "HAVING max(value) - min(value) > 100.0"
)

SLIDING_WINDOW_ASSIGN = f"""WITH typed AS (SELECT *, {_TS} AS ts FROM readings),
w AS (SELECT seq, info, ts, value,
             CAST(floor(epoch_us(ts) / 5000000.0) AS BIGINT) - j AS p
      FROM typed, range(3) t(j) WHERE ts IS NOT NULL)
SELECT seq, info, ts, value, make_timestamp(p * 5000000) AS window_start,
       make_timestamp(p * 5000000 + 15000000) AS window_end FROM w"""

SENSOR_VALUE_PAIRS = "SELECT seq, info, value FROM readings"

SENSOR_VALUE_SUM = """SELECT info, count(*) AS n, sum(value) AS value_sum FROM readings
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY info"""

EVENT_TIME_PARSE = f"SELECT seq, time, {_TS} AS ts FROM readings"

READINGS_INGEST = f"""WITH {_VALID}
SELECT seq, time, info, ID, value, ts FROM valid"""

READINGS_DEDUP = """SELECT min(seq) AS seq, time, info, ID, value, arg_min(arrived, seq) AS arrived
FROM readings GROUP BY time, info, ID, value"""

FAN_OUT = "SELECT seq, time, info, ID, value, arrived FROM readings"


def _value_change(source: str, order: str) -> str:
    return f"""WITH {source},
c AS (SELECT seq, info, ts, value,
             lag(value, 1, 0.0) OVER (PARTITION BY info ORDER BY {order}) AS prev_value
      FROM valid)
SELECT seq, info, ts, value, prev_value,
       CASE WHEN value > prev_value THEN 'rise' WHEN value < prev_value THEN 'fall'
            ELSE 'flat' END AS change
FROM c"""


VALUE_CHANGE = _value_change(_VALID, "ts, seq")
EVENTS_VALUE_CHANGE = _value_change(_EVENTS, "ts, seq, value")


def _rise_alert(source: str, order: str, d_us: int, initial: str = ", 1, 0.0") -> str:
    """Rises between two falls form a run; inside a run the armed rises are
    the first one and then each first rise at least D after the last armed;
    the fall ending the run cancels an armed deadline it precedes."""
    desc = ", ".join(f"{c.strip()} DESC" for c in order.split(","))
    return f"""WITH RECURSIVE {source},
d AS (SELECT info, {order}, epoch_us(ts) AS t, value AS v,
             lag(value{initial}) OVER (PARTITION BY info ORDER BY {order}) AS prev
      FROM valid),
s AS (SELECT *, sum(CAST(v < prev AS INT)) OVER (PARTITION BY info ORDER BY {order}) AS run,
             min(CASE WHEN v < prev THEN t END)
               OVER (PARTITION BY info ORDER BY {desc}) AS next_fall
      FROM d),
rises AS (SELECT info, run, t, next_fall FROM s WHERE v > prev),
armed(info, run, t, next_fall) AS (
  SELECT info, run, min(t), min(next_fall) FROM rises GROUP BY info, run
  UNION ALL
  SELECT a.info, a.run, min(r.t), a.next_fall FROM armed a JOIN rises r
    ON r.info = a.info AND r.run = a.run AND r.t >= a.t + {d_us}
  GROUP BY a.info, a.run, a.next_fall)
SELECT info, make_timestamp(t) AS armed_at, make_timestamp(t + {d_us}) AS fired_at,
       info || '温度连续上升！' AS message
FROM armed WHERE next_fall IS NULL OR t + {d_us} <= next_fall"""


RISE_ALERT = _rise_alert(_VALID, "ts, seq", 5_000_000)
RISE_ALERT_NO_INITIAL = _rise_alert(_VALID, "ts, seq", 5_000_000, initial="")
RISE_ALERT_PROCESSING_TIME = _rise_alert(_ARRIVALS, "ts, seq", 5_000_000)
EVENTS_RISE_ALERT = _rise_alert(_EVENTS, "ts, seq, value", 86_400_000_000)

# Readings replayed in arrival order: wm is the largest event time (us) of
# valid readings that arrived strictly earlier.
_WATERMARKED = f"""typed AS (SELECT *, {_TS} AS ts FROM readings),
flagged AS (SELECT *, ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AS ok
            FROM typed),
marked AS (SELECT *, max(CASE WHEN ok THEN epoch_us(ts) END) OVER (
             ORDER BY epoch_us(arrived) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
           FROM flagged),
valid AS (SELECT * FROM marked WHERE ok)"""


def _kept_windows(delay_us: int, aggs: str, where: str = "") -> str:
    return f"""WITH {_WATERMARKED},
w AS (SELECT v.*, CAST(floor(epoch_us(v.ts) / 5000000.0) AS BIGINT) - j AS p
      FROM valid v, range(3) t(j))
SELECT info, make_timestamp(p * 5000000) AS window_start,
       make_timestamp(p * 5000000 + 15000000) AS window_end, {aggs}
FROM w WHERE wm IS NULL OR p * 5000000 + 15000000 > wm - {delay_us}
GROUP BY info, p {where}"""


WATERMARK_PERIODIC_MIN = _kept_windows(1_000_000, _MIN)
WATERMARK_BOUNDED_MIN = _kept_windows(8_000_000, _MIN)
JUMP_DETECT_STREAM = _kept_windows(8_000_000, _RANGE, "HAVING max(value) - min(value) > 5.0")

WINDOW_STATS_LATE = _kept_windows(
    8_000_000,
    "count(*) AS n, " + _RANGE + ", sum(value) AS value_sum, sum(value) / count(*) AS value_avg",
)
WINDOW_CORRECTIONS = f"""SELECT f.info, f.window_start, f.window_end,
       p.min_value AS published_min, f.min_value AS final_min
FROM ({SLIDING_MIN}) f LEFT JOIN ({WATERMARK_BOUNDED_MIN}) p
  ON f.info = p.info AND f.window_start = p.window_start
WHERE p.min_value IS NULL OR p.min_value <> f.min_value"""

LATE_READINGS = f"""WITH {_WATERMARKED},
w AS (SELECT v.*, CAST(floor(epoch_us(v.ts) / 5000000.0) AS BIGINT) - j AS p
      FROM valid v, range(3) t(j))
SELECT seq, any_value(info) AS info, any_value(ts) AS ts, any_value(arrived) AS arrived,
       CAST(count(*) AS INTEGER) AS missed
FROM w WHERE wm IS NOT NULL AND p * 5000000 + 15000000 <= wm - 8000000
GROUP BY seq"""

_KEPT = f"""{_WATERMARKED.replace('valid AS (SELECT * FROM marked WHERE ok)',
                                 'kept AS (SELECT * FROM marked WHERE ok)')},
valid AS (SELECT * FROM kept WHERE wm IS NULL OR epoch_us(ts) > wm - 8000000)"""

RISE_ALERT_STREAM = _rise_alert(_KEPT, "ts, seq", 5_000_000)
VALUE_CHANGE_STREAM = f"""WITH {_KEPT},
compared AS (SELECT seq, info, ts, value,
                    coalesce(lag(value) OVER (PARTITION BY info ORDER BY ts, seq), 0.0) AS prev_value FROM valid)
SELECT *, CASE WHEN value > prev_value THEN 'rise' WHEN value < prev_value THEN 'fall' ELSE 'flat' END AS change
FROM compared"""

# Distinct shift-log lines, one trailing carriage return removed.
_LINES = """lines AS (
  SELECT file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM (SELECT DISTINCT file, line_no, line FROM text_lines))"""

# Words: none for a spaces-only line, otherwise the trailing spaces dropped
# and the rest split on single spaces.
_WORDS = f"""{_LINES},
split AS (SELECT file, line_no, string_split(rtrim(line, ' '), ' ') AS ws FROM lines
          WHERE line = '' OR rtrim(line, ' ') <> ''),
words AS (SELECT unnest(ws) AS word FROM split)"""

TEXT_SCAN = f"WITH {_LINES} SELECT file, line_no, line FROM lines"

TOKENIZE = f"""WITH {_WORDS}
SELECT file, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos,
       unnest(ws) AS token FROM split"""

WORD_COUNT = f"WITH {_WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY word"

TOP_WORDS = f"""WITH {_WORDS},
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word ASC LIMIT 100"""

DOCUMENTS_WORD_COUNT = """WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line
                FROM documents WHERE text IS NOT NULL),
words AS (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
          FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
SELECT word, count(*) AS cnt FROM words GROUP BY word"""
