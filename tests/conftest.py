"""Shared fixtures: a local Spark session, the test tables and a DuckDB
connection over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "reading_lines", "text_lines", "kafka_records", "mixed_feed", "events",
          "documents")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rillet-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rillet-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Naive UTC microsecond timestamps and text instead of bytes."""
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: v.decode("utf-8", "replace") if isinstance(v, (bytes, bytearray)) else v
            )
    return df


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal multisets of rows; doubles compared with a relative tolerance."""
    a, e = normalise(actual), normalise(expected)
    assert list(a.columns) == list(e.columns[: len(a.columns)]) or set(a.columns) <= set(e.columns)
    e = e[list(a.columns)]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    e = e.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or (isinstance(x, float) and math.isnan(x)):
                    assert (x is None or (isinstance(x, float) and math.isnan(x))) and (
                        y is None or (isinstance(y, float) and math.isnan(y))
                    ), (c, i, x, y)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, i, x, y)
            else:
                assert (x == y) or (pd.isna(x) and pd.isna(y)), (c, i, x, y)
