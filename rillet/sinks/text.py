"""Text outputs: one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_lines(df: DataFrame, line: Column | str) -> DataFrame:
    """A single ``line`` string column, the form a text sink writes."""
    c = F.col(line) if isinstance(line, str) else line
    return df.select(c.alias("line"))


def delimited_line(*cols: str, sep: str = ",") -> Column:
    """Fields joined by ``sep``, null fields written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def write_lines(lines: DataFrame, path: str, writers: int | None = None, mode: str = "overwrite") -> None:
    """Write a ``line`` column as text files under ``path``.

    ``writers`` fixes the number of output files; ``1`` sends every line
    through one writer.  ``repartition`` is used rather than ``coalesce`` so
    the stages before the sink keep their parallelism.
    """
    out = lines.select("line")
    if writers:
        out = out.repartition(writers)
    out.write.mode(mode).text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Lines written by :func:`write_lines` as a ``line`` column."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
