"""Shared steps of the jobs: loading tables and writing outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import run_dir
from rillet.sinks.text import as_lines, write_lines
from rillet.sources.tables import read_table

__all__ = ["read_table", "save_table", "save_split", "save_lines"]

#: Lines that a fixed number of writers takes at a time.
LINES_PER_ROUND = 100_000_000


def save_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in the shared folder and return it read back.

    Reading the written table back cuts the lineage: later steps and the
    caller scan the result instead of recomputing it.
    """
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_split(spark: SparkSession, df: DataFrame, name: str, bad: Column) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` in one pass, with the ``bad`` rows in a folder of their own.

    Returns the good and the bad rows as read back.
    """
    path = run_dir(spark, name)
    marked = df.withColumn("set_aside", F.coalesce(bad, F.lit(False)).cast("int"))
    marked.write.partitionBy("set_aside").parquet(path)
    both = spark.read.schema(marked.schema).parquet(path)
    good, aside = (both.where(F.col("set_aside") == part).drop("set_aside") for part in (0, 1))
    return good, aside


def save_lines(spark: SparkSession, df: DataFrame, line, name: str, writers: int | None = None) -> str:
    """Write ``line`` of ``df`` as text under a fresh folder; returns the folder.

    With ``writers``, long outputs are written in rounds, one after another: the
    writers stay as few, and none has to take in everything at once.  ``df`` should
    then be a written table, as each round reads it.
    """
    path = run_dir(spark, name)
    rounds = -(-df.count() // LINES_PER_ROUND) if writers else 1
    if rounds <= 1:
        write_lines(as_lines(df, line), path, writers=writers)
        return path
    share = F.pmod(F.xxhash64(*df.columns), F.lit(rounds))
    for number in range(rounds):
        write_lines(as_lines(df.where(share == number), line), path, writers=writers, mode="append")
    return path
