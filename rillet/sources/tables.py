"""Reading named parquet tables as batch DataFrames or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Files a stream reads in one micro-batch, so that a long backlog is not one batch.
FILES_PER_BATCH = 1000


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of a parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """A parquet table read as a file stream with the table's own schema.

    New files dropped into the table's folder become new micro-batches.  A
    table stored as one file is streamed from its folder through a name filter,
    since a file stream needs a directory.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All parquet files below ``path`` as a file stream; what is new is one micro-batch."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(path)
