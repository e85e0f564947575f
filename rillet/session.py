"""Where jobs keep their checkpoints and intermediate tables.

Streaming checkpoints, sink tables and lineage cuts live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so a new run never picks up another run's offsets.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh temporary folder, since its
    executors share the driver's disk; a cluster session without one is an
    error, as a machine-local folder would not be seen by its executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Later steps that use the result more than once scan the written table
    instead of recomputing its lineage, and a lost executor only costs the
    steps after the last written stage.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
