"""Which offsets of a topic partition arrived once, repeatedly or never.

What is remembered are the offsets at which the number of deliveries changes,
with the change.  A partition read without gaps or repeats has two of them,
however long it is.  Partitions are cut into blocks of offsets, so that a busy
one is shared by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from rillet.operators.windows import floor_div
from rillet.sources.tables import path_exists
from rillet.streaming.in_order import ROCKSDB
from rillet.streaming.jobs import run_until_drained

BLOCK_OFFSETS = 1 << 20
RANGES = "topic string, partition int, first_offset long, last_offset long, deliveries long"


def merge_changes(offsets: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes added up per offset, without those that cancel out."""
    places, index = np.unique(offsets, return_inverse=True)
    total = np.zeros(len(places), np.int64)
    np.add.at(total, index, changes)
    return places[total != 0], total[total != 0]


class DeliveryChanges(StatefulProcessor):
    """Keeps the changes of one block of offsets; emits nothing."""

    def init(self, handle) -> None:
        self.changes = handle.getListState("changes", "place long, change long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = list(self.changes.get()) if self.changes.exists() else []
        places = np.array([row[0] for row in known], np.int64)
        changes = np.array([row[1] for row in known], np.int64)
        for batch in rows:
            offsets = batch["offset"].to_numpy(np.int64)
            ones = np.ones(len(offsets), np.int64)
            places, changes = merge_changes(
                np.concatenate([places, offsets, offsets + 1]), np.concatenate([changes, ones, -ones])
            )
        self.changes.put(list(zip(places.tolist(), changes.tolist(), strict=True)))
        yield pd.DataFrame({"topic": pd.Series([], dtype=str)})

    def close(self) -> None:
        pass


def follow_deliveries(frames: DataFrame, folder: str) -> None:
    """Take in all frames that a stream holds now; called again with ``folder``, only new ones."""
    frames.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = frames.select("topic", "partition", floor_div(F.col("offset"), BLOCK_OFFSETS).alias("block"), "offset")
    changes = rows.groupBy("topic", "partition", "block").transformWithStateInPandas(
        statefulProcessor=DeliveryChanges(), outputStructType="topic string", outputMode="Update", timeMode="None"
    )
    run_until_drained(changes.writeStream.format("noop").outputMode("update"), f"{folder}/checkpoint")


def delivery_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of offsets with the same number of deliveries, from the smallest to the largest received."""
    if not path_exists(spark, f"{folder}/checkpoint/state"):
        return spark.createDataFrame([], RANGES)
    stored = spark.read.format("statestore").option("stateVarName", "changes").load(f"{folder}/checkpoint")
    changes = stored.select("key.topic", "key.partition", "list_element.*")
    # a range that goes on in the next block ends and begins at one offset: that is no change
    changes = changes.groupBy("topic", "partition", "place").agg(F.sum("change").alias("change")).where("change != 0")
    along = Window.partitionBy("topic", "partition").orderBy("place")
    return changes.select(
        "topic", "partition", F.col("place").alias("first_offset"),
        (F.lead("place").over(along) - F.lit(1)).alias("last_offset"), F.sum("change").over(along).alias("deliveries"),
    ).where(F.col("last_offset").isNotNull())
