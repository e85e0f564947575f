"""Kafka outputs: unkeyed UTF-8 text frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.codec import utf8_encode


def check_topics(input_topic: str, output_topic: str) -> None:
    """Refuse to publish into the topic being consumed: every message would
    come back as input and circulate forever."""
    if input_topic == output_topic:
        raise ValueError(f"output topic {output_topic!r} equals the input topic")


def text_frames(df: DataFrame, topic: str, text: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Frames ``topic, key, value`` with a null key and the text's UTF-8 bytes, and the columns to ``keep``."""
    c = F.col(text) if isinstance(text, str) else text
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        utf8_encode(c).alias("value"),
        *keep,
    )


def kafka_write_options(bootstrap_servers: str, topic: str | None = None) -> dict[str, str]:
    """Options of the Kafka sink; without ``topic`` each frame names its own."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic:
        opts["topic"] = topic
    return opts


def write_kafka(frames: DataFrame, bootstrap_servers: str) -> None:
    """Publish a batch of frames (needs the Kafka connector on the classpath)."""
    frames.write.format("kafka").options(**kafka_write_options(bootstrap_servers)).save()


def write_kafka_stream(frames: DataFrame, bootstrap_servers: str, checkpoint: str):
    """Publish a stream of frames; the checkpoint makes a restart resume."""
    return (
        frames.writeStream.format("kafka")
        .options(**kafka_write_options(bootstrap_servers))
        .option("checkpointLocation", checkpoint)
        .start()
    )
