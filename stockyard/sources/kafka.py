"""Kafka source and sink. Requires the Spark Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, try_validate_utf8

MESSAGES_PER_BATCH = 1_000_000


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    *,
    prefix: str = "",
    messages_per_batch: int = MESSAGES_PER_BATCH,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream Kafka topics with the `topic_messages` schema. `prefix` is the topic name prefix used on the broker."""
    reader = spark.readStream.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers},
        subscribe=",".join(prefix + topic for topic in topics),
        startingOffsets=starting_offsets,
        maxOffsetsPerTrigger=messages_per_batch,
    )
    return to_topic_messages(reader.load(), prefix)


def to_topic_messages(records_df: DataFrame, prefix: str = "") -> DataFrame:
    """Convert Kafka records to the `topic_messages` schema. A value that is not valid UTF-8 becomes a null payload."""
    return records_df.select(
        substr("topic", lit(len(prefix) + 1)).alias("topic"),
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("broker_time"),
        try_validate_utf8(col("key").cast("string")).alias("message_key"),
        try_validate_utf8(col("value").cast("string")).alias("payload"),
    )


@dataclass(frozen=True)
class TopicPublisher:
    """Publishes each feed of a stream to the topic mapped to it in `topics`, with at-least-once delivery."""

    servers: str
    topics: Mapping[str, str]

    def __call__(self, feed: str, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topics[feed]}
        messages_df.select("key", "value").write.format("kafka").options(
            **options
        ).save()
