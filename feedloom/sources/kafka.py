"""Kafka source and sink for streaming jobs. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SERVERS = "localhost:9092"


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka cluster. ``options``, such as security settings, are passed through to the connector.

    The sink provides at-least-once delivery: a batch replayed after a failure is sent again.
    """

    servers: str
    group_prefix: str = "feedloom"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_environment(cls, options: Mapping[str, str] | None = None) -> KafkaCluster:
        return cls(
            os.environ.get("BOOTSTRAP_SERVERS", DEFAULT_SERVERS), options=options or {}
        )

    def source_options(self, topic: str, group: str) -> dict[str, str]:
        return {
            "groupIdPrefix": f"{self.group_prefix}-{group}",
            "subscribe": topic,
            "startingOffsets": "earliest",
            **self.sink_options(),
        }

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscribe(self, spark: SparkSession, topic: str, group: str) -> DataFrame:
        """Stream a topic's raw messages from the earliest offset, using a separate consumer group per query."""
        reader = spark.readStream.format("kafka").options(
            **self.source_options(topic, group)
        )
        return from_kafka_records(reader.load())

    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).mode("append").save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to raw messages. Invalid UTF-8 bytes become replacement characters."""
    return records.selectExpr(
        "CAST(partition AS bigint) AS partition_no",
        "offset AS offset_no",
        "topic",
        "make_valid_utf8(CAST(key AS string)) AS msg_key",
        "make_valid_utf8(CAST(value AS string)) AS payload",
        "timestamp AS arrived_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "topic", "CAST(msg_key AS binary) AS key", "CAST(payload AS binary) AS value"
    )
