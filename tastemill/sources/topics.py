"""The ratings topic, backed by either Kafka or a shared directory.

Both backends accept rows of ``msg_key`` and ``payload`` and return rows matching ``schemas.MESSAGES``.
If the input has a ``position`` column, messages with the same key are delivered in that order.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tastemill.functions.times import to_utc, utc_now
from tastemill.schemas import MESSAGES
from tastemill.sources.locations import Location
from tastemill.sources.tables import conform_to_schema

DEFAULT_TOPIC = "user-ratings"

# A very active user skews one Kafka partition, so split large partitions across several tasks.
_MESSAGES_PER_TASK = 1_000_000


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish messages, blocking until all are persisted."""

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream the messages that arrive after the consumer first starts with this checkpoint."""


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.options, topic=self.name
        ).save()

    def stream(self) -> DataFrame:
        return self._stream("earliest")

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        return self._stream("latest")

    def _stream(self, start: str) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": start,
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**defaults | self.options)
            .load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka preserves per-key order only within a single producer."""
    if "position" in messages.columns:
        messages = messages.repartition("msg_key").sortWithinPartitions("position")
    return messages.select(col("msg_key").alias("key"), col("payload").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``MESSAGES`` schema."""
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc(col("timestamp")).alias("received_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


class FolderTopic:
    """A directory-backed topic with one numbered Parquet segment per write. Supports one producer at a time."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8):
        self.spark = spark
        self.folder = Location(spark, path)
        self.partitions = partitions
        self.folder.make_folder()

    def publish(self, messages: DataFrame) -> None:
        """Publish messages. Offsets increase across writes but may have gaps."""
        position = (
            col("position")
            if "position" in messages.columns
            else monotonically_increasing_id()
        )
        metadata_cols = {
            "msg_partition": pmod(xxhash64("msg_key"), lit(self.partitions)),
            "msg_offset": position + self._next_offset(),
            "received_at": utc_now(),
        }
        self.relay(messages.withColumns(metadata_cols))

    def relay(self, messages: DataFrame) -> None:
        """Append messages from another topic, preserving their partitions, offsets and arrival timestamps."""
        staging_dir = self.folder / f"_arriving-{uuid.uuid4().hex}"
        conform_to_schema(messages, MESSAGES).write.parquet(staging_dir.path)
        staging_dir.move_to(self._segment(self._last_segment() + 1))

    def read(self) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return (
            self.spark.read.schema(MESSAGES).parquet(self.folder.path).drop("segment")
        )

    def stream(self) -> DataFrame:
        return self._stream_after(0)

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        marker_dir = Location(self.spark, checkpoint) / "skipped_segments"
        if not marker_dir.names():
            (marker_dir / str(self._last_segment())).write_text()
        return self._stream_after(int(marker_dir.names()[0]))

    def _stream_after(self, segment_id: int) -> DataFrame:
        # Micro-batch size is not capped: splitting a segment's files across batches would break offset ordering.
        messages = self.spark.readStream.schema(f"{MESSAGES}, segment int").parquet(
            self.folder.path
        )
        return messages.filter(col("segment") > segment_id).drop("segment")

    def _segment(self, segment_id: int) -> Location:
        return self.folder / f"segment={segment_id}"

    def _last_segment(self) -> int:
        name_parts = (name.partition("=") for name in self.folder.names())
        return max(
            (
                int(segment_id)
                for column, _, segment_id in name_parts
                if column == "segment"
            ),
            default=0,
        )

    def _next_offset(self) -> int:
        for segment_id in range(self._last_segment(), 0, -1):
            messages = self.spark.read.schema(MESSAGES).parquet(
                self._segment(segment_id).path
            )
            max_offset = messages.agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other URI."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name or DEFAULT_TOPIC, options)
    return FolderTopic(spark, uri)
