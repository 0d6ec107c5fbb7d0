"""Streaming jobs that ingest the topic's messages as typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tastemill.operators.frames import cached
from tastemill.operators.messages import decode, validate_messages
from tastemill.schemas import MESSAGES, RATINGS
from tastemill.sources.tables import BatchTable
from tastemill.streaming.consumer import Consumer

EVENTS = (
    f"msg_partition bigint, msg_offset bigint, received_at timestamp_ntz, {RATINGS}"
)


def open_decoded_table(spark: SparkSession, base_dir: str) -> BatchTable:
    return BatchTable(
        spark, f"{base_dir}/decoded", f"{EVENTS}, well_formed boolean, batch_id bigint"
    )


def store_decoded(messages: DataFrame, table: BatchTable, consumer: Consumer) -> None:
    """Decode each message and append its fields and batch ID to a table from ``open_decoded_table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.withColumn("batch_id", lit(batch_id)), batch_id)

    consumer.run(decode(messages).drop("msg_key", "payload"), write_batch)


def quarantine_invalid_messages(
    messages: DataFrame, base_dir: str, consumer: Consumer
) -> tuple[DataFrame, DataFrame]:
    """Append valid messages to the ``events`` table and invalid ones to ``quarantine``, and return both tables."""
    events = BatchTable(messages.sparkSession, f"{base_dir}/events", EVENTS)
    quarantine = BatchTable(
        messages.sparkSession, f"{base_dir}/quarantine", f"{MESSAGES}, reason string"
    )
    is_invalid = col("reason").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events.append(batch_df.filter(~is_invalid), batch_id)
            quarantine.append(batch_df.filter(is_invalid), batch_id)

    consumer.run(
        validate_messages(messages).withColumn(
            "payload", when(is_invalid, col("payload"))
        ),
        write_batch,
    )
    return events.read(), quarantine.read()
