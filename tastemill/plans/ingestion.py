"""Ingestion queries for CSV review exports and the ratings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tastemill.jobs import publishing
from tastemill.model import ITEM, USER
from tastemill.operators import messages, review_records
from tastemill.operators.preparation import RATING_COLUMNS
from tastemill.operators.skew import with_running_aggregate
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.sources import review_files
from tastemill.streaming import events, ratings


def check_review_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input file's header contains the four required columns."""
    csv_files = review_files.parse_csv_texts(
        Dataset(spark, data_dir).table("review_files")
    )
    return review_records.check_columns(csv_files.headers)


def ingest_review_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed table so downstream jobs do not have to parse them again."""
    records_df = Dataset(spark, data_dir).review_files().records
    return QueryOutput(spark, output).replace(
        "reviews", review_records.to_reviews(records_df)
    )


def quarantine_review_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV records and return their file name, record number and rejection reason."""
    validated_df = review_records.validate_records(
        Dataset(spark, data_dir).review_files().records
    )
    return (
        QueryOutput(spark, output)
        .replace("rejected_records", review_records.rejected_records(validated_df))
        .drop("record")
    )


def publish_rating_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ratings from the CSV exports as JSON messages keyed by user, then read them back from the topic."""
    out = QueryOutput(spark, output)
    publishing.publish_files(
        Dataset(spark, data_dir).review_files(), out.topic(), out.folder
    )
    return messages.decode(out.topic().read()).select(
        col("msg_key").cast("string"), *RATING_COLUMNS
    )


def replay_review_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the topic from the review history and assign per-user sequence numbers in consumption order."""
    out = QueryOutput(spark, output)
    topic = out.topic()
    decoded_table = events.open_decoded_table(spark, out.folder)
    for _ in publishing.replay_history(Dataset(spark, data_dir).reviews(), topic):
        events.store_decoded(topic.stream(), decoded_table, out.consumer())
    order_cols = ["batch_id", "msg_offset"]
    consumed_df = decoded_table.read().select(*RATING_COLUMNS, *order_cols)
    running_counts_df = with_running_aggregate(
        consumed_df, [USER.id], order_cols, F.sum, lit(1), "n_earlier"
    )
    seq_no = (coalesce("n_earlier", lit(0)) + 1).alias("seq_no")
    return running_counts_df.select(USER.id, seq_no, ITEM.id, "score", "rated_at")


def decode_rating_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode streamed payloads into typed columns. Malformed payloads produce nulls instead of errors."""
    out = QueryOutput(spark, output)
    decoded_table = events.open_decoded_table(spark, out.folder)
    events.store_decoded(
        Dataset(spark, data_dir).message_stream(), decoded_table, out.consumer()
    )
    return decoded_table.read().select(
        "msg_partition", "msg_offset", "well_formed", *RATING_COLUMNS
    )


def stream_quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the stream into valid events and quarantined messages, and return the latter with rejection reasons."""
    out = QueryOutput(spark, output)
    _, quarantined_df = events.quarantine_invalid_messages(
        Dataset(spark, data_dir).message_stream(), out.folder, out.consumer()
    )
    return quarantined_df.select(
        "msg_partition",
        "msg_offset",
        "reason",
        octet_length("payload").alias("payload_bytes"),
    )


def audit_topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, missing offsets, null keys and out-of-order events per topic partition."""
    return messages.audit_partitions(Dataset(spark, data_dir).messages())


def stream_review_files_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user-product pair as CSV exports arrive."""
    out = QueryOutput(spark, output)
    return ratings.upsert_review_files(
        Dataset(spark, data_dir).review_file_stream(), out.folder, out.consumer()
    )


def stream_merge_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge streamed ratings into the history so the next training run has one score per user-product pair."""
    data = Dataset(spark, data_dir)
    out = QueryOutput(spark, output)
    return ratings.merge_into_history(
        data.reviews(), data.message_stream(), out.folder, out.consumer()
    )
