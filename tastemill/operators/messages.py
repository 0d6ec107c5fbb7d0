"""Encode, decode and validate rating messages: JSON objects with ``UserId``, ``ProductId``, ``Score`` and ``Time``."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    split,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from tastemill.functions import json_text
from tastemill.functions.numbers import is_finite
from tastemill.operators.preparation import RATING_COLUMNS, is_complete
from tastemill.operators.skew import with_running_aggregate
from tastemill.sources.workspace import materialize

# Message schema as (JSON field, column name, parser).
EVENT_SCHEMA = (
    ("UserId", "user_id", json_text.as_id),
    ("ProductId", "product_id", json_text.as_id),
    ("Score", "score", json_text.as_float),
    ("Time", "rated_at", json_text.as_long),
)

# Canonical producer format: the four fields in order, ids without escapes, and plain decimal numbers.
_PLAIN_ID = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MESSAGE = (
    rf'\A\{{"UserId": ?{_PLAIN_ID}, ?"ProductId": ?{_PLAIN_ID}, ?'
    r'"Score": ?\d(?:\.\d{1,17})?, ?"Time": ?(?:0|[1-9]\d{0,17})\}\z'
)


def encode(ratings: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Serialize ratings to ``msg_key`` and ``payload``, keyed by user so each user's events share a partition."""
    event = struct(*[col(column).alias(field) for field, column, _ in EVENT_SCHEMA])
    key = col("user_id").cast("binary")
    return ratings.select(
        key.alias("msg_key"),
        to_json(event).cast("binary").alias("payload"),
        *passthrough_cols,
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the four rating columns to a batch or streaming DataFrame of messages.

    A payload is well-formed if it is a single UTF-8 JSON object. A missing or mistyped field becomes
    null without affecting the other fields.
    """
    return messages.select("*", inline(_decode_message()))


@cache
def _decode_message() -> Column:
    """Build an expression that decodes the payload into a single-element array.

    Messages in the canonical format are split on quotes, which is much faster than parsing the JSON.
    """

    def decode_tokens(tokens: Column) -> Column:
        score, rated_at = (btrim(tokens[i], lit(": ,}")) for i in (10, 12))
        return build_struct(
            lit(True),
            tokens[3],
            tokens[7],
            score.cast("float"),
            rated_at.cast("bigint"),
        )

    def decode_object(event: Column) -> Column:
        return build_struct(
            event.isNotNull(),
            *[parser(event[field]) for field, _, parser in EVENT_SCHEMA],
        )

    def build_struct(*values: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for value, name in zip(values, ["well_formed", *RATING_COLUMNS])
            ]
        )

    text = try_validate_utf8(col("payload").cast("string"))
    parsed = array(
        json_text.object_fields(text, [field for field, _, _ in EVENT_SCHEMA])
    )
    fast_path = when(
        text.rlike(_PLAIN_MESSAGE), transform(array(split(text, '"')), decode_tokens)
    )
    return fast_path.otherwise(transform(parsed, decode_object))


def user_messages(messages: DataFrame) -> DataFrame:
    """Return decoded messages that have a user id, regardless of their other fields."""
    return decode(messages).filter(col("user_id").isNotNull())


def rating_events(messages: DataFrame) -> DataFrame:
    """Return decoded messages that have a user id, a product id and a finite score."""
    return decode(messages).filter(is_complete())


def first_validation_error() -> Column:
    """Return a row's first validation error, or null if it is a valid rating event."""
    return (
        when(col("user_id").isNull(), "no_user")
        .when(col("product_id").isNull(), "no_product")
        .when(~is_finite(col("score")), "bad_score")
        .when(col("rated_at").isNull(), "bad_time")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid events."""
    return decode(messages).withColumn(
        "reason",
        when(~col("well_formed"), "malformed").otherwise(first_validation_error()),
    )


def summarize_consumed_partitions(decoded: DataFrame) -> DataFrame:
    """Return the consumed message count, offset range and distinct user count per topic partition."""
    return decoded.groupBy("msg_partition").agg(
        count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_distinct("user_id").alias("n_users"),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Count messages, missing offsets, null keys and out-of-order events per topic partition.

    An event is out of order if the same user has a later timestamp at a lower offset in the partition.
    """
    expected_count = F.max("msg_offset") - F.min("msg_offset") + 1
    partition_stats = messages.groupBy("msg_partition").agg(
        count("*").alias("n_messages"),
        (expected_count - count("*")).alias("n_missing_offsets"),
        count_if(col("msg_key").isNull()).alias("n_keyless"),
    )
    group_keys = ["msg_partition", "user_id"]
    event_time = col("rated_at")
    events = materialize(
        user_messages(messages)
        .filter(event_time.isNotNull())
        .select(*group_keys, "msg_offset", event_time)
    )
    out_of_order_counts = (
        with_running_aggregate(
            events, group_keys, ["msg_offset"], F.max, event_time, "latest_before"
        )
        .groupBy("msg_partition")
        .agg(count_if(event_time < col("latest_before")).alias("n_out_of_order"))
    )
    return partition_stats.join(out_of_order_counts, "msg_partition", "left").fillna(
        0, ["n_out_of_order"]
    )
