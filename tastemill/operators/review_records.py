"""Validate review exports and parse their records into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    col,
    get,
    lit,
    struct,
    when,
)

from tastemill.functions import csv_text
from tastemill.functions.numbers import parse_float, parse_long
from tastemill.operators.frames import with_column_evaluated_once
from tastemill.operators.messages import first_validation_error
from tastemill.operators.preparation import RATING_COLUMNS, select_complete_ratings

REQUIRED_COLUMNS = ["UserId", "ProductId", "Score", "Time"]

# Export schema as (header name, column name, parser). Only numeric columns have a parser.
EXPORT_SCHEMA = (
    ("UserId", "user_id", None),
    ("ProductId", "product_id", None),
    ("Score", "score", parse_float),
    ("Time", "rated_at", parse_long),
    ("ProfileName", "profile_name", None),
    ("Summary", "summary", None),
    ("Text", "review_text", None),
)


def _missing_columns() -> Column:
    return array_except(lit(REQUIRED_COLUMNS), "header")


def check_columns(headers: DataFrame) -> DataFrame:
    """Report whether each file is accepted, the columns found and any missing required columns."""
    return headers.select(
        "file_name",
        (array_size(_missing_columns()) == 0).alias("accepted"),
        col("header").alias("found_columns"),
        _missing_columns().alias("missing_columns"),
    )


def refused_files(headers: DataFrame) -> DataFrame:
    return check_columns(headers).filter(~col("accepted")).drop("accepted")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse all records from accepted files into typed columns, resolving fields by header name.

    ``fits_header`` indicates whether the record's field count matches its header.
    """
    accepted = records.filter(array_size(_missing_columns()) == 0)
    tokenized = with_column_evaluated_once(
        accepted, "fields", csv_text.split_raw_fields(col("record"))
    )
    fits_header = (array_size("fields") == array_size("header")).alias("fits_header")
    raw_cols = [
        get("fields", array_position("header", field).cast("int") - 1).alias(name)
        for field, name, _ in EXPORT_SCHEMA
    ]
    # Use separate projections: one nested expression would generate code too large for the JVM to compile.
    return (
        tokenized.select(
            "file_name",
            col("record_no").cast("bigint"),
            "record",
            fits_header,
            *raw_cols,
        )
        .withColumns(
            {name: csv_text.unquote_field(col(name)) for _, name, _ in EXPORT_SCHEMA}
        )
        .withColumns(
            {name: parser(col(name)) for _, name, parser in EXPORT_SCHEMA if parser}
        )
    )


def to_reviews(records: DataFrame) -> DataFrame:
    """Return the file name and typed columns of records whose field count matches the header."""
    return (
        parse_records(records)
        .filter("fits_header")
        .select("file_name", *[name for _, name, _ in EXPORT_SCHEMA])
    )


def to_ratings(records: DataFrame) -> DataFrame:
    """Return complete ratings from records whose field count matches the header. ``rated_at`` may be null."""
    return select_complete_ratings(_with_rating(records).filter("fits_header"))


def _with_rating(records: DataFrame) -> DataFrame:
    parsed = with_column_evaluated_once(
        parse_records(records), "rating", struct(*RATING_COLUMNS)
    )
    return parsed.select("file_name", "record_no", "record", "fits_header", "rating.*")


def validate_records(records: DataFrame) -> DataFrame:
    """Parse each record's rating and add a rejection ``reason``, which is null for valid events.

    The raw text is retained only for rejected records.
    """
    reason = when(~col("fits_header"), "field_count").otherwise(
        first_validation_error()
    )
    validated = _with_rating(records).withColumn("reason", reason).drop("fits_header")
    return validated.withColumn(
        "record", when(col("reason").isNotNull(), col("record"))
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "record"
    )
