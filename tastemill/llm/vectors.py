"""Shared helpers for embedding operators. Input tables have ``vec_id`` and a numeric array column ``embedding``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
)


def is_valid_vector() -> Column:
    """Check that the row has an id and a non-zero vector with no null or non-finite components."""
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so checking the min and max covers all components.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, float("nan")).isNotNull()
    return coalesce(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf")),
        lit(False),
    )
