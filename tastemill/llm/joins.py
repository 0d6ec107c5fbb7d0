"""Join helpers that handle skewed keys and avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct, xxhash64

from tastemill.operators.skew import top_n_per_group


def lookup_by_integer_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``skew.join_lookup`` on an integer key, without the cost of casting it to a string.

    Joining on the key's bitwise complement hides the partitioning of adjacent stages from the planner,
    so adaptive query execution can still split a hot key across many tasks.
    """
    join_key = bitwise_not(key)
    joined = df.withColumn("_complement", join_key).join(
        lookup_df.withColumn("_complement", join_key).drop(key), "_complement", how
    )
    return joined.drop("_complement")


def annotate(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]] = lambda row: {},
    one_per_key: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Add or replace columns of ``df`` by left-joining ``lookup_df``, which must have at most one row per key.

    Input rows are packed into a single struct during the join to avoid column name collisions. ``build_columns``
    receives that struct. Both it and ``where`` may reference ``lookup_df`` columns, which are null for unmatched rows.
    ``one_per_key`` deterministically deduplicates the input by key.
    """
    joined = df.select(
        struct("*").alias("row"), *[key.alias(name) for name, key in keys.items()]
    )
    if one_per_key:
        joined = top_n_per_group(
            joined.withColumn("draw", xxhash64(col("row").cast("string"))),
            keys,
            ["draw"],
            1,
        )
    joined = joined.join(lookup_df, list(keys), "left").filter(
        lit(True) if where is None else where
    )
    new_columns = build_columns(col("row"))
    input_columns = {
        name.lower() if name.lower() in new_columns else name: col("row")[name]
        for name in df.columns
    }
    return joined.select(
        *[
            column.alias(name)
            for name, column in {**input_columns, **new_columns}.items()
        ]
    )
