"""User and product feature tables built from the latest ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tastemill.functions.numbers import split_by_magnitude
from tastemill.model import ITEM, PAIR_KEY, USER
from tastemill.operators.preparation import is_like
from tastemill.operators.skew import top_n_per_group

NUM_RECENT_PRODUCTS = 5

USER_AGGREGATES_SCHEMA = (
    "user_id string, n_products bigint, score_sum double, huge_score_sum double, "
    "recent array<struct<product_id: string, rated_at: bigint>>"
)


def build_product_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each product's rating and like counts, score mean and standard deviation, and first and last rating times."""
    return ratings.groupBy(ITEM.id).agg(
        count("*").alias("n_ratings"),
        count_if(is_like()).alias("n_likes"),
        avg("score").alias("mean_score"),
        when(F.min("score") == F.max("score"), 0.0)
        .otherwise(stddev_pop("score"))
        .alias("score_stddev"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def to_user_aggregates(ratings: DataFrame, sign: int = 1) -> DataFrame:
    """Convert each rating to a ``USER_AGGREGATES_SCHEMA`` row. A ``sign`` of -1 retracts a superseded rating."""
    sum_exprs = [
        expr.alias(name)
        for name, expr in split_by_magnitude(sign * col("score"), "score_sum").items()
    ]
    recent = array(struct(ITEM.id, "rated_at")).alias("recent")
    return ratings.select(USER.id, lit(sign).alias("n_products"), *sum_exprs, recent)


def merge_user_aggregates(
    aggregates: DataFrame, n_recent: int = NUM_RECENT_PRODUCTS
) -> DataFrame:
    """Merge partial aggregates into one row per user.

    A pair's timestamp never decreases, so the partial ``recent`` lists always contain the most recent products.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_products", "score_sum", "huge_score_sum")
    ]
    candidates = (
        aggregates.select(USER.id, inline("recent"))
        .groupBy(*PAIR_KEY)
        .agg(F.max("rated_at").alias("rated_at"))
    )
    latest = top_n_per_group(
        candidates, [USER.id], [desc_nulls_last("rated_at"), ITEM.id], n_recent
    )
    sorted_recent = sort_array(
        collect_list(struct("rank", struct(ITEM.id, "rated_at").alias("entry")))
    )["entry"]
    return (
        aggregates.groupBy(USER.id)
        .agg(*sum_exprs)
        .join(latest.groupBy(USER.id).agg(sorted_recent.alias("recent")), USER.id)
    )


def build_user_profiles(aggregates: DataFrame) -> DataFrame:
    """Derive each user's product count, mean score, last rating time and recent products from merged aggregates."""
    return aggregates.selectExpr(
        USER.id,
        "n_products",
        "(score_sum + huge_score_sum) / n_products AS mean_score",
        "recent[0].rated_at AS last_rated_at",
        "recent.product_id AS recent_products",
    )
