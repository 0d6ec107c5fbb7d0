"""Reports on rating matrix sparsity and the data retained by the density filter."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tastemill.functions.numbers import sum_or_zero
from tastemill.model import ITEM, PAIR_KEY, SIDES, USER
from tastemill.operators.frames import union_by_name, summary_rows
from tastemill.operators.preparation import MIN_RATINGS, is_complete
from tastemill.operators.skew import join_lookup
from tastemill.sources.workspace import create_scratch_table

STAGES = ("raw", "complete", "deduplicated", "dense_users", "dense_products")
DENSITY_THRESHOLDS = (1, 5, 10, 25)
PERCENTILES = (25, 50, 75, 90, 99)


def compute_funnel(
    reviews: DataFrame, min_user: int = MIN_RATINGS, min_product: int = MIN_RATINGS
) -> DataFrame:
    """Compute row, user and product counts and the density after each of the preparation ``STAGES``.

    The reviews are scanned once: each user-product pair is tagged with the last stage it reaches.
    """
    last_stage = col("reached")
    pairs = reviews.groupBy(*PAIR_KEY).agg(
        count("*").alias("raw"), count_if(is_complete()).alias("complete")
    )
    pairs = pairs.withColumn(
        "reached", when(col("complete") > 0, STAGES.index("deduplicated")).otherwise(0)
    )
    pairs = create_scratch_table(pairs)
    for stage, key, min_ratings in (
        ("dense_users", USER.id, min_user),
        ("dense_products", ITEM.id, min_product),
    ):
        passed_previous = last_stage == STAGES.index(stage) - 1
        with_counts = join_lookup(
            pairs, pairs.filter(passed_previous).groupBy(key).count(), key, "left"
        )
        passes_stage = passed_previous & (col("count") >= min_ratings)
        pairs = with_counts.withColumn(
            "reached", when(passes_stage, last_stage + 1).otherwise(last_stage)
        ).drop("count")
    pairs = create_scratch_table(pairs)

    def count_by_stage(
        df: DataFrame, output_col: str, weights: dict[str, Column]
    ) -> DataFrame:
        sums = {
            stage: sum_or_zero(when(last_stage >= n, weights.get(stage, 1)))
            for n, stage in enumerate(STAGES)
        }
        return summary_rows(
            df,
            ({"stage": lit(stage), output_col: value} for stage, value in sums.items()),
        )

    def get_last_stage_by_id(key: str) -> DataFrame:
        return (
            pairs.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(last_stage).alias("reached"))
        )

    matrix_size = col("n_users").cast("double") * col("n_products")
    return (
        count_by_stage(
            pairs, "n_rows", {"raw": col("raw"), "complete": col("complete")}
        )
        .join(count_by_stage(get_last_stage_by_id(USER.id), "n_users", {}), "stage")
        .join(count_by_stage(get_last_stage_by_id(ITEM.id), "n_products", {}), "stage")
        .withColumn("density", try_divide("n_rows", matrix_size))
    )


def sweep_thresholds(
    pairs: DataFrame, thresholds: Sequence[int] = DENSITY_THRESHOLDS
) -> DataFrame:
    """Count the ratings, users and products retained by the density filter for every pair of thresholds.

    The filter isn't rerun for each combination. Each product's ratings are counted under every user threshold,
    and a user who meets that threshold is retained if and only if their most rated product is.
    """
    pairs = create_scratch_table(pairs)
    pairs = join_lookup(
        pairs, pairs.groupBy(USER.id).agg(count("*").alias("user_ratings")), USER.id
    )
    is_dense = {threshold: col("user_ratings") >= threshold for threshold in thresholds}
    count_cols = {threshold: f"size_{threshold}" for threshold in thresholds}
    products = create_scratch_table(
        pairs.groupBy(ITEM.id).agg(
            *[count_if(is_dense[n]).alias(count_cols[n]) for n in thresholds]
        )
    )
    users = (
        join_lookup(pairs, products, ITEM.id)
        .groupBy(USER.id)
        .agg(
            *[
                F.max(when(is_dense[n], col(count_cols[n]))).alias(count_cols[n])
                for n in thresholds
            ]
        )
    )
    product_aggs, user_aggs = [], []
    for min_user, min_product in product(thresholds, thresholds):
        threshold_cols = {"min_user": lit(min_user), "min_product": lit(min_product)}
        retained_count = when(
            col(count_cols[min_user]) >= min_product, col(count_cols[min_user])
        )
        product_aggs.append(
            {
                **threshold_cols,
                "n_ratings": sum_or_zero(retained_count),
                "n_products": count(retained_count),
            }
        )
        user_aggs.append({**threshold_cols, "n_users": count(retained_count)})
    counts = summary_rows(products, product_aggs).join(
        summary_rows(users, user_aggs), ["min_user", "min_product"]
    )
    return counts.select(
        "min_user", "min_product", "n_ratings", "n_users", "n_products"
    )


def compute_activity_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of rating counts per user and per product (relative rank error 1/10,000)."""
    counts = union_by_name(
        pairs.groupBy(side.id).count().select(lit(side.name).alias("side"), "count")
        for side in SIDES
    )
    side_stats = counts.groupBy("side").agg(
        count("*").alias("n_entities"),
        percentile_approx("count", [pct / 100 for pct in percentiles], 10_000).alias(
            "n_ratings"
        ),
        lit(list(percentiles)).alias("pct"),
    )
    exploded = side_stats.select(
        "side", "n_entities", inline(arrays_zip("pct", "n_ratings"))
    )
    return exploded.select("side", "pct", "n_entities", "n_ratings")
