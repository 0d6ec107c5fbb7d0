"""Queries for cleaning, filtering, indexing and profiling the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.model import ITEM, PAIR_KEY, SIDES, USER, Side
from tastemill.operators import graph, preparation, sparsity, vocabulary
from tastemill.operators.frames import union_by_name
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.session import run_concurrently
from tastemill.sources.workspace import materialize


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user, product, score and timestamp from reviews, dropping rows without a user, product or score."""
    return preparation.select_complete_ratings(Dataset(spark, data_dir).reviews())


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and the review count for each user-product pair."""
    return preparation.get_latest_ratings_with_counts(
        Dataset(spark, data_dir).reviews()
    )


def density_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop users, then products, with fewer than five ratings, as in training."""
    return preparation.apply_density_filter(
        preparation.get_latest_ratings(Dataset(spark, data_dir).reviews()).drop(
            "rated_at"
        )
    )


def density_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core: repeat the density filter until every user and product has at least five ratings."""
    return preparation.compute_k_core(
        preparation.get_latest_ratings(Dataset(spark, data_dir).reviews()).drop(
            "rated_at"
        )
    )


def density_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much training data remains for each combination of density thresholds."""
    return sparsity.sweep_thresholds(
        preparation.get_rated_pairs(Dataset(spark, data_dir).reviews())
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and density of the rating matrix after each preparation stage."""
    return sparsity.compute_funnel(Dataset(spark, data_dir).reviews())


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of user and product rating counts to help choose density thresholds."""
    return sparsity.compute_activity_percentiles(
        preparation.get_rated_pairs(Dataset(spark, data_dir).reviews())
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the training graph. Matrix factorization cannot learn across components."""
    return graph.components(
        preparation.get_training_pairs(Dataset(spark, data_dir).reviews())
    )


def split_ratings_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split and divide the training set into three folds."""
    return preparation.with_split(
        preparation.get_training_ratings(Dataset(spark, data_dir).reviews())
    )


def fit_user_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index training users from 0 by descending rating count and save the vocabulary."""
    return _fit_index(Dataset(spark, data_dir), QueryOutput(spark, output), USER)


def fit_item_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index training products from 0 by descending rating count and save the vocabulary."""
    return _fit_index(Dataset(spark, data_dir), QueryOutput(spark, output), ITEM)


def _fit_index(data: Dataset, out: QueryOutput, side: Side) -> DataFrame:
    return out.replace(
        f"{side.name}_vocab",
        vocabulary.fit(preparation.get_training_pairs(data.reviews()), side),
    )


def apply_saved_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each review's IDs to the served model's indexes. Unseen IDs share an out-of-vocabulary index."""
    data = Dataset(spark, data_dir)
    reviews_df = data.reviews().select("review_id", *PAIR_KEY).distinct()
    reviews_df = vocabulary.with_index(
        reviews_df, data.table("user_vocab"), USER, "user_known"
    )
    reviews_df = vocabulary.with_index(
        reviews_df, data.table("item_vocab"), ITEM, "product_known"
    )
    return reviews_df.select(
        "review_id", USER.index, ITEM.index, "user_known", "product_known"
    )


def extend_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly qualifying IDs to both vocabularies, preserving the indexes used by stored recommendations."""
    data = Dataset(spark, data_dir)
    out = QueryOutput(spark, output)
    pairs_df = materialize(preparation.get_training_pairs(data.reviews()))

    def extend_vocabulary(side: Side) -> DataFrame:
        name = f"{side.name}_vocab"
        return vocabulary.to_entity_rows(
            out.replace(name, vocabulary.extend(data.table(name), pairs_df, side)), side
        )

    return union_by_name(run_concurrently(spark, extend_vocabulary, SIDES))
