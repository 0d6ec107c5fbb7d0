"""User and product feature tables and cold-start queries based on ratings and review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.model import ITEM, PAIR_KEY
from tastemill.operators import (
    cold_start,
    point_in_time,
    profiles,
    review_text,
    text_search,
)
from tastemill.operators.preparation import (
    RATING_COLUMNS,
    select_complete_ratings,
    get_latest_ratings,
)
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.sources.workspace import materialize
from tastemill.streaming import ratings


def product_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a feature table of each product's rating counts, mean, standard deviation and time range."""
    profiles_df = profiles.build_product_profiles(
        get_latest_ratings(Dataset(spark, data_dir).reviews())
    )
    return QueryOutput(spark, output).replace("product_profiles", profiles_df)


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a user profile feature table from historical and streamed ratings."""
    data = Dataset(spark, data_dir)
    out = QueryOutput(spark, output)
    return ratings.maintain_user_profiles(
        data.reviews(), data.message_stream(), out.folder, out.consumer()
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one training row per rating event, with user and product features as of just before its arrival."""
    data = Dataset(spark, data_dir)
    message_id_cols = ["msg_partition", "msg_offset"]
    events_df = data.events().select(*message_id_cols, *RATING_COLUMNS, "received_at")
    training_df = point_in_time.with_point_in_time_profiles(
        events_df, select_complete_ratings(data.reviews())
    )
    feature_cols = ["user_ratings", "user_mean", "product_ratings", "product_mean"]
    return QueryOutput(spark, output).replace(
        "training_rows",
        training_df.select(*message_id_cols, *PAIR_KEY, "score", *feature_cols),
    )


def _compute_term_weights(data: Dataset) -> DataFrame:
    return review_text.compute_tfidf(
        review_text.count_terms(review_text.deduplicate_texts(data.reviews()))
    )


def product_text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms in each product's reviews by TF-IDF weight."""
    return review_text.get_top_terms(_compute_term_weights(Dataset(spark, data_dir)))


def cold_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest known products to each cold-start product by review text similarity."""
    data = Dataset(spark, data_dir)
    return text_search.find_text_neighbours(
        _compute_term_weights(data), data.served_side(ITEM)
    )


def cold_product_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict product vectors from review text and save the vectors of cold-start products."""
    data = Dataset(spark, data_dir)
    predicted_df = materialize(
        cold_start.held_out_text_vectors(data.reviews(), data.served_side(ITEM))
    )
    cold_start_df = (
        predicted_df.filter(col("split") == "cold").select(ITEM.id, "features").dropna()
    )
    QueryOutput(spark, output).replace("cold_product_vectors", cold_start_df)
    return predicted_df


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unreviewed products per user from latent factors and text, reporting each vector's source."""
    data = Dataset(spark, data_dir)
    return cold_start.hybrid_top_products(data.reviews(), data.served_vectors())


def evaluate_hybrid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hybrid model's error on rating events, grouped by vector source."""
    data = Dataset(spark, data_dir)
    return cold_start.hybrid_errors(
        data.reviews(), data.served_vectors(), data.events()
    )
