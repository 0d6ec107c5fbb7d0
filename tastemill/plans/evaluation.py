"""Queries for evaluating the served model, detecting drift and comparing it with the staged model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.training import promote_if_better
from tastemill.operators import drift, evaluation
from tastemill.operators.preparation import get_latest_ratings, is_like, get_rated_pairs
from tastemill.operators.vocabulary import model_from_vectors
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.streaming import monitoring


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest rating of each rated user-product pair covered by the served model."""
    data = Dataset(spark, data_dir)
    return evaluation.predict(
        get_latest_ratings(data.reviews()).drop("rated_at"), data.served_vectors()
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's error metrics on rating events and count the events it cannot score."""
    data = Dataset(spark, data_dir)
    return evaluation.error_report(data.events(), data.served_vectors())


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual scores per half-star bucket to check that displayed ratings are calibrated."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(data.events(), data.served_vectors())


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on rating events for the mean-rating baselines that a model should outperform."""
    data = Dataset(spark, data_dir)
    return evaluation.baseline_errors(get_latest_ratings(data.reviews()), data.events())


def error_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and error, bucketed by user and product history size."""
    data = Dataset(spark, data_dir)
    return evaluation.error_by_history(
        get_rated_pairs(data.reviews()), data.events(), data.served_vectors()
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's top-five ranking metrics, using streamed likes as ground truth."""
    data = Dataset(spark, data_dir)
    return evaluation.ranking_metrics(
        data.events().filter(is_like()), data.served_vectors()
    )


def promote_better_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the served and staged models, and promote the staged model if its error is lower."""
    data = Dataset(spark, data_dir)
    store = QueryOutput(spark, output).models()
    store.save(data.served_model(), "served")
    staged = store.stage(model_from_vectors(data.staged_vectors()), "staged")
    return promote_if_better(store, staged, data.events())


def model_swap_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top five recommendations between the served and staged models."""
    data = Dataset(spark, data_dir)
    return evaluation.list_changes(data.served_vectors(), data.staged_vectors())


def stream_error_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the served model's daily error on the stream and flag days where drift warrants retraining."""
    data = Dataset(spark, data_dir)
    out = QueryOutput(spark, output)
    return monitoring.track_daily_errors(
        data.message_stream(), data.served_vectors(), out.folder, out.consumer()
    )


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between the streamed and historical score distributions."""
    data = Dataset(spark, data_dir)
    return drift.score_shift(get_latest_ratings(data.reviews()), data.events())
