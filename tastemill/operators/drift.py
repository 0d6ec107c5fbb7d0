"""Drift metrics that compare incoming ratings with the served model and the rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
)

from tastemill.functions.times import received_day
from tastemill.model import Vectors
from tastemill.operators.evaluation import prediction_error, predict

RMSE_LIMIT = 0.90
RECENT_DAYS = 7
STARS = (1, 2, 3, 4, 5)

ERROR_SUMS_SCHEMA = "received_day date, n_events bigint, n_scored bigint, error_sum double, squared_error_sum double"


def daily_error_sums(events: DataFrame, vectors: Vectors) -> DataFrame:
    """Aggregate prediction errors into daily sums that can be merged across batches."""
    return (
        predict(events, vectors, keep_cold=True)
        .groupBy(received_day())
        .agg(
            F.count("*").alias("n_events"),
            F.count("prediction").alias("n_scored"),
            F.sum(prediction_error()).alias("error_sum"),
            F.sum(prediction_error() * prediction_error()).alias("squared_error_sum"),
        )
    )


def merge_error_sums(error_sums: DataFrame) -> DataFrame:
    day_col, *metric_cols = error_sums.columns
    return error_sums.groupBy(day_col).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )


def daily_errors(
    error_sums: DataFrame, rmse_threshold: float = RMSE_LIMIT
) -> DataFrame:
    """Compute daily RMSE and mean error, flagging days whose RMSE exceeds the retraining threshold."""
    rmse = sqrt(try_divide("squared_error_sum", "n_scored"))
    return error_sums.select(
        "received_day",
        "n_events",
        "n_scored",
        rmse.alias("rmse"),
        try_divide("error_sum", "n_scored").alias("mean_error"),
        coalesce(rmse > rmse_threshold, lit(False)).alias("drifted"),
    )


def recent_events(events: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return events from the last ``days`` days, relative to the date of the latest event."""
    last_day = lit(events.agg(F.max(received_day())).first()[0]).cast("date")
    return events.filter(received_day() > date_sub(last_day, days))


def score_shift(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the daily population stability index (``psi``) of event star ratings, with ``ratings`` as the baseline."""
    baseline_dist = _star_shares(list(ratings.agg(*_star_counts()).first()))
    daily_stats = events.groupBy(received_day()).agg(
        F.count("*").alias("n_events"),
        avg("score").alias("mean_score"),
        array(*_star_counts()).alias("stars"),
    )
    daily_dist = _star_shares([col("stars")[i] for i in range(len(STARS))])
    psi = sum(
        (actual - expected) * log(actual / expected)
        for actual, expected in zip(daily_dist, baseline_dist)
    )
    return daily_stats.select(
        "received_day", "n_events", "mean_score", psi.alias("psi")
    )


def _star_counts() -> list[Column]:
    clipped = least(
        greatest(col("score").cast("double"), lit(STARS[0])), lit(STARS[-1])
    )
    return [count_if(floor(clipped + 0.5) == star) for star in STARS]


def _star_shares(counts: list) -> list:
    """Convert counts to proportions with add-one smoothing, so empty bins have a finite logarithm."""
    smoothed_total = sum(counts) + len(counts)
    return [(count + 1) / smoothed_total for count in counts]
