"""Rating prediction and evaluation metrics for predictions and recommendations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode_outer,
    when,
)

from tastemill.functions.numbers import root_mean_square
from tastemill.functions.vectors import dot
from tastemill.model import ITEM, PAIR_KEY, USER, Vectors
from tastemill.operators.frames import summary_rows, with_column_evaluated_once
from tastemill.operators.preparation import is_like
from tastemill.operators.recommending import NUM_RECOMMENDATIONS, recommend_products
from tastemill.operators.skew import join_lookup
from tastemill.sources.workspace import materialize
from tastemill.tasks.arrow import from_matrix, to_matrix

TOP_SCORE = 5
HISTORY_BANDS = (0, 1, 5, 20, 100)


def predict(pairs: DataFrame, vectors: Vectors, keep_cold: bool = False) -> DataFrame:
    """Add an unclipped ``prediction`` column, dropping rows whose user or product has no vector.

    With ``keep_cold``, these cold-start rows are kept with a null prediction, and ``cold_user``
    indicates whether the user vector is missing.
    """
    df = _join_vectors(pairs, vectors, "left" if keep_cold else "inner")
    df = with_column_evaluated_once(df, "prediction", dot("_user", "_item"))
    return (
        df.withColumn("cold_user", col("_user").isNull()) if keep_cold else df
    ).drop("_user", "_item")


def predict_by_parts(
    pairs: DataFrame, vectors: Vectors, slices: Sequence[slice]
) -> DataFrame:
    """Add a ``predictions`` array with one value per vector slice. Rows missing either vector are dropped."""

    def dot_by_slice(users: pa.Array, items: pa.Array) -> pa.Array:
        return from_matrix(
            np.add.reduceat(
                to_matrix(users) * to_matrix(items), [s.start for s in slices], axis=1
            )
        )

    predictions = arrow_udf(dot_by_slice, "array<double>")("_user", "_item")
    return _join_vectors(pairs, vectors, "inner").select(
        *pairs.columns, predictions.alias("predictions")
    )


def _join_vectors(pairs: DataFrame, vectors: Vectors, how: str) -> DataFrame:
    users = vectors.users.select(vectors.user_key, col("features").alias("_user"))
    items = vectors.items.select(vectors.item_key, col("features").alias("_item"))
    return join_lookup(
        join_lookup(pairs, users, vectors.user_key, how), items, vectors.item_key, how
    )


def prediction_error(prediction: Column | str = "prediction") -> Column:
    return (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "score"
    )


def rmse(ratings: DataFrame, vectors: Vectors) -> float | None:
    """Return the root mean square error over ratings the model can score, or None if there are none."""
    return (
        predict(ratings, vectors).agg(root_mean_square(prediction_error())).first()[0]
    )


def error_report(events: DataFrame, vectors: Vectors) -> DataFrame:
    """Return a single-row report of event counts, cold-start counts and error metrics for scored events."""
    is_unscored = col("prediction").isNull()
    report = predict(events, vectors, keep_cold=True).agg(
        F.count("*").alias("n_events"),
        count_if("cold_user").alias("n_cold_user"),
        count_if(is_unscored & ~col("cold_user")).alias("n_cold_product"),
        count_if(~is_unscored).alias("n_scored"),
        root_mean_square(prediction_error()).alias("rmse"),
        avg(F.abs(prediction_error())).alias("mae"),
    )
    return report.withColumn("estimated_precision", 1 - col("rmse") / TOP_SCORE)


def calibration(events: DataFrame, vectors: Vectors) -> DataFrame:
    """Compute the observed mean score and like rate per half-star prediction bin (``band`` is the lower bound)."""
    return (
        predict(events, vectors)
        .groupBy((floor(col("prediction") * 2) / 2).alias("band"))
        .agg(
            F.count("*").alias("n_events"),
            avg("prediction").alias("mean_prediction"),
            avg("score").alias("mean_score"),
            avg(is_like().cast("double")).alias("like_share"),
        )
    )


def compare_models(events: DataFrame, models: Mapping[str, Vectors]) -> DataFrame:
    """Return each model's count of scorable events and its RMSE on the events that all models can score."""
    prediction_cols = {name: f"prediction_{i}" for i, name in enumerate(models)}
    for name, vectors in models.items():
        events = predict(events, vectors, keep_cold=True).withColumnRenamed(
            "prediction", prediction_cols[name]
        )
    is_scored_by_all = sum(map(col, prediction_cols.values())).isNotNull()

    def build_summary(name: str) -> dict[str, Column]:
        return {
            "model": lit(name),
            "n_scorable": F.count(prediction_cols[name]),
            "n_common": count_if(is_scored_by_all),
            "rmse": root_mean_square(
                when(is_scored_by_all, prediction_error(prediction_cols[name]))
            ),
        }

    return summary_rows(events, map(build_summary, models))


def baseline_errors(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the RMSE on ``events`` of global, product, user and additive mean baselines fitted on ``ratings``."""
    ratings = materialize(ratings.select(*PAIR_KEY, "score"))
    global_mean = lit(ratings.agg(avg("score")).first()[0]).cast("double")
    for key, mean_col in ((USER.id, "user_mean"), (ITEM.id, "product_mean")):
        events = join_lookup(
            events, ratings.groupBy(key).agg(avg("score").alias(mean_col)), key, "left"
        )
    user_mean = coalesce("user_mean", global_mean)
    product_mean = coalesce("product_mean", global_mean)
    baselines = {
        "global": global_mean,
        "product": product_mean,
        "user": user_mean,
        "additive": product_mean + user_mean - global_mean,
    }

    def build_summary(name: str) -> dict[str, Column]:
        return {
            "baseline": lit(name),
            "n_events": F.count("*"),
            "rmse": root_mean_square(prediction_error(baselines[name])),
        }

    return summary_rows(events, map(build_summary, baselines))


def error_by_history(
    pairs: DataFrame,
    events: DataFrame,
    vectors: Vectors,
    bands: Sequence[int] = HISTORY_BANDS,
) -> DataFrame:
    """Compute coverage and RMSE of events, binned by the number of rated pairs for their user and product."""
    pairs = materialize(pairs)
    scored = predict(events, vectors, keep_cold=True)
    for key, band_col in ((USER.id, "user_band"), (ITEM.id, "product_band")):
        band = array_max(
            array(
                *[
                    when(col("count") >= lower_bound, lower_bound)
                    for lower_bound in bands
                ]
            )
        )
        band_lookup = pairs.groupBy(key).count().select(key, band.alias(band_col))
        scored = join_lookup(scored, band_lookup, key, "left").fillna(0, [band_col])
    return scored.groupBy("user_band", "product_band").agg(
        F.count("*").alias("n_events"),
        F.count("prediction").alias("n_scored"),
        root_mean_square(prediction_error()).alias("rmse"),
    )


def ranking_metrics(
    relevant: DataFrame,
    vectors: Vectors,
    seen: DataFrame | None = None,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return one row with mean precision, recall, hit rate and NDCG at ``count`` against the ``relevant`` pairs.

    Only users with a vector and a relevant product are evaluated. Pairs in ``seen`` are not recommended.
    """
    relevant = materialize(relevant.select(*PAIR_KEY).distinct())
    users = (
        relevant.groupBy(USER.id)
        .agg(F.count("*").alias("n_relevant"))
        .join(vectors.users, USER.id)
    )
    recs = recommend_products(Vectors(users, vectors.items), count, seen)
    exploded_recs = recs.select(
        USER.id,
        "n_relevant",
        posexplode_outer(f"best.{ITEM.id}").alias("position", ITEM.id),
    )
    discounted_gain = when(col("hit"), 1 / log2(col("position") + 2)).otherwise(0.0)
    user_metrics = (
        exploded_recs.join(relevant.withColumn("hit", lit(True)), PAIR_KEY, "left")
        .groupBy(USER.id, "n_relevant")
        .agg(F.count("hit").alias("hits"), F.sum(discounted_gain).alias("gain"))
    )
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(position + 2) for position in range(count)))
    )
    hits = col("hits")
    n_relevant = col("n_relevant")
    return user_metrics.agg(
        F.count("*").alias("n_users"),
        avg(hits / count).alias(f"precision_at_{count}"),
        avg(hits / n_relevant).alias(f"recall_at_{count}"),
        avg((hits > 0).cast("double")).alias("hit_rate"),
        avg(col("gain") / ideal_dcg[least(n_relevant, lit(count)) - 1]).alias(
            f"ndcg_at_{count}"
        ),
    )


def list_changes(
    old: Vectors, new: Vectors, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Compare recommendations for each user in both models: overlap, whether the top product matches, and additions."""

    def recommend_for_shared_users(
        model: Vectors, other_model: Vectors, output_col: str
    ) -> DataFrame:
        shared_users = model.users.join(other_model.users, USER.id, "left_semi")
        return recommend_products(Vectors(shared_users, model.items), count).select(
            USER.id, col("best")[ITEM.id].alias(output_col)
        )

    return (
        recommend_for_shared_users(old, new, "old")
        .join(recommend_for_shared_users(new, old, "new"), USER.id)
        .select(
            USER.id,
            array_size(array_intersect("old", "new")).alias("n_common"),
            coalesce(get("old", 0) == get("new", 0), lit(False)).alias("same_first"),
            array_except("new", "old").alias("added"),
        )
    )
