"""Cold-start vectors and recommendations for products and users with too few ratings for matrix factorisation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.numbers import root_mean_square, deterministic_uniform
from tastemill.functions.vectors import blend, dot
from tastemill.model import ITEM, PAIR_KEY, USER, Vectors
from tastemill.operators import recommending
from tastemill.operators.evaluation import prediction_error
from tastemill.operators.factorisation import fold_in
from tastemill.operators.frames import union_by_name
from tastemill.operators.least_squares import gram_matrix
from tastemill.operators.preparation import (
    MIN_RATINGS,
    TEST_FRACTION,
    select_complete_ratings,
    get_latest_ratings,
    is_train,
)
from tastemill.operators.review_text import (
    deduplicate_texts,
    count_reviews,
    count_terms,
)
from tastemill.operators.skew import join_lookup
from tastemill.sources.workspace import create_scratch_table
from tastemill.tasks.arrow import from_matrix, to_matrix

FEATURE_SLOTS = 1024
TEXT_PENALTY = 1.0
SOURCE_COLUMNS = ["user_source", "product_source"]


def vectors_from_text(
    products: DataFrame,
    term_counts: DataFrame,
    train_vectors: DataFrame,
    n_slots: int = FEATURE_SLOTS,
    penalty: float = TEXT_PENALTY,
) -> DataFrame:
    """Add ``features`` predicted from ``term_counts`` to ``products``, or null if ``train_vectors`` is empty.

    Fits a ridge regression to the ``features`` of ``train_vectors``. Signed feature hashing maps terms to
    ``n_slots`` inputs, so the model size is independent of the vocabulary size. Each term is weighted by
    the square root of its relative frequency in the product's text, which normalises for text length.
    """
    term_hash = xxhash64("term")
    slots = term_counts.groupBy(
        ITEM.id, pmod(term_hash, lit(n_slots)).alias("slot")
    ).agg(
        F.sum(signum(term_hash) * sqrt("term_count")).alias("value"),
        F.sum("term_count").alias("n_words"),
    )
    bags = create_scratch_table(
        slots.groupBy(ITEM.id).agg(
            collect_list(struct("slot", "value", "n_words")).alias("bag")
        )
    )

    def stack_inputs_and_targets(batch: pa.RecordBatch) -> np.ndarray:
        return np.hstack(
            [_build_design_matrix(batch["bag"], n_slots), to_matrix(batch["features"])]
        )

    gram = gram_matrix(
        train_vectors.join(bags, ITEM.id, "left").select("bag", "features"),
        stack_inputs_and_targets,
    )
    if not gram.size:
        return products.withColumn("features", lit(None).cast("array<float>"))
    n_inputs = n_slots + 1
    penalties = np.diag([penalty] * n_slots + [0.0])
    coefficients = np.linalg.solve(
        gram[:n_inputs, :n_inputs] + penalties, gram[:n_inputs, n_inputs:]
    )
    schema = products.withColumn("features", lit(None).cast("array<float>")).schema
    products_with_bags = products.join(bags, ITEM.id, "left").select(
        *products.columns, "bag"
    )
    return products_with_bags.mapInArrow(
        partial(_predict, coefficients=coefficients), schema
    )


def _build_design_matrix(bags: pa.ListArray, n_slots: int) -> np.ndarray:
    """Build one row of regression inputs per hashed bag of words. The last column is the intercept."""
    rows, (slots, values, n_words) = (
        pc.list_parent_indices(bags).to_numpy(),
        pc.list_flatten(bags).flatten(),
    )
    inputs = np.zeros((len(bags), n_slots + 1))
    inputs[rows, slots.to_numpy()] = (
        values.to_numpy() / np.sqrt(np.bincount(rows, n_words))[rows]
    )
    inputs[:, -1] = 1
    return inputs


def _predict(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        predicted = (
            _build_design_matrix(batch["bag"], len(coefficients) - 1) @ coefficients
        )
        yield batch.drop_columns("bag").append_column(
            "features", from_matrix(predicted.astype(np.float32))
        )


def held_out_text_vectors(
    reviews: DataFrame, item_factors: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Predict each reviewed product's vector from its text and return it with ``n_reviews`` and ``split``.

    Only 'train' products are used for fitting. 'test' products have a saved vector to compare with; 'cold' ones don't.
    """
    texts = deduplicate_texts(reviews)
    split = when(
        deterministic_uniform("text split", ITEM.id) < test_fraction, "test"
    ).otherwise("train")
    products = count_reviews(reviews).join(
        item_factors.select(ITEM.id, split.alias("split"), "features"), ITEM.id, "left"
    )
    products = create_scratch_table(products.fillna("cold", ["split"]))
    return vectors_from_text(
        products.drop("features"), count_terms(texts), products.filter(is_train())
    )


def blend_product_vectors(
    reviews: DataFrame,
    ratings: DataFrame,
    item_factors: DataFrame,
    prior_weight: int = MIN_RATINGS,
) -> DataFrame:
    """Return the id, ``product_source`` and ``features`` of each product with a saved vector or review text.

    The text vector acts as a prior worth ``prior_weight`` ratings when blended with the saved vector,
    so its influence decreases as a product gets more ratings.
    """
    texts = deduplicate_texts(reviews)
    reviewed = create_scratch_table(
        reviews.dropna(subset=[ITEM.id, "review_text"]).select(ITEM.id).distinct()
    )
    item_factors = item_factors.select(ITEM.id, "features")
    text_vectors = vectors_from_text(
        reviewed, count_terms(texts), item_factors.join(reviewed, ITEM.id, "left_semi")
    )
    joined = item_factors.join(
        text_vectors.dropna().withColumnRenamed("features", "read"), ITEM.id, "full"
    )
    joined = joined.join(ratings.groupBy(ITEM.id).count(), ITEM.id, "left").fillna(
        0, ["count"]
    )
    saved_features = col("features")
    text_features = col("read")
    # A saved vector was trained on at least MIN_RATINGS ratings, even if fewer remain in the current data.
    n_ratings = greatest("count", lit(MIN_RATINGS))
    source = (
        when(saved_features.isNull(), "text")
        .when(text_features.isNull(), "factors")
        .otherwise("blend")
    )
    features = coalesce(
        blend(saved_features, text_features, n_ratings / (n_ratings + prior_weight)),
        saved_features,
        text_features,
    )
    return joined.select(
        ITEM.id, source.alias("product_source"), features.alias("features")
    )


def complete_user_vectors(
    reviews: DataFrame, ratings: DataFrame, user_factors: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the id, ``user_source`` and ``features`` of each user with a saved vector or a review.

    The source is 'factors' for a saved vector, 'fold_in' for one fitted to the user's ratings
    of ``products``, and 'average' for the mean saved vector where there are no such ratings.
    """
    folded_in = fold_in(
        join_lookup(ratings, user_factors, USER.id, "left_anti"), products
    )
    sources = {"factors": user_factors, "fold_in": folded_in}
    user_vectors = union_by_name(
        df.select(USER.id, lit(name).alias("user_source"), "features")
        for name, df in sources.items()
    )
    means = (
        user_factors.select(posexplode("features"))
        .groupBy("pos")
        .agg(avg("col").alias("mean"))
    )
    mean_vector = means.agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"]
    ).scalar()
    users = user_vectors.join(
        reviews.select(USER.id).dropna().distinct(), USER.id, "full"
    )
    users = users.fillna("average", ["user_source"]).withColumn(
        "features", coalesce("features", mean_vector)
    )
    return users.filter(array_size("features") > 0)


def hybrid_vectors(reviews: DataFrame, saved_vectors: Vectors) -> Vectors:
    """Extend the saved vectors using review text and ratings, and tag each vector with its source."""
    ratings = create_scratch_table(get_latest_ratings(reviews))
    products = create_scratch_table(
        blend_product_vectors(reviews, ratings, saved_vectors.items)
    )
    return Vectors(
        complete_user_vectors(reviews, ratings, saved_vectors.users, products), products
    )


def hybrid_top_products(
    reviews: DataFrame,
    saved_vectors: Vectors,
    count: int = recommending.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the top ``count`` products each user hasn't reviewed, using both latent factors and text."""
    recommendations = recommending.recommend_products(
        hybrid_vectors(reviews, saved_vectors),
        count,
        seen=reviews.select(*PAIR_KEY).dropna(),
    )
    return recommending.explode_recommendations(recommendations).select(
        USER.id, "rec_rank", ITEM.id, "rating", *SOURCE_COLUMNS
    )


def hybrid_errors(
    reviews: DataFrame, saved_vectors: Vectors, events: DataFrame
) -> DataFrame:
    """Compute RMSE on later events by user and product vector source, with the historical mean score as a baseline."""
    vectors = hybrid_vectors(reviews, saved_vectors)
    mean_score = lit(
        select_complete_ratings(reviews).agg(avg("score")).first()[0]
    ).cast("double")
    users = vectors.users.withColumnRenamed("features", "taste")
    scored = join_lookup(join_lookup(events, users, USER.id), vectors.items, ITEM.id)
    return (
        scored.select(
            *SOURCE_COLUMNS, "score", dot("taste", "features").alias("prediction")
        )
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.count("*").alias("n_events"),
            root_mean_square(prediction_error()).alias("rmse"),
            root_mean_square(prediction_error(mean_score)).alias("rmse_of_mean"),
        )
    )
