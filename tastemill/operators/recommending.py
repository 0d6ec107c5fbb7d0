"""Top-N recommendations: products for users, users for products, similar products and popular products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tastemill.functions.numbers import sum_or_zero, deterministic_uniform
from tastemill.functions.vectors import dot, is_zero, l2_normalize
from tastemill.model import ITEM, USER, Vectors
from tastemill.operators.frames import union_by_name
from tastemill.operators.preparation import is_like
from tastemill.operators.search import build_index, explode_ranked_results
from tastemill.operators.skew import join_lookup, with_row_number, top_n_per_group
from tastemill.sources.workspace import materialize, create_scratch_table
from tastemill.tasks.cells import CosineMetric

NUM_RECOMMENDATIONS = 5

_POSITIONS_PER_PAGE = 4096


def recommend_products(
    vectors: Vectors, count: int = NUM_RECOMMENDATIONS, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user with their top products by predicted rating in ``best``, excluding pairs in ``seen``."""
    return build_index(vectors.items).search(vectors.users, count, seen)


def explode_recommendations(recs: DataFrame) -> DataFrame:
    """Explode recommendations into one row per user and product, with ``rec_rank`` and the predicted ``rating``."""
    return explode_ranked_results(recs, "rec_rank", "rating")


def recommend_users(vectors: Vectors, count: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the top users by predicted rating, one row per product and ``user_rank``."""
    results = build_index(vectors.users).search(
        vectors.items.select(ITEM.id, "features"), count
    )
    return explode_ranked_results(results, "user_rank", "rating")


def find_similar_products(
    products: DataFrame, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the nearest neighbours by cosine similarity, one row per product and ``neighbour_rank``.

    Zero vectors are excluded because their cosine similarity is undefined.
    """
    products = products.filter(~is_zero("features")).select(ITEM.id, "features")
    results = build_index(
        products.withColumnRenamed(ITEM.id, "neighbour_id"), CosineMetric
    ).search(products, count + 1)
    neighbours = F.filter("best", lambda entry: entry["neighbour_id"] != col(ITEM.id))
    return explode_ranked_results(
        results.withColumn("best", F.slice(neighbours, 1, count)),
        "neighbour_rank",
        "similarity",
    )


def explain_recommendations(
    recs: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Find the user's most similar liked product (``liked_id``) for each (user, ``rec_rank``, product) row.

    Recommendations without one are dropped. Each user's few recommendations are collected into one row before
    the join, so cost scales with the number of likes and a very active user's likes can be split across partitions.
    """
    products = products.filter(~is_zero("features")).select(
        ITEM.id, l2_normalize("features").alias("features")
    )
    rec_struct = struct("rec_rank", ITEM.id, "features")
    recs_by_user = (
        join_lookup(recs, products, ITEM.id)
        .groupBy(USER.id)
        .agg(collect_list(rec_struct).alias("offers"))
    )
    likes = ratings.filter(is_like()).select(USER.id, col(ITEM.id).alias("liked_id"))
    likes = join_lookup(likes, products.toDF("liked_id", "liked"), "liked_id")
    candidates = join_lookup(likes, recs_by_user, USER.id).select(
        *likes.columns, inline("offers")
    )
    similarity = F.round(dot("liked", "features"), 9).alias("similarity")
    candidates = candidates.select(USER.id, "rec_rank", ITEM.id, "liked_id", similarity)
    return top_n_per_group(
        candidates, [USER.id, "rec_rank"], [desc("similarity"), "liked_id"], 1
    ).drop("rank")


def recommend_products_approx(
    vectors: Vectors,
    count: int = NUM_RECOMMENDATIONS,
    miss_rate: float = 0.03,
    panel_size: int = 64,
) -> DataFrame:
    """Approximate ``recommend_products`` by searching only the products from ``select_candidate_products``.

    ``miss_rate`` is an approximate upper bound on the fraction of exact recommendations that are missed.
    """
    users = create_scratch_table(vectors.users)
    candidates = select_candidate_products(
        Vectors(users, vectors.items), count, miss_rate, panel_size
    )
    return recommend_products(
        Vectors(users, vectors.items.join(candidates, ITEM.id, "left_semi")), count
    )


def select_candidate_products(
    vectors: Vectors, count: int, miss_rate: float, panel_size: int
) -> DataFrame:
    """Return a small set of candidate product ids that covers nearly all recommendations.

    Candidates are the exact top ``2 * count`` products for a random sample of about ``panel_size`` users.
    A product retrieved for only one sampled user would have been missed for an out-of-sample user, which gives
    a Good-Turing estimate of the miss rate. The sample grows until that estimate plus a margin is within
    ``miss_rate``; no user is searched twice. Each product contributes at most one singleton, so the required
    sample size depends on the diversity of preferences rather than on the number of users.
    """
    index = build_index(vectors.items)
    n_users = vectors.users.count()
    sample_key = deterministic_uniform("panel", USER.id)
    rec_batches, n_sampled = [], 0
    while True:
        user_batch = vectors.users.filter(
            (sample_key * n_users >= n_sampled) & (sample_key * n_users < panel_size)
        )
        rec_batches.append(
            create_scratch_table(
                explode_recommendations(index.search(user_batch, 2 * count)).select(
                    ITEM.id, "rec_rank"
                )
            )
        )
        count_exprs = F.count("*").alias("shown"), count_if(
            col("rec_rank") <= count
        ).alias("top")
        product_counts = union_by_name(rec_batches).groupBy(ITEM.id).agg(*count_exprs)
        n_singletons, n_top_recs = product_counts.agg(
            sum_or_zero(when(col("shown") == 1, col("top"))), sum_or_zero("top")
        ).first()
        if (
            n_singletons + 2 * math.sqrt(n_singletons + 1) <= miss_rate * n_top_recs
            or panel_size >= n_users
        ):
            return product_counts.select(ITEM.id)
        n_sampled, panel_size = panel_size, 3 * panel_size


def recommend_popular_unseen(
    users: DataFrame,
    ratings: DataFrame,
    seen: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the most-liked products each user hasn't seen, one row per user and ``rec_rank``.

    A user who has seen n products only needs the top n + ``count`` of the popularity ranking, so cost
    scales with users plus seen pairs rather than users times products.
    """
    like_counts = (
        ratings.filter(is_like()).groupBy(ITEM.id).agg(F.count("*").alias("n_likes"))
    )
    ranking = with_row_number(like_counts, [desc("n_likes"), ITEM.id], "position")
    users = users.select(USER.id)
    join_keys = [USER.id, "position"]
    seen_positions = materialize(
        join_lookup(join_lookup(seen, users, USER.id, "left_semi"), ranking, ITEM.id)
        .select(*join_keys)
        .distinct()
    )
    last_position = (coalesce("count", lit(0)) + count - 1).alias("last")
    user_limits = users.join(
        seen_positions.groupBy(USER.id).count(), USER.id, "left"
    ).select(USER.id, last_position)
    pages = user_limits.withColumn(
        "page", explode(sequence(lit(0), "last", lit(_POSITIONS_PER_PAGE)))
    )
    page_positions = sequence(
        "page", least("last", col("page") + _POSITIONS_PER_PAGE - 1)
    )
    candidates = pages.repartition(USER.id, "page").select(
        USER.id, explode(page_positions).alias("position")
    )
    top_unseen = top_n_per_group(
        candidates.join(seen_positions, join_keys, "left_anti"),
        [USER.id],
        ["position"],
        count,
        "rec_rank",
    )
    return join_lookup(top_unseen, ranking, "position").select(
        USER.id, "rec_rank", ITEM.id, "n_likes"
    )
