"""Clean, deduplicate, filter and split raw reviews into the rating matrix used for training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tastemill.functions.numbers import SEED, is_finite, deterministic_uniform
from tastemill.model import ITEM, PAIR_KEY, USER
from tastemill.operators.frames import cached, union_by_name
from tastemill.operators.skew import join_lookup
from tastemill.sources.workspace import create_scratch_table

RATING_COLUMNS = [*PAIR_KEY, "score", "rated_at"]
MIN_RATINGS = 5
MIN_LIKE_SCORE = 4
TEST_FRACTION = 0.2
NUM_FOLDS = 3

# Maximum number of small removals that k-core pruning accumulates before checkpointing the ratings.
_MAX_PENDING_REMOVALS = 12
_SMALL_REMOVAL_THRESHOLD = 100_000


def is_complete() -> Column:
    """Check whether a row has a user id, a product id and a finite score."""
    return (
        col("user_id").isNotNull()
        & col("product_id").isNotNull()
        & is_finite(col("score"))
    )


def is_like() -> Column:
    return col("score") >= MIN_LIKE_SCORE


def is_train() -> Column:
    return col("split") == "train"


def select_complete_ratings(reviews: DataFrame) -> DataFrame:
    """Select user, product, score and timestamp from complete rows, keeping duplicates."""
    return reviews.filter(is_complete()).select(*RATING_COLUMNS)


def get_rated_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs from complete rows."""
    return reviews.filter(is_complete()).select(*PAIR_KEY).distinct()


def deduplicate_ratings(
    ratings: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Keep one rating per user-product pair, preferring the latest timestamp (nulls last), then the highest score.

    Remaining ties are resolved by the greatest ``tie_breakers`` values, and those columns are included in the output.
    """
    latest = ratings.groupBy(*PAIR_KEY).agg(
        F.max(struct("rated_at", "score", *tie_breakers)).alias("latest")
    )
    return latest.select(*PAIR_KEY, "latest.*").select(*RATING_COLUMNS, *tie_breakers)


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest complete rating for each user-product pair."""
    return deduplicate_ratings(select_complete_ratings(reviews))


def get_latest_ratings_with_counts(reviews: DataFrame) -> DataFrame:
    """Return each pair's latest complete rating and its number of distinct complete reviews."""
    distinct_reviews = (
        reviews.filter(is_complete()).select("review_id", *RATING_COLUMNS).distinct()
    )
    latest = F.max(struct("rated_at", "score")).alias("latest")
    pairs = distinct_reviews.groupBy(*PAIR_KEY).agg(
        latest, F.count("*").alias("n_reviews")
    )
    return pairs.select(*PAIR_KEY, "latest.score", "latest.rated_at", "n_reviews")


def apply_density_filter(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_product: int = MIN_RATINGS,
) -> DataFrame:
    """Drop users with too few ratings, then products with too few remaining ratings, in one pass each.

    Adds the counts used for filtering, ``user_ratings`` and ``product_ratings``. The product filter can
    push a user below the minimum; ``compute_k_core`` iterates until both minimums hold.
    """
    with cached(ratings):
        user_filtered = create_scratch_table(
            _filter_by_min_count(ratings, USER.id, "user_ratings", min_per_user)
        )
    return _filter_by_min_count(
        user_filtered, ITEM.id, "product_ratings", min_per_product
    )


def _filter_by_min_count(
    ratings: DataFrame, key: str, count: str, min_count: int
) -> DataFrame:
    eligible_keys = (
        ratings.groupBy(key)
        .agg(F.count("*").alias(count))
        .filter(col(count) >= min_count)
    )
    return join_lookup(ratings, eligible_keys, key)


def get_training_ratings(
    reviews: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_product: int = MIN_RATINGS,
) -> DataFrame:
    """Return user, product and score for the latest ratings that pass the density filter."""
    scores = get_latest_ratings(reviews).select(*PAIR_KEY, "score")
    return apply_density_filter(scores, min_per_user, min_per_product).select(
        *PAIR_KEY, "score"
    )


def get_training_pairs(reviews: DataFrame) -> DataFrame:
    """Return the same pairs as ``get_training_ratings``, with ``product_ratings`` and without resolving scores."""
    return apply_density_filter(get_rated_pairs(reviews)).drop("user_ratings")


def compute_k_core(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_product: int = MIN_RATINGS,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and product meets its minimum rating count.

    Alternately prunes sparse users and products until convergence. Later iterations remove few ids,
    so those are filtered out with anti joins during the scan and the ratings are rarely rewritten.
    """
    checkpoint = core = create_scratch_table(ratings)
    pending_removals = defaultdict(list)
    n_pending_ids = 0
    for iteration, (key, min_count) in enumerate(
        cycle([(USER.id, min_per_user), (ITEM.id, min_per_product)]), start=1
    ):
        sparse_ids = create_scratch_table(
            core.groupBy(key).count().filter(col("count") < min_count).select(key)
        )
        n_sparse = sparse_ids.count()
        if n_sparse == 0 and iteration > 1:
            return core
        pending_removals[key].append(sparse_ids)
        core = checkpoint
        n_pending_ids = n_pending_ids + n_sparse
        for join_key, id_dfs in pending_removals.items():
            core = join_lookup(core, union_by_name(id_dfs), join_key, "left_anti")
        if (
            n_pending_ids > _SMALL_REMOVAL_THRESHOLD
            or iteration % _MAX_PENDING_REMOVALS == 0
        ):
            checkpoint = core = create_scratch_table(core)
            pending_removals = defaultdict(list)
            n_pending_ids = 0


def with_split(
    ratings: DataFrame,
    test_fraction: float = TEST_FRACTION,
    n_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') and a cross-validation ``fold`` for training rows.

    Both are derived deterministically from the pair's ids, so assignments are stable across reruns and as data grows.
    """
    is_test = deterministic_uniform("split", *PAIR_KEY, seed=seed) < test_fraction
    fold = (deterministic_uniform("fold", *PAIR_KEY, seed=seed) * n_folds).cast("int")
    return ratings.withColumns(
        {
            "split": when(is_test, "test").otherwise("train"),
            "fold": when(~is_test, fold),
        }
    )
