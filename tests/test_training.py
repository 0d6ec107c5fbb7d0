import numpy as np
import pytest
from tastemill.model import AlsSettings
from tastemill.operators.preparation import get_training_ratings, with_split
from tastemill.plans import preparation
from tastemill.plans.dataset import Dataset
from tests.support import (
    assert_same_rows,
    load_filtered_ratings,
    solve_ridge,
    rmse,
    select,
    served_vectors,
)

QUICK_GRID = [AlsSettings(2, 0.1, 3), AlsSettings(2, 5.0, 3)]


def check_predictions_and_get_rmse(rows):
    """Assert that a row has a prediction if and only if its user and product appear in the train split.

    Return the model's train and test RMSE, and the test RMSE of a baseline that predicts the train mean.
    """
    train = [row for row in rows if row.split == "train"]
    train_users = {row.user_id for row in train}
    train_products = {row.product_id for row in train}
    for row in rows:
        assert (row.prediction is not None) == (
            row.user_id in train_users and row.product_id in train_products
        )
    test = [row for row in rows if row.split == "test" and row.prediction is not None]
    train_mean = np.mean([row.score for row in train])
    model_rmses = [
        rmse(row.prediction - row.score for row in split_rows)
        for split_rows in (train, test)
    ]
    return model_rmses, rmse(train_mean - row.score for row in test)


def test_split_proportions_hold_overall_and_for_hot_keys(spark, sample_dir):
    ratings = preparation.split_ratings_and_folds(spark, sample_dir).toPandas()
    assert_same_rows(
        ratings[["user_id", "product_id", "score"]].itertuples(index=False),
        load_filtered_ratings(sample_dir),
    )
    hot_key_groups = [
        ratings[ratings[key] == ratings[key].mode()[0]]
        for key in ("user_id", "product_id")
    ]
    for group in (ratings, *hot_key_groups):
        assert (
            abs((group.split == "test").sum() - 0.2 * len(group))
            <= 2 * len(group) ** 0.5
        )
    assert (ratings.fold.isna() == (ratings.split == "test")).all()
    fold_counts = ratings.fold.value_counts()
    assert sorted(fold_counts.index) == [0, 1, 2]
    assert (
        abs(fold_counts - fold_counts.sum() / 3) <= 2 * fold_counts.sum() ** 0.5
    ).all()


def test_split_ignores_row_order_and_duplicates(spark, odd_dir):
    reviews = Dataset(spark, odd_dir).reviews()
    shuffled = reviews.union(reviews).repartition(5)
    assert_same_rows(
        with_split(get_training_ratings(shuffled)).collect(),
        with_split(get_training_ratings(reviews)).collect(),
    )


def reference_fit_als(ratings, item_factors, settings):
    for _ in range(settings.iterations):
        user_factors = solve_ridge(ratings, item_factors, settings.reg_param)
        item_factors = solve_ridge(
            [(p, u, score) for u, p, score in ratings], user_factors, settings.reg_param
        )
    return user_factors, item_factors


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(reg_param=0)
