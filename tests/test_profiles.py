from datetime import datetime

from tastemill.operators import point_in_time, profiles
from tastemill.schemas import RATINGS


def test_replacing_extreme_score_does_not_lose_precision(spark):
    history_df = spark.createDataFrame(
        [("u", "a", 4.0, 1), ("u", "b", 3e38, 1)], RATINGS
    )
    events = [
        ("u", "b", 2.0, 2, datetime(2025, 1, 1)),
        ("u", "c", 5.0, None, datetime(2025, 1, 2)),
    ]
    events_df = spark.createDataFrame(events, f"{RATINGS}, received_at timestamp_ntz")
    latest = (
        point_in_time.with_point_in_time_profiles(events_df, history_df)
        .filter("product_id = 'c'")
        .first()
    )
    assert (
        latest.user_ratings,
        latest.user_mean,
        latest.product_ratings,
        latest.product_mean,
    ) == (2, 3.0, 0, None)

    initial_df = profiles.merge_user_aggregates(profiles.to_user_aggregates(history_df))
    deltas_df = profiles.to_user_aggregates(events_df).union(
        profiles.to_user_aggregates(history_df.filter("product_id = 'b'"), -1)
    )
    (profile,) = profiles.build_user_profiles(
        profiles.merge_user_aggregates(initial_df.union(deltas_df))
    ).collect()
    assert profile == ("u", 3, 11 / 3, 2, ["b", "a", "c"])
