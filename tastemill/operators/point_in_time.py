"""Point-in-time training features, computed as of just before each rating arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, try_divide

from tastemill.functions.numbers import split_by_magnitude
from tastemill.model import ITEM, PAIR_KEY, USER
from tastemill.operators.frames import union_by_name
from tastemill.operators.preparation import RATING_COLUMNS
from tastemill.operators.skew import (
    join_lookup,
    with_running_aggregate,
    with_running_aggregates,
)
from tastemill.sources.workspace import create_scratch_table

_ARRIVAL_COLUMN = "received_at"
_DELTA_COLUMNS = ("added", "gain", "huge_gain")


def with_point_in_time_profiles(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add the count and mean of the user's and product's latest ratings as of just before each event arrived.

    Features use ``history`` and all events with an earlier ``received_at``. To avoid joining each event to all
    prior rows, every change to a pair's latest rating is computed once, and profiles are running sums of those deltas.
    """
    events = create_scratch_table(events)
    deltas = create_scratch_table(
        _compute_rating_deltas(
            union_by_name([events.select(*RATING_COLUMNS, _ARRIVAL_COLUMN), history])
        )
    )
    for key, entity in ((USER.id, "user"), (ITEM.id, "product")):
        delta_sums = deltas.groupBy(key, _ARRIVAL_COLUMN).agg(
            *[F.sum(name).alias(name) for name in _DELTA_COLUMNS]
        )
        prior_totals = with_running_aggregates(
            delta_sums,
            [key],
            [_ARRIVAL_COLUMN],
            F.sum,
            {f"all_{name}": col(name) for name in _DELTA_COLUMNS},
        )
        profiles = prior_totals.select(
            key,
            _ARRIVAL_COLUMN,
            coalesce("all_added", lit(0)).alias(f"{entity}_ratings"),
            try_divide(col("all_gain") + col("all_huge_gain"), "all_added").alias(
                f"{entity}_mean"
            ),
        )
        events = join_lookup(events, profiles, [key, _ARRIVAL_COLUMN])
    return events


def _compute_rating_deltas(ratings: DataFrame) -> DataFrame:
    """Compute the count delta (``added``) and score delta (``gain``) per pair and arrival time.

    Historical ratings have a null arrival time.
    """
    incoming = col("arriving")
    current = col("current")
    arrivals = ratings.groupBy(*PAIR_KEY, _ARRIVAL_COLUMN).agg(
        F.max(struct("rated_at", "score")).alias("arriving")
    )
    after, before = (
        split_by_magnitude(rating["score"], "gain")
        for rating in (greatest(incoming, current), current)
    )
    score_deltas = [(after[name] - before[name]).alias(name) for name in after]
    with_current = with_running_aggregate(
        arrivals, PAIR_KEY, [_ARRIVAL_COLUMN], F.max, incoming, "current"
    )
    return with_current.select(
        *PAIR_KEY,
        _ARRIVAL_COLUMN,
        current.isNull().cast("int").alias("added"),
        *score_deltas,
    )
