"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tastemill.plans import preparation, serving
from tastemill.plans.dataset_sql import MESSAGES, RATINGS
from tests.support import select


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_activity_quantiles(spark, data_dir):
    rows = preparation.activity_quantiles(spark, data_dir).collect()
    for side, key in (("user", "user_id"), ("item", "product_id")):
        counts = sorted(
            n
            for (n,) in select(
                data_dir, f"WITH {RATINGS} SELECT count(*) FROM ratings GROUP BY {key}"
            )
        )
        side_rows = sorted(row for row in rows if row.side == side)
        assert [row.pct for row in side_rows] == (
            [25, 50, 75, 90, 99] if counts else []
        )
        for row in side_rows:
            assert row.n_entities == len(counts)
            assert_approx_quantile(row.n_ratings, counts, row.pct / 100, 0.001)


def test_serving_delay_quantiles(spark, data_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sql = f"""WITH {MESSAGES}
        SELECT received_at::DATE, count(*), list((epoch_us(written_at) - epoch_us(received_at)) / 1e6)
        FROM messages AS m
        ASOF LEFT JOIN user_recommendations AS r ON m.user_id = r.user_id AND received_at <= written_at
        WHERE m.user_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    rows = sorted(serving.serving_delay_quantiles(spark, data_dir).collect())
    for row, (day, n_messages, raw_delays) in zip(
        rows, select(data_dir, sql), strict=True
    ):
        delays = sorted(delay for delay in raw_delays if delay is not None)
        assert row[:3] == (day, n_messages, len(delays))
        if delays:
            assert row.max_seconds == delays[-1]
            assert_approx_quantile(row.p50_seconds, delays, 0.5, 0.001)
            assert_approx_quantile(row.p99_seconds, delays, 0.99, 0.001)
        else:
            assert row[3:] == (None, None, None)


def assert_daily_reach(rows, data_dir):
    sql = f"""WITH {MESSAGES},
        days AS (
            SELECT received_at::DATE AS day, count(*), count(DISTINCT user_id), count(DISTINCT product_id)
            FROM messages GROUP BY 1
        )
        SELECT *, (SELECT count(DISTINCT user_id) FROM messages WHERE received_at::DATE <= day) FROM days ORDER BY 1"""
    for row, exact_row in zip(sorted(rows), select(data_dir, sql), strict=True):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.03)
