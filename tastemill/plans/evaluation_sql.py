"""DuckDB reference SQL for the queries in ``evaluation``."""

from tastemill.plans.dataset_sql import (
    EVENTS,
    RATINGS,
    SCORED_EVENTS,
    SERVED_TOP_FIVE,
    SERVED_VECTORS,
    STAGED_TOP_FIVE,
    STAGED_VECTORS,
)

PREDICTED_RATINGS = f"""
WITH {RATINGS}, {SERVED_VECTORS}
SELECT user_id, product_id, score, list_dot_product(taste, traits) AS prediction
FROM ratings JOIN served_users USING (user_id) JOIN served_products USING (product_id)
"""

MODEL_ERROR = f"""
WITH {SCORED_EVENTS}
SELECT count(*) AS n_events, count(*) - count(taste) AS n_cold_user, count(taste) - count(miss) AS n_cold_product,
    count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, 1 - rmse / 5 AS estimated_precision
FROM scored_events
"""

CALIBRATION = f"""
WITH {SCORED_EVENTS},
predicted AS (SELECT score, list_dot_product(taste, traits) AS prediction FROM scored_events WHERE miss IS NOT NULL)
SELECT floor(prediction * 2) / 2 + 0 AS band, count(*) AS n_events, avg(prediction) AS mean_prediction,
    avg(score) AS mean_score, avg((score >= 4)::DOUBLE) AS like_share
FROM predicted GROUP BY ALL
"""

BASELINE_ERRORS = f"""
WITH {RATINGS}, {EVENTS},
means AS (
    SELECT score, g, coalesce(product_mean, g) AS p, coalesce(user_mean, g) AS u
    FROM rating_events
    LEFT JOIN (SELECT user_id, avg(score) AS user_mean FROM ratings GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT product_id, avg(score) AS product_mean FROM ratings GROUP BY ALL) USING (product_id),
    (SELECT avg(score) AS g FROM ratings)
)
SELECT 'global' AS baseline, count(*) AS n_events, sqrt(avg((g - score) ** 2)) AS rmse FROM means
UNION ALL SELECT 'product', count(*), sqrt(avg((p - score) ** 2)) FROM means
UNION ALL SELECT 'user', count(*), sqrt(avg((u - score) ** 2)) FROM means
UNION ALL SELECT 'additive', count(*), sqrt(avg((p + u - g - score) ** 2)) FROM means
"""

_HISTORY_SIZE_BUCKET = (
    "list_max(list_filter([0, 1, 5, 20, 100], lambda start: start <= count(*)))"
)

ERROR_BY_HISTORY = f"""
WITH {RATINGS}, {SCORED_EVENTS}
SELECT coalesce(u.band, 0) AS user_band, coalesce(p.band, 0) AS product_band,
    count(*) AS n_events, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse
FROM scored_events
LEFT JOIN (SELECT user_id, {_HISTORY_SIZE_BUCKET} AS band FROM ratings GROUP BY user_id) AS u USING (user_id)
LEFT JOIN (SELECT product_id, {_HISTORY_SIZE_BUCKET} AS band FROM ratings GROUP BY product_id) AS p USING (product_id)
GROUP BY ALL
"""

RANKING_METRICS = f"""
WITH {EVENTS}, {SERVED_TOP_FIVE},
per_user AS (
    SELECT count(*) AS likes, count(rec_rank) AS hits, coalesce(sum(1 / log2(rec_rank + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, product_id FROM rating_events WHERE score >= 4)
    SEMI JOIN served_users USING (user_id) LEFT JOIN served_top USING (user_id, product_id)
    GROUP BY user_id
)
SELECT count(*) AS n_users, avg(hits / 5) AS precision_at_5, avg(hits / likes) AS recall_at_5,
    avg((hits > 0)::INT) AS hit_rate,
    avg(gain / list_sum(list_transform(range(least(5, likes)), lambda place: 1 / log2(place + 2)))) AS ndcg_at_5
FROM per_user
"""

MODEL_COMPARISON = f"""
WITH {SCORED_EVENTS}, {STAGED_VECTORS},
misses AS (
    SELECT miss AS old_miss, list_dot_product(u.taste, p.traits) - score AS new_miss
    FROM scored_events LEFT JOIN staged_users AS u USING (user_id) LEFT JOIN staged_products AS p USING (product_id)
),
figures AS (
    SELECT count(old_miss) AS n_old, count(new_miss) AS n_new, count(old_miss + new_miss) AS n_common,
        sqrt(avg(old_miss ** 2) FILTER (new_miss IS NOT NULL)) AS old_rmse,
        sqrt(avg(new_miss ** 2) FILTER (old_miss IS NOT NULL)) AS new_rmse,
        coalesce(new_rmse < old_rmse, false) AS promoted
    FROM misses
)
SELECT 'served' AS model, n_old AS n_scorable, n_common, old_rmse AS rmse, NOT promoted AS chosen FROM figures
UNION ALL SELECT 'staged', n_new, n_common, new_rmse, promoted FROM figures
"""

LIST_CHANGES = f"""
WITH {SERVED_TOP_FIVE}, {STAGED_TOP_FIVE},
both_lists AS (
    SELECT user_id, coalesce(served_lists.product_ids, []) AS was, coalesce(staged_lists.product_ids, []) AS will_be
    FROM served_users JOIN staged_users USING (user_id)
    LEFT JOIN served_lists USING (user_id) LEFT JOIN staged_lists USING (user_id)
)
SELECT user_id, len(list_intersect(was, will_be))::INT AS n_common, coalesce(was[1] = will_be[1], false) AS same_first,
    list_filter(will_be, lambda product: NOT list_contains(was, product)) AS added
FROM both_lists
"""

DAILY_ERRORS = f"""
WITH {SCORED_EVENTS}
SELECT received_at::DATE AS received_day, count(*) AS n_events, count(miss) AS n_scored,
    sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error, coalesce(rmse > 0.90, false) AS drifted
FROM scored_events GROUP BY received_day
"""

_STAR = "least(5, greatest(1, floor(score::DOUBLE + 0.5)))"

DAILY_SCORE_DRIFT = f"""
WITH {RATINGS}, {EVENTS},
stars AS (
    SELECT star, ((SELECT count(*) FROM ratings WHERE {_STAR} = star) + 1) / ((SELECT count(*) FROM ratings) + 5) AS b
    FROM range(1, 6) AS five(star)
),
shares AS (
    SELECT received_at::DATE AS received_day, star, b, count(*) AS n_events, avg(score) AS mean_score,
        (count(*) FILTER ({_STAR} = star) + 1) / (count(*) + 5) AS a
    FROM rating_events, stars GROUP BY received_day, star, b
)
SELECT received_day, max(n_events) AS n_events, max(mean_score) AS mean_score, sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY received_day
"""
