"""DuckDB reference SQL for the exact queries in ``activity``."""

from tastemill.plans.dataset_sql import EVENTS, MESSAGES

ACTIVE_USERS = f"""
WITH {MESSAGES}
SELECT user_id, count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM messages WHERE user_id IS NOT NULL GROUP BY ALL
"""

UNSERVABLE_USERS = f"""
WITH {MESSAGES}
SELECT user_id, CASE WHEN user_index IS NULL THEN 'unseen' ELSE 'no_factors' END AS reason, count(*) AS n_messages
FROM messages LEFT JOIN user_vocab USING (user_id) ANTI JOIN user_factors USING (user_index)
WHERE user_id IS NOT NULL GROUP BY ALL
"""

TRENDING_PRODUCTS = f"""
WITH {EVENTS},
liked AS (
    SELECT rated_at // 86400 * 86400 AS day_start, product_id, count(DISTINCT user_id) AS n_users
    FROM rating_events WHERE score >= 4 AND rated_at >= 0 GROUP BY ALL
)
SELECT day_start, row_number() OVER (PARTITION BY day_start ORDER BY n_users DESC, product_id)::INT AS product_rank,
    product_id, n_users
FROM liked QUALIFY product_rank <= 5
"""
