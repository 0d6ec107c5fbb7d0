"""DuckDB reference SQL for the queries in ``features`` that have an exact expected result."""

from tastemill.plans.dataset_sql import COMPLETE_REVIEWS, EVENTS, IS_LATEST, RATINGS

PRODUCT_PROFILES = f"""
WITH {RATINGS}
SELECT product_id, count(*) AS n_ratings, count(*) FILTER (score >= 4) AS n_likes, avg(score) AS mean_score,
    stddev_pop(score) AS score_stddev, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY ALL
"""

POINT_IN_TIME_PROFILES = f"""
WITH {COMPLETE_REVIEWS}, {EVENTS},
pooled AS (
    SELECT user_id, product_id, score, rated_at, NULL AS received_at FROM complete
    UNION ALL SELECT user_id, product_id, score, rated_at, received_at FROM rating_events
),
related AS (
    SELECT msg_partition, msg_offset, e.received_at AS now, true AS of_user, p.*
    FROM rating_events e JOIN pooled p ON e.user_id = p.user_id
    UNION ALL SELECT msg_partition, msg_offset, e.received_at, false, p.*
    FROM rating_events e JOIN pooled p ON e.product_id = p.product_id
),
past AS (
    SELECT msg_partition, msg_offset, of_user, score AS earlier FROM related
    WHERE received_at IS NULL OR received_at < now
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, of_user, user_id, product_id
        ORDER BY rated_at DESC NULLS LAST, score DESC
    ) = 1
)
SELECT msg_partition, msg_offset, user_id, product_id, score,
    count(*) FILTER (of_user) AS user_ratings, avg(earlier) FILTER (of_user) AS user_mean,
    count(*) FILTER (NOT of_user) AS product_ratings, avg(earlier) FILTER (NOT of_user) AS product_mean
FROM rating_events LEFT JOIN past USING (msg_partition, msg_offset) GROUP BY ALL
"""

USER_PROFILES = f"""
WITH {COMPLETE_REVIEWS}, {EVENTS},
pooled AS (
    SELECT * FROM (
        SELECT user_id, product_id, score, rated_at FROM complete
        UNION ALL SELECT user_id, product_id, score, rated_at FROM rating_events
    ) QUALIFY {IS_LATEST}
)
SELECT user_id, count(*) AS n_products, avg(score) AS mean_score, max(rated_at) AS last_rated_at,
    list(product_id ORDER BY rated_at DESC NULLS LAST, product_id)[:5] AS recent_products
FROM pooled GROUP BY ALL
"""

TOP_TERMS = r"""
WITH occurrences AS (
    SELECT product_id, unnest(regexp_extract_all(replace(review_text, '<br />', ' '), '\p{L}+')) AS word
    FROM (SELECT DISTINCT * FROM reviews WHERE product_id IS NOT NULL)
),
counts AS (SELECT product_id, lower(word) AS term, count(*) AS term_count FROM occurrences GROUP BY ALL),
weights AS (
    SELECT *,
        term_count * ln((SELECT count(DISTINCT product_id) FROM counts) / count(*) OVER (PARTITION BY term)) AS weight
    FROM counts
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(weight, 9) DESC, term)::INT AS term_rank,
    term, term_count, weight
FROM weights QUALIFY term_rank <= 10
"""
