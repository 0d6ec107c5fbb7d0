"""DuckDB reference SQL for the queries in ``recommending`` that have an exact expected result."""

from tastemill.plans.dataset_sql import (
    MESSAGES,
    PUBLISHED_RECORDS,
    RATING_AND_RANK,
    RATINGS,
    SERVED_TOP_FIVE,
    SERVED_VECTORS,
)
from tastemill.plans.serving_sql import REQUESTS

_SEEN = "seen AS (SELECT user_id, product_id FROM reviews UNION SELECT user_id, product_id FROM messages)"
_NONZERO_PRODUCT_VECTORS = "directed AS (SELECT *, sqrt(list_dot_product(traits, traits)) AS norm FROM served_products WHERE norm > 0)"

ALL_USERS_TOP_FIVE = f"WITH {SERVED_TOP_FIVE} SELECT user_id, rec_rank, item_index, product_id, rating FROM served_top"

ACTIVE_USERS_TOP_FIVE = f"""
WITH {MESSAGES}, {SERVED_TOP_FIVE}
SELECT user_id, rec_rank, item_index, product_id, rating FROM served_top SEMI JOIN messages USING (user_id)
"""

RESPONSES_AFTER_PUBLISHING = f"""
WITH {PUBLISHED_RECORDS}, {SERVED_TOP_FIVE}, {REQUESTS},
results AS (
    SELECT user_id, coalesce(product_ids, []) AS product_ids
    FROM served_users SEMI JOIN published USING (user_id) LEFT JOIN served_lists USING (user_id)
)
SELECT request_id,
    CASE WHEN user_id IS NULL THEN 'invalid_id' WHEN product_ids IS NULL THEN 'not_found' ELSE 'success' END AS status,
    product_ids
FROM requests LEFT JOIN results USING (user_id)
"""

UNRATED_TOP_FIVE = f"""
WITH {MESSAGES}, {SERVED_VECTORS}, {_SEEN},
ranked AS (
    SELECT user_id, product_id, {RATING_AND_RANK}
    FROM (SELECT * FROM served_users, served_products)
    SEMI JOIN messages USING (user_id) ANTI JOIN seen USING (user_id, product_id)
    QUALIFY rec_rank <= 5
)
SELECT user_id, rec_rank, product_id, rating FROM ranked
"""

NEAREST_LIKED_PRODUCTS = f"""
WITH {RATINGS}, {SERVED_VECTORS}, {_NONZERO_PRODUCT_VECTORS},
likes AS (SELECT user_id, directed.* FROM ratings JOIN directed USING (product_id) WHERE score >= 4),
offers AS (SELECT user_id, rec_rank, directed.* FROM ({UNRATED_TOP_FIVE}) JOIN directed USING (product_id))
SELECT user_id, rec_rank, offers.product_id, likes.product_id AS liked_id,
    round(list_dot_product(offers.traits, likes.traits) / (offers.norm * likes.norm), 9) AS similarity
FROM offers JOIN likes USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id, rec_rank ORDER BY similarity DESC, liked_id) = 1
"""

POPULAR_UNSEEN_PRODUCTS = f"""
WITH {MESSAGES}, {RATINGS}, {SERVED_VECTORS}, {_SEEN},
liked AS (SELECT product_id, count(*) AS n_likes FROM ratings WHERE score >= 4 GROUP BY ALL),
unserved AS (SELECT DISTINCT user_id FROM messages ANTI JOIN served_users USING (user_id) WHERE user_id IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_likes DESC, product_id)::INT AS rec_rank,
    product_id, n_likes
FROM (SELECT * FROM unserved, liked) ANTI JOIN seen USING (user_id, product_id)
QUALIFY rec_rank <= 5
"""

TOP_USERS = f"""
WITH {SERVED_VECTORS},
scored AS (SELECT *, list_dot_product(taste, traits) AS rating FROM served_users, served_products)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY rating DESC, user_id)::INT AS user_rank,
    user_id, rating
FROM scored QUALIFY user_rank <= 5
"""

NEAREST_PRODUCTS = f"""
WITH {SERVED_VECTORS}, {_NONZERO_PRODUCT_VECTORS},
pairs AS (
    SELECT a.product_id, b.product_id AS neighbour_id,
        round(list_dot_product(a.traits, b.traits) / (a.norm * b.norm), 9) AS similarity
    FROM directed AS a JOIN directed AS b ON a.product_id <> b.product_id
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id)::INT AS neighbour_rank,
    neighbour_id, similarity
FROM pairs QUALIFY neighbour_rank <= 5
"""
