"""DuckDB reference SQL for the queries in ``preparation``."""

from tastemill.plans.dataset_sql import COMPLETE_REVIEWS, FILTERED_RATINGS, RATINGS

COMPLETE_RATINGS = (
    f"WITH {COMPLETE_REVIEWS} SELECT user_id, product_id, score, rated_at FROM complete"
)

LATEST_RATINGS = f"""
WITH {RATINGS},
counts AS (SELECT user_id, product_id, count(DISTINCT review_id) AS n_reviews FROM complete GROUP BY ALL)
SELECT * FROM ratings JOIN counts USING (user_id, product_id)
"""

DENSE_RATINGS = f"WITH {FILTERED_RATINGS} SELECT * EXCLUDE (rated_at) FROM kept"

# Recursion continues only if the previous iteration removed rows, so the last iteration is the k-core if it is dense.
K_CORE = f"""
WITH RECURSIVE {RATINGS},
peeled AS (
    SELECT user_id, product_id, score, false AS settled FROM ratings
    UNION ALL
    SELECT user_id, product_id, score, all_dense FROM (
        SELECT *, bool_and(dense) OVER () AS all_dense FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY product_id)) >= 5 AS dense
            FROM peeled WHERE NOT settled
        )
    ) WHERE dense
)
SELECT user_id, product_id, score FROM peeled WHERE settled
"""

THRESHOLD_SWEEP = f"""
WITH {RATINGS},
limits AS (SELECT * FROM unnest([1, 5, 10, 25]) AS u(min_user), unnest([1, 5, 10, 25]) AS p(min_product)),
by_user AS (
    SELECT * FROM limits, ratings QUALIFY count(*) OVER (PARTITION BY min_user, min_product, user_id) >= min_user
),
by_product AS (
    SELECT * FROM by_user QUALIFY count(*) OVER (PARTITION BY min_user, min_product, product_id) >= min_product
)
SELECT min_user, min_product, count(user_id) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products
FROM limits LEFT JOIN by_product USING (min_user, min_product) GROUP BY ALL
"""

_MATRIX_SIZE = "count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products"

FUNNEL = f"""
WITH {FILTERED_RATINGS}
SELECT *, n_rows / nullif(n_users * n_products, 0) AS density FROM (
    SELECT 'raw' AS stage, {_MATRIX_SIZE} FROM reviews
    UNION ALL SELECT 'complete', {_MATRIX_SIZE} FROM complete
    UNION ALL SELECT 'deduplicated', {_MATRIX_SIZE} FROM ratings
    UNION ALL SELECT 'dense_users', {_MATRIX_SIZE} FROM of_dense_users
    UNION ALL SELECT 'dense_products', {_MATRIX_SIZE} FROM kept
)
"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {FILTERED_RATINGS},
edges AS MATERIALIZED (
    SELECT 'u' || user_id AS node, 'p' || product_id AS neighbour FROM kept
    UNION ALL SELECT 'p' || product_id, 'u' || user_id FROM kept
),
reached(node, first_user_id) USING KEY (node) AS (
    SELECT DISTINCT 'u' || user_id, user_id FROM kept
    UNION ALL
    SELECT neighbour, min(changed.first_user_id)
    FROM reached AS changed JOIN edges USING (node) LEFT JOIN recurring.reached AS known ON known.node = neighbour
    WHERE known.node IS NULL OR changed.first_user_id < known.first_user_id
    GROUP BY neighbour
)
SELECT first_user_id, count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
    count(*) AS n_ratings
FROM kept JOIN reached ON node = 'u' || user_id GROUP BY ALL
"""

USER_VOCABULARY = f"""
WITH {FILTERED_RATINGS}
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_index, count(*) AS n_ratings
FROM kept GROUP BY user_id
"""

PRODUCT_VOCABULARY = f"""
WITH {FILTERED_RATINGS}
SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS item_index, count(*) AS n_ratings
FROM kept GROUP BY product_id
"""

INDEXED_REVIEWS = """
SELECT DISTINCT review_id,
    coalesce(u.user_index, (SELECT count(*) FROM user_vocab)) AS user_index,
    coalesce(p.item_index, (SELECT count(*) FROM item_vocab)) AS item_index,
    u.user_index IS NOT NULL AS user_known, p.item_index IS NOT NULL AS product_known
FROM reviews LEFT JOIN user_vocab AS u USING (user_id) LEFT JOIN item_vocab AS p USING (product_id)
"""

EXTENDED_VOCABULARIES = f"""
WITH {FILTERED_RATINGS},
listed AS (
    SELECT 'user' AS side, user_id AS entity_id, user_index AS entity_index FROM user_vocab
    UNION ALL SELECT 'item', product_id, item_index FROM item_vocab
),
rated AS (
    SELECT 'user' AS side, user_id AS entity_id, count(*) AS n FROM kept GROUP BY ALL
    UNION ALL SELECT 'item', product_id, count(*) FROM kept GROUP BY ALL
),
ends AS (SELECT side, max(entity_index) AS last_index FROM listed GROUP BY ALL)
SELECT *, false AS is_new FROM listed
UNION ALL
SELECT side, entity_id,
    coalesce(last_index, -1) + row_number() OVER (PARTITION BY side ORDER BY n DESC, entity_id), true
FROM rated ANTI JOIN listed USING (side, entity_id) LEFT JOIN ends USING (side)
"""
