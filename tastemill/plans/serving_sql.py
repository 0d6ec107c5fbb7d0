"""DuckDB reference SQL for the exact (non-approximate) queries in ``serving``."""

from tastemill.plans.dataset_sql import (
    EVENTS,
    FILTERED_RATINGS,
    MESSAGES,
    SERVED_TOP_FIVE,
    SERVED_VECTORS,
)

_WHITESPACE_PATTERN = r"[\s\v\p{Z}\x{85}\x{FEFF}]+"

REQUESTS = f"""requests AS (
    SELECT request_id, requested_at, nullif(regexp_replace(typed_id, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '') AS user_id
    FROM lookup_requests
)"""

_NEWEST_FIRST = (
    "ORDER BY epoch_id DESC, written_at DESC, recommendations DESC NULLS LAST"
)

_CURRENT_LISTS = f"""lists AS (
    SELECT * FROM user_recommendations QUALIFY row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}) = 1
)"""

_ENTRIES = """arrays AS (
    SELECT user_id, written_at,
        CASE WHEN try(json_type(recommendations)) = 'ARRAY' THEN try(json_extract(recommendations, '$[*]')) END AS items
    FROM lists
),
stated AS (
    SELECT user_id, written_at, rec_rank::INT AS rec_rank, (entry ->> '$.item_index')::BIGINT AS item_index,
        entry ->> '$.ProductId' AS stated_product, coalesce(entry ->> '$.rating', entry ->> '$.Score')::DOUBLE AS rating
    FROM (SELECT user_id, written_at, unnest(items) AS entry, generate_subscripts(items, 1) AS rec_rank FROM arrays)
),
entries AS (
    SELECT stated.*, CASE WHEN item_index IS NULL THEN stated_product ELSE product_id END AS product_id
    FROM stated LEFT JOIN item_vocab USING (item_index)
)"""

LOOKUP_RESPONSES = f"""
WITH {REQUESTS}, {_CURRENT_LISTS},
answers AS (
    SELECT *, coalesce(try(json_array_length(recommendations)), 0)::INT AS n_entries
    FROM requests LEFT JOIN lists USING (user_id)
)
SELECT request_id, user_id, CASE
    WHEN user_id IS NULL THEN 'invalid_id'
    WHEN epoch_id IS NULL THEN 'not_found'
    WHEN NOT json_valid(recommendations) THEN 'invalid_json'
    WHEN n_entries = 0 THEN 'empty'
    ELSE 'success'
END AS status, n_entries, CASE WHEN n_entries > 0 THEN recommendations END AS recommendations
FROM answers
"""

DISPLAY_CARDS = f"""
WITH {REQUESTS}, {_CURRENT_LISTS}, {_ENTRIES}
SELECT request_id, rec_rank AS card_no, coalesce(item_index::VARCHAR, stated_product) AS product_ref,
    coalesce(rating::VARCHAR::DECIMAL(38, 2)::VARCHAR, 'N/A') AS affinity
FROM requests JOIN entries USING (user_id)
"""

REINDEXED_LISTS = f"""
WITH {FILTERED_RATINGS},
new_vocab AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS index FROM kept GROUP BY product_id
),
stored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM user_recommendations),
lists AS (SELECT row_id AS user_id, written_at, recommendations FROM stored), {_ENTRIES},
translated AS (
    SELECT user_id AS row_id, list(index ORDER BY rec_rank) AS indexes, list(rating ORDER BY rec_rank) AS kept_ratings
    FROM entries JOIN new_vocab USING (product_id) GROUP BY ALL
)
SELECT stored.user_id, epoch_id, stored.written_at,
    CASE WHEN items IS NOT NULL THEN coalesce(indexes, []) END AS item_indexes,
    CASE WHEN items IS NOT NULL THEN coalesce(kept_ratings, []) END AS ratings,
    (len(items) - coalesce(len(indexes), 0))::INT AS n_dropped
FROM stored LEFT JOIN translated USING (row_id) JOIN arrays ON arrays.user_id = row_id
"""

MOST_REQUESTED_LIST = f"""
WITH {REQUESTS}, {_CURRENT_LISTS},
favourite AS (
    SELECT user_id FROM requests WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT user_id, epoch_id IS NOT NULL AS found, epoch_id, recommendations FROM favourite LEFT JOIN lists USING (user_id)
"""

COMPACTED_LISTS = f"""
WITH {_CURRENT_LISTS},
counts AS (SELECT user_id, count(DISTINCT epoch_id) AS n_epochs FROM user_recommendations GROUP BY ALL)
SELECT user_id, epoch_id, written_at, recommendations, n_epochs FROM lists JOIN counts USING (user_id)
"""

CURRENT_AND_PREVIOUS_LISTS = f"""
WITH standing AS (
    SELECT * FROM user_recommendations QUALIFY row_number() OVER (PARTITION BY user_id, epoch_id {_NEWEST_FIRST}) = 1
)
SELECT user_id, epoch_id, recommendations,
    lead(epoch_id) OVER back AS previous_epoch_id, lead(recommendations) OVER back AS previous_recommendations
FROM standing WINDOW back AS (PARTITION BY user_id ORDER BY epoch_id DESC) QUALIFY row_number() OVER back = 1
"""

DATABASE_CONTENT = f"""
WITH {_CURRENT_LISTS},
counts AS (SELECT user_id, count(*) AS n_rows FROM user_recommendations GROUP BY ALL)
SELECT user_id, n_rows, epoch_id, recommendations FROM lists JOIN counts USING (user_id)
"""

CURRENT_ENTRIES = f"""
WITH {_CURRENT_LISTS}, {_ENTRIES}
SELECT user_id, rec_rank, item_index, product_id, rating FROM entries
"""

MISSED_LOOKUPS = f"""
WITH {REQUESTS}, {MESSAGES}, {SERVED_VECTORS}
SELECT request_id, user_id, CASE
    WHEN user_id NOT IN (SELECT user_id FROM served_users) THEN 'unknown'
    WHEN EXISTS (FROM messages WHERE user_id = r.user_id AND received_at <= requested_at) THEN 'pending'
    ELSE 'inactive'
END AS reason, (SELECT min(written_at) FROM user_recommendations WHERE user_id = r.user_id) AS first_written_at
FROM requests AS r
WHERE user_id IS NOT NULL
    AND NOT EXISTS (FROM user_recommendations WHERE user_id = r.user_id AND written_at <= requested_at)
"""

STALE_LISTS = f"""
WITH {_CURRENT_LISTS}, {_ENTRIES}, {SERVED_TOP_FIVE},
stored AS (SELECT user_id, list(product_id ORDER BY rec_rank) AS ids FROM entries WHERE rec_rank <= 5 GROUP BY ALL),
compared AS (
    SELECT user_id, epoch_id, coalesce(ids, []) AS old, coalesce(product_ids, []) AS fresh
    FROM lists SEMI JOIN served_users USING (user_id)
    LEFT JOIN stored USING (user_id) LEFT JOIN served_lists USING (user_id)
)
SELECT user_id, epoch_id, len(list_intersect(fresh, old))::INT AS n_kept, fresh AS product_ids
FROM compared WHERE fresh IS DISTINCT FROM old
"""

PRODUCT_EXPOSURE = f"""
WITH {_CURRENT_LISTS}, {_ENTRIES},
counts AS (
    SELECT product_id, count(DISTINCT user_id) AS n_users, count(*) FILTER (rec_rank = 1) AS n_first
    FROM item_vocab LEFT JOIN entries USING (product_id) GROUP BY ALL
)
SELECT *, n_users / (SELECT greatest(count(DISTINCT user_id), 1) FROM entries) AS user_share FROM counts
"""

PRODUCT_UPTAKE = f"""
WITH lists AS (FROM user_recommendations), {_ENTRIES}, {EVENTS},
offers AS (
    SELECT user_id, product_id, min(written_at) AS offered_at FROM entries WHERE product_id IS NOT NULL GROUP BY ALL
),
outcomes AS (
    SELECT product_id, (
        SELECT max(score) FROM rating_events AS e
        WHERE e.user_id = o.user_id AND e.product_id = o.product_id
            AND received_at > offered_at AND received_at <= offered_at + INTERVAL 7 DAYS
    ) AS best_score
    FROM offers AS o
)
SELECT product_id, count(*) AS n_offered, count(best_score) AS n_taken, count(*) FILTER (best_score >= 4) AS n_liked,
    n_taken / n_offered AS uptake
FROM outcomes GROUP BY product_id
"""
