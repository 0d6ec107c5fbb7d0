"""DuckDB reference SQL for the queries in ``ingestion``."""

from tastemill.plans.dataset_sql import (
    COMPLETE_REVIEWS,
    CSV_RECORDS,
    EVENTS,
    IS_LATEST,
    MESSAGES,
    PUBLISHED_RECORDS,
    TYPED_RECORDS,
)

FILE_COLUMNS = f"""
WITH {CSV_RECORDS},
found AS (SELECT file_name, coalesce(names, []) AS names FROM review_files LEFT JOIN headers USING (file_name)),
checked AS (
    SELECT *, list_filter(['UserId', 'ProductId', 'Score', 'Time'], lambda name: NOT list_contains(names, name)) AS gaps
    FROM found
)
SELECT file_name, len(gaps) = 0 AS accepted, names AS found_columns, gaps AS missing_columns FROM checked
"""

INGESTED_REVIEWS = f"WITH {TYPED_RECORDS} SELECT * EXCLUDE (record_no, fits) FROM typed_records WHERE fits"

REJECTED_RECORDS = f"""
WITH {TYPED_RECORDS}
SELECT file_name, record_no, CASE
    WHEN NOT fits THEN 'field_count'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN product_id IS NULL THEN 'no_product'
    WHEN score IS NULL THEN 'bad_score'
    WHEN rated_at IS NULL THEN 'bad_time'
END AS reason
FROM typed_records WHERE reason IS NOT NULL
"""

PUBLISHED_EVENTS = (
    f"WITH {PUBLISHED_RECORDS} SELECT user_id AS msg_key, * FROM published"
)

REPLAYED_HISTORY = f"""
WITH {COMPLETE_REVIEWS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, review_id) AS seq_no,
    product_id, score, rated_at
FROM (SELECT DISTINCT * FROM complete WHERE rated_at IS NOT NULL)
"""

DECODED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, well_formed, user_id, product_id, score, rated_at FROM messages
"""

QUARANTINED_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN user_id IS NULL THEN 'no_user'
    WHEN product_id IS NULL THEN 'no_product'
    WHEN score IS NULL OR NOT isfinite(score) THEN 'bad_score'
    WHEN rated_at IS NULL THEN 'bad_time'
END AS reason, octet_length(payload)::INT AS payload_bytes
FROM messages WHERE reason IS NOT NULL
"""

PARTITION_AUDIT = f"""
WITH {MESSAGES},
compared AS (
    SELECT *, max(rated_at) OVER (PARTITION BY msg_partition, user_id ORDER BY msg_offset) AS latest_so_far
    FROM messages
)
SELECT msg_partition, count(*) AS n_messages,
    max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing_offsets,
    count(*) - count(msg_key) AS n_keyless,
    count(user_id) FILTER (rated_at < latest_so_far) AS n_out_of_order
FROM compared GROUP BY ALL
"""

CURRENT_FILE_RATINGS = f"""
WITH {TYPED_RECORDS}
SELECT user_id, product_id, score, rated_at FROM typed_records
WHERE fits AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
QUALIFY {IS_LATEST}
"""

MERGED_RATINGS = f"""
WITH {COMPLETE_REVIEWS}, {EVENTS}
SELECT * FROM (
    SELECT user_id, product_id, score, rated_at, 'history' AS origin FROM complete
    UNION ALL SELECT user_id, product_id, score, rated_at, 'stream' FROM rating_events
)
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC NULLS LAST, score DESC, origin) = 1
"""
