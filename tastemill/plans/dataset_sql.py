"""Common table expressions over the input tables, shared by the statements in the other ``_sql`` modules."""

COMPLETE_REVIEWS = """complete AS (
    SELECT * FROM reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)
)"""

IS_LATEST = "row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC NULLS LAST, score DESC) = 1"

RATINGS = f"""{COMPLETE_REVIEWS},
ratings AS (SELECT user_id, product_id, score, rated_at FROM complete QUALIFY {IS_LATEST})"""

FILTERED_RATINGS = f"""{RATINGS},
of_dense_users AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_ratings FROM ratings QUALIFY user_ratings >= 5
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_ratings FROM of_dense_users
    QUALIFY product_ratings >= 5
)"""

MESSAGES = """payload_texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS text FROM rating_messages),
payloads AS (
    SELECT * EXCLUDE (text), CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM payload_texts
),
messages AS MATERIALIZED (
    SELECT * EXCLUDE (body), body IS NOT NULL AS well_formed,
        CASE WHEN json_type(body, '$.UserId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN body ->> '$.UserId' END AS user_id,
        CASE WHEN json_type(body, '$.ProductId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN body ->> '$.ProductId' END AS product_id,
        CASE WHEN json_type(body, '$.Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.Score' AS FLOAT) END AS score,
        CASE WHEN json_type(body, '$.Time') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.Time' AS BIGINT) END AS rated_at
    FROM payloads
)"""

EVENTS = f"""{MESSAGES},
rating_events AS (SELECT * FROM messages WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score))"""

CSV_RECORDS = r"""file_records AS (
    SELECT file_name, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM review_files
),
csv_records AS (
    SELECT file_name, record_no, list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM (SELECT file_name, unnest(texts) AS record, generate_subscripts(texts, 1) - 1 AS record_no FROM file_records)
),
headers AS (SELECT file_name, fields AS names FROM csv_records WHERE record_no = 0)"""

TYPED_RECORDS = rf"""{CSV_RECORDS},
typed_records AS MATERIALIZED (
    SELECT file_name, record_no, len(fields) = len(names) AS fits,
        nullif(fields[list_position(names, 'UserId')], '') AS user_id,
        nullif(fields[list_position(names, 'ProductId')], '') AS product_id,
        list_filter([try_cast(
            regexp_extract(fields[list_position(names, 'Score')], '^ *([-+.\deE]+) *$', 1) AS FLOAT
        )], lambda number: isfinite(number))[1] AS score,
        try_cast(regexp_extract(fields[list_position(names, 'Time')], '^ *([-+]?\d+) *$', 1) AS BIGINT) AS rated_at,
        nullif(fields[list_position(names, 'ProfileName')], '') AS profile_name,
        nullif(fields[list_position(names, 'Summary')], '') AS summary,
        nullif(fields[list_position(names, 'Text')], '') AS review_text
    FROM csv_records JOIN headers USING (file_name)
    WHERE record_no > 0 AND list_has_all(names, ['UserId', 'ProductId', 'Score', 'Time'])
)"""

PUBLISHED_RECORDS = f"""{TYPED_RECORDS},
published AS (
    SELECT user_id, product_id, score, rated_at FROM typed_records
    WHERE fits AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND rated_at IS NOT NULL
)"""

SERVED_VECTORS = """served_users AS (
    SELECT user_id, features::DOUBLE[] AS taste FROM user_vocab JOIN user_factors USING (user_index)
),
served_products AS (
    SELECT product_id, item_index, features::DOUBLE[] AS traits FROM item_vocab JOIN item_factors USING (item_index)
)"""

STAGED_VECTORS = """staged_users AS (
    SELECT entity_id AS user_id, features::DOUBLE[] AS taste FROM staged_factors WHERE side = 'user'
),
staged_products AS (
    SELECT entity_id AS product_id, features::DOUBLE[] AS traits FROM staged_factors WHERE side = 'item'
)"""

RATING_AND_RANK = """list_dot_product(taste, traits) AS rating,
        row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(taste, traits) DESC, product_id)::INT
            AS rec_rank"""

SERVED_TOP_FIVE = f"""{SERVED_VECTORS},
served_top AS (
    SELECT user_id, item_index, product_id, {RATING_AND_RANK} FROM served_users, served_products QUALIFY rec_rank <= 5
),
served_lists AS (SELECT user_id, list(product_id ORDER BY rec_rank) AS product_ids FROM served_top GROUP BY ALL)"""

STAGED_TOP_FIVE = f"""{STAGED_VECTORS},
staged_top AS (SELECT user_id, product_id, {RATING_AND_RANK} FROM staged_users, staged_products QUALIFY rec_rank <= 5),
staged_lists AS (SELECT user_id, list(product_id ORDER BY rec_rank) AS product_ids FROM staged_top GROUP BY ALL)"""

SCORED_EVENTS = f"""{EVENTS}, {SERVED_VECTORS},
scored_events AS (
    SELECT *, list_dot_product(taste, traits) - score AS miss
    FROM rating_events LEFT JOIN served_users USING (user_id) LEFT JOIN served_products USING (product_id)
)"""
