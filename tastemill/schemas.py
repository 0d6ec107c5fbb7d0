"""Explicit DDL schemas for the stored tables. Schema inference is never used."""

REVIEWS = (
    "review_id bigint, user_id string, product_id string, score float, rated_at bigint, "
    "profile_name string, summary string, review_text string"
)
REVIEW_FILES = "file_name string, delivered_at timestamp_ntz, csv_text string"
RATINGS = "user_id string, product_id string, score float, rated_at bigint"
MESSAGES = "msg_partition bigint, msg_offset bigint, received_at timestamp_ntz, msg_key binary, payload binary"
STORED_LISTS = (
    "user_id string, epoch_id bigint, written_at timestamp_ntz, recommendations string"
)
LOOKUP_REQUESTS = "request_id bigint, requested_at timestamp_ntz, typed_id string"
STAGED_FACTORS = "entity_id string, side string, features array<float>"

MODEL_TABLES = {
    "user_vocab": "user_id string, user_index bigint",
    "item_vocab": "product_id string, item_index bigint",
    "user_factors": "user_index bigint, features array<float>",
    "item_factors": "item_index bigint, features array<float>",
}

INPUT_TABLES = {
    "reviews": REVIEWS,
    "review_files": REVIEW_FILES,
    "rating_messages": MESSAGES,
    "user_recommendations": STORED_LISTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "staged_factors": STAGED_FACTORS,
    **MODEL_TABLES,
}
