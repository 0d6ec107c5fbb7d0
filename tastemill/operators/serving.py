"""Serve lookups from the append-only table of recommendation lists."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    desc,
    element_at,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tastemill.functions import json_text, stored_lists
from tastemill.functions.numbers import format_two_decimals
from tastemill.functions.text import WHITE_SPACE, trimmed_id
from tastemill.functions.times import utc_now
from tastemill.model import ITEM, USER
from tastemill.operators.frames import with_column_evaluated_once
from tastemill.operators.skew import join_lookup, top_n_per_group
from tastemill.schemas import STORED_LISTS

# Schema written by this library. Product ids are stored too, because indexes change with every new model.
RECOMMENDATIONS_SCHEMA = f"{STORED_LISTS}, product_ids array<string>, model string"

_RECENCY_COLUMNS = ["epoch_id", "written_at", "recommendations"]


def serialize_lists(lists: DataFrame, epoch_id: int, model: str) -> DataFrame:
    """Replace the ``best`` column of search results with the columns of ``RECOMMENDATIONS_SCHEMA``."""
    best = col("best")
    columns = {
        "epoch_id": lit(epoch_id).cast("bigint"),
        "written_at": utc_now(),
        "recommendations": stored_lists.serialize_entries(best),
        "product_ids": best[ITEM.id],
        "model": lit(model),
    }
    return lists.withColumns(columns).drop("best")


def deserialize_lists(lists: DataFrame) -> DataFrame:
    """Explode ``RECOMMENDATIONS_SCHEMA`` rows to one per user and ``rec_rank``, with model, index, product and rating."""
    entries = explode_list_entries(
        lists.select(USER.id, "model", "product_ids", "recommendations")
    )
    product_id = element_at("product_ids", col("rec_rank")).alias(ITEM.id)
    return entries.select(
        USER.id, "rec_rank", "model", ITEM.index, product_id, "rating"
    )


def _get_recency_columns(lists: DataFrame) -> list[str]:
    """Return the available columns that order rows by recency. External tables may have only ``recommendations``."""
    return [name for name in _RECENCY_COLUMNS if name in lists.columns]


def _latest_row_agg(lists: DataFrame, keys: list[str]) -> Column:
    """Build an aggregate that selects the most recently written row of the latest batch."""
    columns = [
        *_get_recency_columns(lists),
        *(name for name in lists.columns if name not in _RECENCY_COLUMNS),
    ]
    return F.max(struct(*[name for name in columns if name not in keys])).alias(
        "newest"
    )


def get_latest_lists(lists: DataFrame, *aggregations: Column) -> DataFrame:
    """Return each user's latest row, with any ``aggregations`` computed over all of the user's rows.

    The latest row is returned even if its payload is unusable; there is no fallback to a stale list.
    """
    users = lists.groupBy(USER.id).agg(_latest_row_agg(lists, [USER.id]), *aggregations)
    return users.select(USER.id, "newest.*", *users.columns[2:])


def served_users(results: DataFrame) -> DataFrame:
    """Return each user's served message count and current products from the inference stream's results."""
    latest = get_latest_lists(results, F.sum("n_messages").alias("all_messages"))
    return latest.select(
        USER.id, col("all_messages").alias("n_messages"), "product_ids"
    )


def compact(lists: DataFrame) -> DataFrame:
    """Return each user's latest row and the number of batches in which they received a list."""
    return get_latest_lists(
        _deduplicate_batch_lists(lists), count("*").alias("n_epochs")
    )


def last_two_lists(lists: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each user's two latest batches, with ``rank`` 1 and 2."""
    return top_n_per_group(
        _deduplicate_batch_lists(lists), [USER.id], [desc("epoch_id")], 2
    )


def _deduplicate_batch_lists(lists: DataFrame) -> DataFrame:
    dedup_keys = [USER.id, "epoch_id"]
    return (
        lists.groupBy(*dedup_keys)
        .agg(_latest_row_agg(lists, dedup_keys))
        .select(*dedup_keys, "newest.*")
    )


def pivot_current_and_previous(last_two: DataFrame) -> DataFrame:
    """Pivot the output of ``last_two_lists`` to one row per user, with the current and any previous list."""
    version = struct("epoch_id", "recommendations")
    pivoted = last_two.groupBy(USER.id).agg(
        F.max(version).alias("current"),
        when(count("*") > 1, F.min(version)).alias("previous"),
    )
    previous_cols = [
        col("previous")[name].alias(f"previous_{name}")
        for name in ("epoch_id", "recommendations")
    ]
    return pivoted.select(USER.id, "current.*", *previous_cols)


def explode_list_entries(lists: DataFrame) -> DataFrame:
    """Explode each valid list into one row per entry: ``rec_rank``, index, ``stated_product`` and rating."""
    passthrough_cols = [name for name in lists.columns if name != "recommendations"]
    entries = posexplode(stored_lists.parse_entries(col("recommendations"))).alias(
        "position", "entry"
    )
    return lists.select(*passthrough_cols, entries).select(
        *passthrough_cols,
        (col("position") + 1).alias("rec_rank"),
        "entry.item_index",
        col("entry.ProductId").alias("stated_product"),
        coalesce("entry.rating", "entry.Score").alias("rating"),
    )


def with_product_ids(entries: DataFrame, item_vocab: DataFrame) -> DataFrame:
    """Look up each entry's product id by index, falling back to ``stated_product`` only if the index is null."""
    joined = join_lookup(
        entries, item_vocab.select(ITEM.index, ITEM.id), ITEM.index, "left"
    )
    product_id = when(col(ITEM.index).isNull(), col("stated_product")).otherwise(
        col(ITEM.id)
    )
    return joined.withColumn(ITEM.id, product_id).drop("stated_product")


def with_user_id(requests: DataFrame) -> DataFrame:
    """Replace ``typed_id`` with the trimmed ``user_id``, which is null for blank input."""
    return requests.withColumn(USER.id, trimmed_id(col("typed_id"))).drop("typed_id")


def _get_requested_lists(
    requests: DataFrame, lists: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return the latest payload of each requested user, so that only those are parsed, once each."""
    requested = join_lookup(
        lists, requests.select(USER.id).distinct(), USER.id, "left_semi"
    )
    return get_latest_lists(
        requested.select(USER.id, *_get_recency_columns(lists)), *aggregations
    ).drop("epoch_id", "written_at")


def answer_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per request with its ``status`` and, on 'success', the stored payload and its entry count.

    The other statuses are 'invalid_id', 'not_found', 'invalid_json' and 'empty'.
    """
    requests = with_user_id(requests)
    responses = _join_responses(
        requests, _validate_lists(_get_requested_lists(requests, lists))
    ).fillna(0, ["n_entries"])
    return responses.select(
        "request_id", USER.id, "status", "n_entries", "recommendations"
    )


def answer_from_undated_lists(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per request with the user's ``n_rows``, a ``status`` as in ``answer_requests``, and the raw payload.

    Rows with only a user id and payload can't be ordered by recency, so the lexicographically largest payload is served.
    """
    requests = with_user_id(requests)
    selected = _get_requested_lists(requests, lists, count("*").alias("n_rows"))
    responses = _join_responses(
        requests, _validate_lists(selected.selectExpr("*", "recommendations AS text"))
    ).fillna(0, "n_rows")
    return responses.selectExpr(
        "request_id", USER.id, "n_rows", "status", "text AS recommendations"
    )


def _validate_lists(lists: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_entries``, and set invalid or empty payloads to null."""
    payload = col("recommendations")
    has_entries = col("n_entries") > 0
    with_counts = with_column_evaluated_once(
        lists, "n_entries", array_size(stored_lists.parse_entries(payload))
    )
    status = when(has_entries, "success").when(
        payload.isNull() | json_text.is_json(payload), "empty"
    )
    return with_counts.withColumns(
        {
            "status": status.otherwise("invalid_json"),
            "recommendations": when(has_entries, payload),
        }
    )


def lookup_recommended_products(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return one row per request with its ``status`` and ``product_ids``, from ``RECOMMENDATIONS_SCHEMA`` rows."""
    responses = get_latest_lists(recommendations).select(
        USER.id, lit("success").alias("status"), "product_ids"
    )
    return _join_responses(with_user_id(requests), responses).select(
        "request_id", "status", "product_ids"
    )


def _join_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    status = when(col(USER.id).isNull(), "invalid_id").otherwise(
        coalesce("status", lit("not_found"))
    )
    return join_lookup(requests, responses, USER.id, "left").withColumn(
        "status", status
    )


def cards(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one display card per request and entry of the user's latest list."""
    requests = with_user_id(requests)

    def build_card(entry: Column, position: Column) -> Column:
        return struct(
            (position + 1).alias("card_no"),
            coalesce(entry["item_index"].cast("string"), entry["ProductId"]).alias(
                "product_ref"
            ),
            format_two_decimals(coalesce(entry["rating"], entry["Score"])).alias(
                "affinity"
            ),
        )

    entries = stored_lists.parse_entries(col("recommendations"))
    parsed = with_column_evaluated_once(
        _get_requested_lists(requests, lists), "entries", entries
    )
    user_cards = with_column_evaluated_once(
        parsed, "cards", transform("entries", build_card)
    ).select(USER.id, "cards")
    return join_lookup(requests, user_cards, USER.id).select(
        "request_id", inline("cards")
    )


def _validate_user_id(raw_user_id: str | None) -> str:
    user_id = (raw_user_id or "").strip(WHITE_SPACE)
    if not user_id:
        raise ValueError("The user id is empty")
    return user_id


def _get_latest_user_row(lists: DataFrame, user_id: str) -> DataFrame:
    """Return the user's latest row, if any. The id filter is pushed down, and each task returns at most one row."""
    stored_id = col(USER.id)
    # A database may ignore case or trailing spaces in a pushed-down filter, so recheck the match in Spark.
    user_rows = lists.filter(
        (stored_id == user_id) & array_contains(array(stored_id), user_id)
    )
    return user_rows.orderBy(_get_recency_columns(lists), ascending=False).limit(1)


def find_user(lists: DataFrame, raw_user_id: str | None) -> DataFrame:
    """Return a single row with a ``found`` flag and the batch id and payload of the user's latest list."""
    user_id = _validate_user_id(raw_user_id)
    return _get_latest_user_row(lists, user_id).agg(
        lit(user_id).alias(USER.id),
        (count("*") > 0).alias("found"),
        *[F.max(name).alias(name) for name in ("epoch_id", "recommendations")],
    )


def build_response(lists: DataFrame, raw_user_id: str | None) -> dict[str, Any]:
    """Build the API response for one lookup: ``status``, ``user_id`` and the decoded entries as ``data``.

    Entries from ``RECOMMENDATIONS_SCHEMA`` rows also include their ``ProductId``.
    """
    user_id = _validate_user_id(raw_user_id)
    status, data = "not_found", []
    for row in _get_latest_user_row(lists, user_id).collect():
        status, data = _decode_recommendations(row["recommendations"])
        for entry, product_id in zip(data, row.asDict().get("product_ids") or []):
            entry["ProductId"] = product_id
    return {"status": status, "user_id": user_id, "data": data}


def _decode_recommendations(payload: str | None) -> tuple[str, list]:
    try:
        # ``int`` rejects NaN and Infinity, which aren't valid JSON.
        entries = None if payload is None else json.loads(payload, parse_constant=int)
    except ValueError:
        return "invalid_json", []
    return (
        ("success", entries) if entries and isinstance(entries, list) else ("empty", [])
    )


def get_most_requested_user_id(requests: DataFrame) -> str | None:
    counts = with_user_id(requests).dropna(subset=USER.id).groupBy(USER.id).count()
    top_user = counts.orderBy(desc("count"), USER.id).first()
    return top_user[USER.id] if top_user else None
