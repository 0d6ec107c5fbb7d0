"""Serialize and parse recommendation lists, which are stored as JSON arrays in rank order.

Each entry has ``item_index`` and ``rating``. Lists from other writers may have ``ProductId`` and
``Score`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, to_json

from tastemill.functions import json_text

_ENTRIES_SCHEMA = "array<struct<item_index: bigint, rating: double, ProductId: string, Score: double>>"


def serialize_entries(top_items: Column) -> Column:
    """Serialize a top-k search result as a JSON array."""
    return to_json(
        arrays_zip(
            top_items["item_index"].alias("item_index"),
            top_items["score"].alias("rating"),
        )
    )


def parse_entries(text: Column) -> Column:
    """Parse the entries of a stored list, returning null unless the text is a valid JSON array."""
    return json_text.parse_strictly(text, _ENTRIES_SCHEMA)
