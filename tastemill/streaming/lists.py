"""Streaming jobs that write recommendation lists to the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.model import USER
from tastemill.operators import serving
from tastemill.schemas import STORED_LISTS
from tastemill.sources.tables import BatchTable
from tastemill.streaming.consumer import Consumer


def maintain_serving_table(
    recommendations: DataFrame, base_dir: str, consumer: Consumer
) -> DataFrame:
    """Upsert recommendations into the ``serving`` table and return each user's current and previous list."""
    table = BatchTable(
        recommendations.sparkSession,
        f"{base_dir}/serving",
        STORED_LISTS,
        serving.last_two_lists,
        [USER.id],
    )
    consumer.run(recommendations, table.append)
    return serving.pivot_current_and_previous(table.read())
