"""Publish ratings to the topic, either from review exports or by replaying the review history.

Both jobs record their progress after each successful publish, so a rerun resumes where the last run stopped.
Delivery is at least once: a batch is resent only if the job is interrupted before recording it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tastemill.operators import messages, review_records
from tastemill.operators.preparation import RATING_COLUMNS, is_complete
from tastemill.operators.skew import join_lookup, with_row_number
from tastemill.session import run_concurrently
from tastemill.sources.review_files import CsvFiles
from tastemill.sources.tables import SnapshotTable
from tastemill.sources.topics import Topic
from tastemill.sources.workspace import create_scratch_table

log = logging.getLogger(__name__)

REPLAY_SLICES = 3
# Within a slice, one producer sends all of a user's messages to preserve their order. This limit bounds its load.
MAX_SLICE_ROWS = 5_000_000

_REPLAY_ORDER = ["rated_at", "review_id"]


def publish_files(files: CsvFiles, topic: Topic, output_dir: str) -> None:
    """Publish the valid records, keyed by user, from files not yet listed in the ``published_files`` table.

    That table is stored in ``output_dir``, alongside ``refused_files`` and ``rejected_records``, which list the
    rejected input with reasons. Those two are written first, so nothing is published if writing them fails.
    """
    spark = files.records.sparkSession
    validated = create_scratch_table(review_records.validate_records(files.records))
    reject_tables = {
        "refused_files": review_records.refused_files(files.headers),
        "rejected_records": review_records.rejected_records(validated),
    }

    def write_reject_table(name: str) -> None:
        count = (
            SnapshotTable(spark, f"{output_dir}/{name}")
            .replace(reject_tables[name])
            .count()
        )
        log.info("The table %s in %s lists %d", name, output_dir, count)

    run_concurrently(spark, write_reject_table, reject_tables)
    published = SnapshotTable(spark, f"{output_dir}/published_files")
    pending = validated.filter(col("reason").isNull())
    file_names = validated.select("file_name")
    if published.exists():
        pending = join_lookup(pending, published.read(), "file_name", "left_anti")
        file_names = file_names.union(published.read())
    topic.publish(messages.encode(pending))
    published.replace(file_names.distinct())


def replay_history(
    reviews: DataFrame,
    topic: Topic,
    slices: int = REPLAY_SLICES,
    progress_folder: str | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> Iterator[int]:
    """Publish each complete, timestamped review once, by time and review id, in at least ``slices`` equal slices.

    Yields the message count after each slice so that the caller can throttle the replay by pausing or letting a
    consumer catch up. The last published review is checkpointed in ``progress_folder``, and a rerun resumes after it.
    """
    valid_reviews = reviews.filter(is_complete() & col("rated_at").isNotNull()).select(
        "review_id", *RATING_COLUMNS
    )
    progress = (
        SnapshotTable(reviews.sparkSession, progress_folder)
        if progress_folder
        else None
    )
    if progress and progress.exists():
        last_published_key = [
            lit(value).cast("bigint").alias(name)
            for name, value in progress.read().first().asDict().items()
        ]
        valid_reviews = valid_reviews.filter(
            struct(*_REPLAY_ORDER) > struct(*last_published_key)
        )
    # Materialize in sorted order so that each slice scans only its own range of the table.
    sorted_reviews = create_scratch_table(
        with_row_number(valid_reviews.distinct(), _REPLAY_ORDER, "position")
    )
    n_reviews = sorted_reviews.count()
    position = col("position")
    slice_size = max(1, min(max_slice_rows, math.ceil(n_reviews / slices)))
    for start in range(0, n_reviews, slice_size):
        end = min(start + slice_size, n_reviews)
        slice_df = sorted_reviews.filter(position.between(start, end - 1))
        topic.publish(messages.encode(slice_df, (position - start).alias("position")))
        if progress:
            progress.replace(
                sorted_reviews.filter(position == end - 1).select(*_REPLAY_ORDER)
            )
        yield end - start
