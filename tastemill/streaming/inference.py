"""Streaming inference: generate recommendations for the users in each micro-batch."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tastemill.functions.numbers import sum_or_zero
from tastemill.model import USER, Model
from tastemill.operators import serving
from tastemill.operators.messages import decode
from tastemill.operators.recommending import NUM_RECOMMENDATIONS
from tastemill.operators.search import build_index
from tastemill.sources.tables import BatchSink
from tastemill.sources.workspace import scratch_scope
from tastemill.streaming.consumer import Consumer
from tastemill.streaming.static import StaticTable

log = logging.getLogger(__name__)

RESULTS = f"{serving.RECOMMENDATIONS_SCHEMA}, n_messages bigint"
BATCH_REPORTS = (
    "batch_id bigint, model string, n_messages bigint, n_without_user bigint, "
    "n_served bigint, n_skipped bigint, inference_seconds double"
)


class _CachedModel:
    """A model with its product index and user vectors cached for reuse across micro-batches."""

    def __init__(self, model: Model):
        vectors = model.vectors()
        self.model = model
        self.products = build_index(vectors.items).hold()
        self.users = StaticTable(vectors.users, USER.id)

    def release(self) -> None:
        self.users.release()
        self.products.release()


class Recommender:
    """Appends one ``RESULTS`` row per micro-batch and user with a vector. Use it as a context manager.

    ``load_model``, usually ``ModelStore.load``, is called at startup and before every batch.
    When it returns a different model, that model is hot-swapped in without restarting the stream.
    ``reports``, if given, receives one ``BATCH_REPORTS`` row per batch.
    """

    def __init__(
        self,
        load_model: Callable[[], Model],
        results: BatchSink,
        reports: BatchSink | None = None,
        n_recommendations: int = NUM_RECOMMENDATIONS,
    ):
        self._current_model = load_model
        self._results = results
        self._reports = reports
        self._list_length = n_recommendations
        self._ready = _CachedModel(load_model())

    def __enter__(self) -> Recommender:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._ready.release()

    def run(self, messages: DataFrame, consumer: Consumer) -> None:
        """Generate recommendations for a stream of rating messages."""
        consumer.run(decode(messages).select(USER.id), self._serve_batch)

    def _serve_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's recommendations. The report is written afterwards so that it doesn't delay them."""
        cached_model = self._newest_model()
        start_time = time.perf_counter()
        with scratch_scope():
            top_k_df = cached_model.products.search(
                _count_messages_per_user(batch_df).join(
                    cached_model.users.rows, USER.id
                ),
                self._list_length,
            )
            self._results.append(
                serving.serialize_lists(top_k_df, batch_id, cached_model.model.name),
                batch_id,
            )
        elapsed_seconds = time.perf_counter() - start_time
        log.info(
            "Batch %d was served by model %s in %.2f seconds",
            batch_id,
            cached_model.model.name,
            elapsed_seconds,
        )
        if self._reports is not None:
            self._reports.append(
                _build_batch_report(batch_df, batch_id, cached_model, elapsed_seconds),
                batch_id,
            )

    def _newest_model(self) -> _CachedModel:
        model = self._current_model()
        if model is not self._ready.model:
            log.info("Switching to model %s", model.name)
            previous_model, self._ready = self._ready, _CachedModel(model)
            previous_model.release()
        return self._ready


def _count_messages_per_user(batch_df: DataFrame) -> DataFrame:
    return batch_df.groupBy(USER.id).count().withColumnRenamed("count", "n_messages")


def _build_batch_report(
    batch_df: DataFrame, batch_id: int, ready: _CachedModel, elapsed_seconds: float
) -> DataFrame:
    """Return a micro-batch's metrics: message counts, users with and without a vector, and inference latency."""
    has_user = col(USER.id).isNotNull()
    has_vector = col("features").isNotNull()
    active_users_df = _count_messages_per_user(batch_df).join(
        ready.users.rows, USER.id, "left"
    )
    return active_users_df.agg(
        lit(batch_id).alias("batch_id"),
        lit(ready.model.name).alias("model"),
        sum_or_zero("n_messages").alias("n_messages"),
        sum_or_zero(when(~has_user, col("n_messages"))).alias("n_without_user"),
        count_if(has_vector).alias("n_served"),
        count_if(has_user & ~has_vector).alias("n_skipped"),
        lit(elapsed_seconds).alias("inference_seconds"),
    )
