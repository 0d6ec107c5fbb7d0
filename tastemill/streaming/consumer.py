"""Run a streaming query with exclusive access to its checkpoint."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.locations import Location, ManagedLocation

LEASE_SECONDS = 120


class CheckpointInUse(RuntimeError):
    """Raised when another stream holds a lease on the checkpoint."""


@dataclass(frozen=True)
class Consumer:
    """The checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, the query processes all available input and terminates. With one, such as
    '2 seconds', it runs on a processing-time trigger until it is stopped.
    """

    checkpoint: str
    interval: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its batch ID. Failures propagate to the caller."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with sole_use(stream_df.sparkSession, self.checkpoint):
            query = writer.foreachBatch(write_batch).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


@contextmanager
def sole_use(
    spark: SparkSession, checkpoint: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on a checkpoint, or raise ``CheckpointInUse`` if any process already has one.

    The lease is a file renewed by a heartbeat thread, so it expires if the run crashes. It is written
    before checking for other leases, so two runs that start concurrently can't both proceed.
    """
    lease_dir = Location(spark, checkpoint) / "leases"
    lease_id = uuid.uuid4().hex
    lease = ManagedLocation(lease_dir, lease_id)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            lease.write_text()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    lease.write_text()
    heartbeat_thread.start()
    try:
        renewal_times = [
            (lease_dir / name).modified_at() or 0
            for name in lease_dir.names()
            if name != lease_id
        ]
        if any(
            time.time() - renewed_at < lease_seconds for renewed_at in renewal_times
        ):
            raise CheckpointInUse(f"Another stream is running on {checkpoint}")
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease.remove()
