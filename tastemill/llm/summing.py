"""Element-wise summation of fixed-size arrays, such as gradients or expected counts, across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.llm.tasks.arrays import Ragged, from_binary, to_binary
from tastemill.sources.workspace import dropping_shuffles

_SCHEMA = "slice int, values binary"
_SLICE_VALUES = 1 << 13


def sum_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum all arrays of length ``size`` that ``partition_fn`` yields for the partitions of ``df``.

    Each task computes a partial sum, and the partial sums are split into slices that are reduced in parallel. The
    driver receives one array regardless of the number of tasks. Partial sums are shuffled in single precision.
    """
    bounds = np.append(np.arange(0, size, _SLICE_VALUES), size)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(partial_sum := sum(partition_fn(batches))):
            slices = Ragged(partial_sum.astype(np.float32), bounds)
            yield pa.record_batch(
                {
                    "slice": np.arange(slices.n_rows, dtype=np.int32),
                    "values": to_binary(slices),
                }
            )

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for slice_id, values in zip(
                batch["slice"].to_pylist(),
                from_binary(batch["values"], np.float32).rows(),
            ):
                totals[slice_id] = values.astype(np.float64) + totals.get(slice_id, 0)
        for slice_id, values in totals.items():
            yield pa.record_batch(
                {
                    "slice": pa.array([slice_id], pa.int32()),
                    "values": [values.tobytes()],
                }
            )

    spark, total = df.sparkSession, np.zeros(size)
    n_tasks = min(len(bounds) - 1, spark.sparkContext.defaultParallelism)
    slice_sums = (
        df.mapInArrow(sum_partition, _SCHEMA)
        .repartitionById(n_tasks, "slice")
        .mapInArrow(sum_slices, _SCHEMA)
    )
    with dropping_shuffles(spark):
        for slice_id, values in slice_sums.collect():
            total[bounds[slice_id] : bounds[slice_id + 1]] = np.frombuffer(values)
    return total
