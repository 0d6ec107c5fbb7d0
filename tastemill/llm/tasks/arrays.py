"""Utilities for ragged NumPy arrays and for chunking Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that a block's intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def part(self, start: int, end: int) -> Ragged:
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def with_last(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.bounds[1:], value),
            self.bounds + np.arange(len(self.bounds)),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per value."""
        totals = np.zeros(self.n_rows)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def from_binary(column: pa.Array, dtype: type = np.uint8) -> Ragged:
    """Return a zero-copy view of a binary column as rows of ``dtype``. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return Ragged(values, (bounds - bounds[0]) // values.itemsize)


def to_binary(rows: Ragged) -> pa.BinaryArray:
    offsets = (rows.bounds * rows.values.itemsize).astype(np.int64, copy=False)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), rows.n_rows, buffers).cast(
        pa.binary()
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges of about ``target_size``, exceeding it by at most one item."""
    return pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist())


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that contain about ``target_bytes`` bytes in the given binary column."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[start:end]
    release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Yield each batch with its group offsets."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(batch[key].to_numpy())[:-1]
        pending = batch[bounds[-1] :]
        if bounds[-1]:
            yield batch[: bounds[-1]], bounds
    if pending is not None:
        yield pending, np.array([0, len(pending)])
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component. Node IDs start at 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots
