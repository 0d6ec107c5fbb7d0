"""Partition text suffixes into buckets so that suffixes with the same prefix share a bucket.

A *window* is the first ``length`` bytes of a suffix. Its bucket is the minimum hash of its half-length
substrings, so equal windows always share a bucket and adjacent windows usually do. A *run* is a range of
consecutive windows in the same bucket (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemill.llm.tasks.arrays import Ragged
from tastemill.tasks.arrow import to_list_array

RUNS_TYPE = "array<struct<bucket:long,start:int,n_windows:int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


def find_runs(texts: Ragged, length: int) -> pa.ListArray:
    """Return the runs of each text. If a window occurs twice anywhere, its bucket has at least two runs."""
    starts, buckets = _run_starts(texts, length)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    in_bounds = starts + length <= texts.bounds[rows + 1]
    starts = starts[in_bounds]
    buckets = buckets[in_bounds]
    rows = rows[in_bounds]

    # Periodic text would start a run at every period. Keeping the first two, then one per window length, is enough.
    same_as_prev = (buckets[1:] == buckets[:-1]) & (rows[1:] == rows[:-1])
    keep_mask = np.ones(len(starts), bool)
    keep_mask[2:] = ~(
        same_as_prev[1:]
        & same_as_prev[:-1]
        & (starts[2:] // length == starts[1:-1] // length)
    )
    starts = starts[keep_mask]
    buckets = buckets[keep_mask]
    rows = rows[keep_mask]

    ends = np.minimum(
        np.append(starts[1:], len(texts.values)), texts.bounds[rows + 1] - length + 1
    )
    fields = (
        buckets.view(np.int64),
        (starts - texts.bounds[rows]).astype(np.int32),
        (ends - starts).astype(np.int32),
    )
    runs = pa.StructArray.from_arrays(fields, ["bucket", "start", "n_windows"])
    return to_list_array(runs, np.bincount(rows, minlength=texts.n_rows))


def _run_starts(texts: Ragged, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and bucket of each window where a text starts or the minimum hash changes or recurs."""
    gram_size = (length + 1) // 2
    chunk_size = _WINDOWS_PER_BATCH + length - 1
    powers, inverses = (
        np.cumprod(np.full(chunk_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    is_text_start = np.zeros(len(texts.values) + 1, bool)
    is_text_start[texts.bounds] = True
    starts = [np.zeros(0, np.int64)]
    buckets = [np.zeros(0, np.uint64)]
    prev_min_hash = None
    for offset in range(0, len(texts.values) - length + 1, _WINDOWS_PER_BATCH):
        chunk = texts.values[offset : offset + chunk_size]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverses[
            : len(chunk) - gram_size + 1
        ]
        min_hashes = _sliding_minimum(hashes, length - gram_size + 1)
        is_run_start = is_text_start[offset : offset + len(min_hashes)] | (
            min_hashes == hashes[length - gram_size :]
        )
        is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
        is_run_start[0] |= min_hashes[0] != prev_min_hash
        start_idx = np.flatnonzero(is_run_start)
        prev_min_hash = min_hashes[-1]
        starts.append(offset + start_idx)
        buckets.append(min_hashes[start_idx])
    return np.concatenate(starts), np.concatenate(buckets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
