"""Build and deduplicate segments: runs of windows and their bytes, used as input to per-bucket suffix arrays.

A segment with empty content is *resolved*: all of its windows are marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tastemill.llm.tasks.arrays import (
    Ragged,
    iter_blocks,
    chunk_ranges,
    from_binary,
    concat_ranges,
    splitmix64,
    to_binary,
    rebatch_by_group,
)
from tastemill.llm.tasks.suffixes import longest_previous_factors, suffix_array

SEGMENT_SCHEMA = (
    "doc long, variant int, start int, n_windows int, bucket long, content binary"
)

_POSITION_COLUMNS = ["doc", "variant", "start"]
_COMBINED_BYTES = 16 << 20
_WINDOWS_PER_BATCH = 1 << 19
# At this block size ranks fit in 16 bits, so four can be packed into one sort key.
_SORT_BLOCK_BYTES = 56 << 10


def cut_segments(
    batches: Iterable[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Extract segments from (doc, variant, text, runs) rows, where ``runs`` holds the candidate duplicates."""
    for block in iter_blocks(batches, "text", _COMBINED_BYTES // 2):
        texts = from_binary(block["text"])
        rows = pc.list_parent_indices(block["runs"])
        buckets, starts, n_windows, is_skewed = block["runs"].flatten().flatten()
        data, offsets = (
            memoryview(texts.values),
            (texts.bounds[rows] + starts.to_numpy()).tolist(),
        )
        content = [
            data[offset : offset + count + length - 1]
            for offset, count in zip(offsets, n_windows.to_pylist())
        ]
        segments = _build_segment_batch(
            block.select(_POSITION_COLUMNS[:2]).take(rows),
            starts,
            n_windows,
            buckets,
            content,
        )
        yield from _deduplicate_segments(
            segments.filter(pc.invert(is_skewed)), keep_first
        )
        distinct, resolved = _deduplicate_segments(
            segments.filter(is_skewed), keep_first
        )
        yield resolved
        for start, end in chunk_ranges(
            distinct["n_windows"].to_numpy(), _WINDOWS_PER_BATCH
        ):
            yield from _deduplicate_segments(
                _split_into_windows(distinct[start:end], length), keep_first
            )


def settle_segments(
    batches: Iterable[pa.RecordBatch], keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the windows to remove as resolved segments. The input must be sorted by bucket."""
    for batch, bounds in rebatch_by_group(batches, "bucket"):
        for start, end in chunk_ranges(
            np.diff(from_binary(batch["content"]).bounds[bounds]), _COMBINED_BYTES
        ):
            segments = batch[bounds[start] : bounds[end]]
            is_unresolved = from_binary(segments["content"]).lengths > 0
            distinct, resolved = _deduplicate_segments(
                segments.filter(is_unresolved), keep_first
            )
            matched = [
                _match_repeated_windows(block, length, keep_first)
                for block, length in _sortable_blocks(distinct)
            ]
            yield pa.concat_batches(
                [segments.filter(~is_unresolved), resolved, *matched]
            )


def _sortable_blocks(segments: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Small blocks of whole buckets that keep the segments' order, each with the length of its windows."""
    sizes = from_binary(segments["content"]).lengths
    lengths = sizes - segments["n_windows"].to_numpy() + 1
    bucket_indices = np.unique_inverse(segments["bucket"].to_numpy()).inverse_indices
    for start, end in chunk_ranges(
        np.bincount(bucket_indices, sizes).astype(np.int64), _SORT_BLOCK_BYTES
    ):
        rows = np.flatnonzero((bucket_indices >= start) & (bucket_indices < end))
        for length in np.unique(lengths[rows]).tolist():
            yield segments.take(rows[lengths[rows] == length]), length


def _match_repeated_windows(
    segments: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    """Resolve duplicate windows using longest previous factors. The segments must be in corpus order."""
    content = from_binary(segments["content"])
    n_windows = segments["n_windows"].to_numpy()
    order, lcp = suffix_array(
        content.values, concat_ranges(content.bounds[:-1], n_windows), length
    )
    match_lengths = longest_previous_factors(order, lcp)
    if not keep_first:
        match_lengths = np.maximum(match_lengths, longest_previous_factors(-order, lcp))
    duplicates = np.sort(order[match_lengths >= length])
    rows = np.repeat(np.arange(len(segments)), n_windows)[duplicates]
    offsets = concat_ranges(0, n_windows)[duplicates]
    run_starts = np.flatnonzero((np.diff(duplicates, prepend=-2) > 1) | (offsets == 0))
    parents = segments.take(rows[run_starts])
    return _build_resolved_segments(
        parents,
        parents["start"].to_numpy() + offsets[run_starts],
        np.diff(run_starts, append=len(duplicates)),
    )


def _deduplicate_segments(
    segments: pa.RecordBatch, keep_first: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate by content. Return the first occurrences in corpus order and the duplicates as resolved segments."""
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    content_ids = pc.dictionary_encode(segments["content"]).indices.to_numpy()
    first_indices = np.unique(content_ids, return_index=True)[1]
    positions = np.column_stack(
        [segments[name].to_numpy() for name in _POSITION_COLUMNS]
    )
    is_duplicate = (positions != positions[first_indices[content_ids]]).any(axis=1)
    if not keep_first:
        is_duplicate[first_indices[content_ids[is_duplicate]]] = True
    resolved = segments.filter(is_duplicate)
    return segments.take(first_indices), _build_resolved_segments(
        resolved, resolved["start"].to_numpy(), resolved["n_windows"].to_numpy()
    )


def _split_into_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Rebucket each window of a skewed bucket by its own hash, replacing its bytes with a 128-bit digest."""
    content = from_binary(segments["content"])
    n_windows = segments["n_windows"].to_numpy()
    data = memoryview(content.values)
    offsets = concat_ranges(content.bounds[:-1], n_windows).tolist()
    digest_halves = np.frombuffer(
        b"".join(
            [xxh3_128_digest(data[offset : offset + length]) for offset in offsets]
        ),
        np.int64,
    )
    parents = segments.select(_POSITION_COLUMNS[:2]).take(
        np.repeat(np.arange(len(segments)), n_windows)
    )
    digests = to_binary(Ragged(digest_halves, 2 * np.arange(len(offsets) + 1)))
    starts = concat_ranges(segments["start"].to_numpy(), n_windows)
    return _build_segment_batch(
        parents, starts, np.ones(len(offsets)), digest_halves[::2], digests
    )


def _build_resolved_segments(
    parents: pa.RecordBatch, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    arbitrary_buckets = splitmix64(
        (parents["doc"].to_numpy() + starts).view(np.uint64)
    ).view(np.int64)
    return _build_segment_batch(
        parents, starts, n_windows, arbitrary_buckets, [b""] * len(parents)
    )


def _build_segment_batch(
    parents: pa.RecordBatch, starts, n_windows, buckets, content
) -> pa.RecordBatch:
    columns = {
        "doc": parents["doc"],
        "variant": parents["variant"],
        "start": np.asarray(starts, np.int32),
        "n_windows": np.asarray(n_windows, np.int32),
        "bucket": buckets,
        "content": pa.array(content, pa.binary()),
    }
    return pa.record_batch(columns)
