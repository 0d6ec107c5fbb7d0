"""Word splitting and hashing. Words are delimited by ASCII whitespace: space and tab through carriage return."""

from __future__ import annotations

import numpy as np

from tastemill.llm.tasks.arrays import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    splitmix64,
)

# An odd constant near 2**64 divided by the golden ratio, which spreads small numbers over all bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOWER_CASE = bytes(range(256)).lower()
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the word start offsets within the block, grouped by text, and the length of each word."""
    data = texts.values
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_and(data != 0x20, data - np.uint8(0x09) > 0x0D - 0x09, out=in_word[1:-1])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends - starts


def hash_words(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each ASCII-lowercased word, grouped by text."""
    starts, lengths = find_words(texts)
    return Ragged(hash_spans(texts.values, starts.values, lengths), starts.bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks, ignoring ASCII case."""
    windows = _lowercase_uint64_windows(data)
    hashes = (
        splitmix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[span_indices] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    chunk_hashes = splitmix64(
        splitmix64(tail_chunks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_bounds(n_tail_chunks)[:-1]
    )
    return hashes


def first_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each ASCII-lowercased span into a little-endian uint64."""
    return (
        _lowercase_uint64_windows(data)[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    )


def _lowercase_uint64_windows(data: np.ndarray) -> np.ndarray:
    return np.ndarray(
        len(data), "<u8", data.tobytes().translate(_LOWER_CASE) + bytes(8), strides=1
    )
