"""4-bit scalar quantisation of unit vectors. Each code stores its quantisation error, so distance bounds are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds, from_binary, to_binary
from tastemill.llm.tasks.geometry import unit_rows

_LARGEST_LEVEL = 7
_ERROR_STEP = 1 / 128


def encode(vectors: pa.ListArray) -> pa.BinaryArray:
    """Normalise and quantise non-zero vectors. Each code is an error byte followed by one byte per two components."""
    unit_vectors = unit_rows(vectors)
    unit_vectors = np.pad(unit_vectors, [(0, 0), (0, unit_vectors.shape[1] % 2)])
    levels = np.rint(
        _LARGEST_LEVEL * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    )
    errors = np.linalg.norm(
        unit_vectors - levels / np.linalg.norm(levels, axis=1, keepdims=True), axis=1
    )
    nibbles = levels.astype(np.int8).view(np.uint8) & 0xF
    codes = np.column_stack(
        [
            np.ceil(errors / _ERROR_STEP).astype(np.uint8),
            nibbles[:, ::2] << 4 | nibbles[:, 1::2],
        ]
    )
    lengths = 1 + (vectors.value_lengths().to_numpy() + 1) // 2
    return to_binary(
        Ragged(
            codes[np.arange(codes.shape[1]) < lengths[:, None]],
            lengths_to_bounds(lengths),
        )
    )


def decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded unit vectors and an upper bound on each one's distance from the original unit vector."""
    code_bytes = from_binary(codes)
    rows = np.zeros((code_bytes.n_rows, code_bytes.lengths.max()), np.uint8)
    rows[np.arange(rows.shape[1]) < code_bytes.lengths[:, None]] = code_bytes.values
    nibbles = np.stack([rows[:, 1:], rows[:, 1:] << 4], axis=2).reshape(len(rows), -1)
    levels = (nibbles.view(np.int8) >> 4).astype(np.float64)
    return (
        levels / np.linalg.norm(levels, axis=1, keepdims=True),
        rows[:, 0] * _ERROR_STEP,
    )
