"""Vector padding and L2 normalisation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def padded_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten()
    return rows


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert non-zero vectors to zero-padded, L2-normalised rows."""
    rows = padded_rows(vectors)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
