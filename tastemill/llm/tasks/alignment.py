"""Banded edit distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_RADIUS = 12
_CELLS_PER_BATCH = 1 << 22


def within_distance(first: np.ndarray, second: np.ndarray, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Near-duplicates align close to the diagonal, so a narrow band is tried first. The final band covers every
    alignment that could cost at most ``max_distance`` (Ukkonen, 1985).
    """
    shorter, longer = sorted((first, second), key=len)
    max_radius = (max_distance - (len(longer) - len(shorter))) // 2
    radius = _INITIAL_BAND_RADIUS
    while radius < max_radius:
        if banded_distance(longer, shorter, radius, max_distance) <= max_distance:
            return True
        radius *= 16
    return (
        max_radius >= 0
        and banded_distance(longer, shorter, max_radius, max_distance) <= max_distance
    )


def banded_distance(
    longer: np.ndarray, shorter: np.ndarray, radius: int, max_distance: int
) -> int:
    """Compute the edit distance within a band of the given radius, stopping once it exceeds ``max_distance``.

    Each column is stored as bit vectors of the deltas between adjacent cells, one bit per diagonal (Hyyrö, 2003).
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * radius + 1
    target_bit = 1 << distance + radius
    band_mask = (1 << width) - 1
    vert_neg = (1 << radius) - 1
    vert_pos = band_mask ^ vert_neg
    for matches in _matches_in_band(longer, shorter, radius, width):
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & target_bit:
            distance += 1
            if distance > max_distance:
                break
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return distance


def _matches_in_band(
    longer: np.ndarray, shorter: np.ndarray, radius: int, width: int
) -> Iterator[int]:
    """Yield a bitmask of the matching diagonals for each element of the shorter sequence."""
    sentinel = next(value for value in count() if value not in shorter)
    padding = np.full(radius + 1, sentinel, longer.dtype)
    windows = sliding_window_view(
        np.concatenate([padding[1:], longer, padding]), width
    )[:-1]
    step = _CELLS_PER_BATCH // width + 1
    for start in range(0, len(shorter), step):
        bits = np.packbits(
            windows[start : start + step] == shorter[start : start + step, None],
            1,
            bitorder="little",
        )
        for row in (
            np.ascontiguousarray(bits).view(f"V{bits.shape[1]}").ravel().tolist()
        ):
            yield int.from_bytes(row, "little")
