"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by at least their first ``depth`` bytes.

    Returns the sort order, as indices into ``starts``, and each suffix's longest common prefix (LCP) with its
    predecessor, capped at ``depth``. Uses prefix doubling, packing as many ranks per pass as fit in 64 bits.
    """
    ranks, span, levels = data, 1, []
    while True:
        bits = max(1, int(ranks.max(initial=0)).bit_length())
        steps = min(64 // bits, -(-depth // span))
        ranks = np.append(ranks, np.zeros(2 * depth, ranks.dtype))
        levels.append((ranks, span, steps))
        keys = np.zeros(len(data), np.uint64)
        for offset in range(0, steps * span, span):
            keys <<= bits
            keys |= ranks[offset : offset + len(data)]
        span *= steps
        if span >= depth:
            order = np.argsort(keys[starts])
            return order, _common_prefixes(starts[order], levels, depth)
        ranks = np.unique_inverse(keys).inverse_indices.astype(np.uint32)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted suffix shares with one at a smaller position.

    The LCP never increases with distance in the suffix array, so the best earlier match is the
    nearest smaller position to the left or to the right.
    """
    left_lcp = _shared_with_previous_smaller(positions, lcp)
    right_lcp = _shared_with_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))[
        ::-1
    ]
    return np.maximum(left_lcp, right_lcp)


def _common_prefixes(
    suffixes: np.ndarray, levels: list[tuple[np.ndarray, int, int]], depth: int
) -> np.ndarray:
    lcp = np.zeros(len(suffixes), np.int64)
    for ranks, span, steps in reversed(levels):
        active = 1 + np.flatnonzero(lcp[1:] < depth)
        for _ in range(steps):
            offsets = lcp[active]
            active = active[
                ranks[suffixes[active] + offsets]
                == ranks[suffixes[active - 1] + offsets]
            ]
            lcp[active] += span
            active = active[lcp[active] < depth]
    return np.minimum(lcp, depth)


def _shared_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Find each previous smaller position by pointer jumping and return the minimum LCP over that range."""
    nearest = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[nearest[active]] > positions[active])
        ]
    ):
        previous = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[previous]),
            nearest[previous],
        )
    return min_lcp
