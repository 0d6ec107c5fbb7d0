"""Lookup tables for a single order of two interpolated n-gram models, one per class.

``P(token | context) = direct(context, token) + backoff(context) * P(token | shorter context)``
"""

from __future__ import annotations

import numpy as np

# (sorted n-grams, direct terms, sorted contexts, backoff weights). Terms and weights have one column per class.
NgramTable = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def build_ngram_table(
    ngrams: np.ndarray,
    contexts: np.ndarray,
    direct_mass: np.ndarray,
    backoff_mass: np.ndarray,
) -> NgramTable:
    """Build the table for one order from each n-gram's direct mass and the mass it reserves for lower orders."""
    unique_contexts, context_idx = np.unique_inverse(contexts)
    context_backoff_mass = sum_by(context_idx, backoff_mass)
    total = (context_backoff_mass + sum_by(context_idx, direct_mass)).astype(np.float32)
    backoff = np.divide(
        context_backoff_mass, total, out=np.ones_like(total), where=total > 0
    )
    direct = np.divide(
        direct_mass, np.where(total > 0, total, 1)[context_idx], dtype=np.float32
    )
    sort_idx = np.argsort(ngrams)
    return ngrams[sort_idx], direct[sort_idx], unique_contexts, backoff


def interpolate_probabilities(
    table: NgramTable,
    ngrams: np.ndarray,
    contexts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Return each n-gram's per-class probability, interpolated with its lower-order probability."""
    known_ngrams, direct, known_contexts, backoff = table
    return (
        lookup_sorted(ngrams, known_ngrams, direct, 0.0)
        + lookup_sorted(contexts, known_contexts, backoff, 1.0) * lower_order_probs
    )


def sum_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column) for column in values.T])


def lookup_sorted(
    queries: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    """Look up each query in the sorted ``keys`` and return its row of ``values``, or ``default`` if it is missing."""
    if not len(keys):
        return np.broadcast_to(default, (len(queries), 2))
    unique_queries, inverse = np.unique_inverse(queries)
    key_idx = np.minimum(np.searchsorted(keys, unique_queries), len(keys) - 1)
    return np.where(
        (keys[key_idx] == unique_queries)[inverse, None],
        values[key_idx].take(inverse, axis=0),
        default,
    )
