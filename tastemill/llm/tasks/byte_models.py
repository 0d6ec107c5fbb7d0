"""Byte-level variable-order Markov models of short strings, one for each of two classes.

Each n-gram is packed into a little-endian integer. Its *context* drops the last byte and its *suffix* drops the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds, concat_ranges
from tastemill.llm.tasks.backoff import (
    NgramTable,
    interpolate_probabilities,
    build_ngram_table,
    sum_by,
)

# Start and end sentinels. These bytes never occur in valid UTF-8.
_START, _END = 0xFF, 0xFE


@dataclass(frozen=True)
class VariableOrder:
    """A variable-order Markov model with Witten-Bell smoothing (Witten and Bell, 1991).

    Each class uses the contexts of up to ``order - 1`` bytes that occur in it at least ``min_context`` times.
    A context's backoff weight grows with the number of distinct bytes that follow it.
    """

    order: int = 6
    min_context: int = 3

    keys = ("gram",)

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 7:
            raise ValueError("order must be from 1 to 7")

    def expressions(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield all n-grams along with the row indices of their texts."""
        ngrams = self.grams(texts)
        yield ngrams.owners(), [ngrams.values]

    def estimate(self, keys: list[np.ndarray], counts: np.ndarray) -> list[NgramTable]:
        """Fit both models from per-class n-gram counts. Return one table per order, starting with unigrams."""
        (ngrams,), tables = keys, []
        for order in range(self.order, 0, -1):
            context_idx = np.unique_inverse(_contexts(ngrams, order)).inverse_indices
            valid_counts = counts * (
                sum_by(context_idx, counts)[context_idx] >= self.min_context
            )
            mask = valid_counts.any(axis=1)
            tables.insert(
                0,
                build_ngram_table(
                    ngrams[mask],
                    _contexts(ngrams[mask], order),
                    valid_counts[mask],
                    valid_counts[mask] > 0,
                ),
            )
            ngrams, suffix_idx = np.unique_inverse(ngrams >> 8)
            counts = sum_by(suffix_idx, counts)
        return tables

    def log_ratios(self, texts: Ragged, tables: list[NgramTable]) -> np.ndarray:
        """Return each text's log-likelihood ratio of class 1 to class 0, averaged over its bytes and end sentinel."""
        ngrams = self.grams(texts)
        likelihoods = probabilities(ngrams.values, tables)
        return (
            ngrams.sums(np.log(likelihoods[:, 1] / likelihoods[:, 0])) / ngrams.lengths
        )

    def grams(self, texts: Ragged) -> Ragged:
        """Return the n-gram ending at each byte and at each end sentinel, with ASCII letters lowercased."""
        sentinels = np.tile(
            np.array([_START] * (self.order - 1) + [_END], np.uint8), texts.n_rows
        )
        positions = np.column_stack(
            [texts.bounds[:-1]] * (self.order - 1) + [texts.bounds[1:]]
        ).ravel()
        padded = np.insert(texts.values, positions, sentinels).tobytes().lower()
        starts = concat_ranges(
            texts.bounds[:-1] + self.order * np.arange(texts.n_rows), texts.lengths + 1
        )
        int64_windows = np.ndarray(len(padded), "<i8", padded + bytes(8), strides=1)
        return Ragged(
            int64_windows[starts] & (1 << 8 * self.order) - 1,
            lengths_to_bounds(texts.lengths + 1),
        )


def probabilities(ngrams: np.ndarray, tables: list[NgramTable]) -> np.ndarray:
    """Return the per-class probability of each n-gram's last byte given its context."""
    if not tables:
        return np.full((len(ngrams), 2), 1 / 256)
    unique_ngrams, inverse = np.unique_inverse(ngrams)
    lower_order_probs = probabilities(unique_ngrams >> 8, tables[:-1])
    return interpolate_probabilities(
        tables[-1],
        unique_ngrams,
        _contexts(unique_ngrams, len(tables)),
        lower_order_probs,
    )[inverse]


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << 8 * (order - 1)) - 1
