"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tastemill.llm.tasks.arrays import Ragged, run_bounds
from tastemill.llm.tasks.words import GOLDEN_RATIO_64, find_words, hash_spans

# Character classes: uppercase, lowercase or non-ASCII, and digit. Every other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint32)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser.

    ``alpha`` and ``beta`` set the per-coordinate learning rate; ``l1`` keeps the weights of rare features at zero.
    """

    bits: int = 19
    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute regularised weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        indices: Ragged,
        values: np.ndarray,
        labels: list,
        sample_weights: list,
    ) -> None:
        """Train on one example at a time, updating the ``z`` and ``n`` rows of ``state`` in place."""
        z, n = state
        for idx, features, label, sample_weight in zip(
            indices.rows(),
            Ragged(values, indices.bounds).rows(),
            labels,
            sample_weights,
        ):
            old_z, old_n = z[idx], n[idx]
            weights = self.weights(old_z, old_n)
            gradient = (
                sample_weight
                * (0.5 + 0.5 * math.tanh(weights @ features / 2) - label)
                * features
            )
            n[idx] = new_n = old_n + gradient**2
            z[idx] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )


def hashed_features(texts: Ragged, bits: int) -> tuple[Ragged, np.ndarray]:
    """Hash each text into a sparse feature vector, returning the feature indices and values.

    Features are unigrams and bigrams of words and of word shapes, which generalise to unseen words. Each value
    is the square root of the n-gram's relative frequency, so the vector's norm doesn't depend on the text
    length. Index 0 is the intercept.
    """
    starts, lengths = find_words(texts)
    word_hashes = hash_spans(texts.values, starts.values, lengths)
    rows = starts.owners()
    key_type = np.uint32 if texts.n_rows << bits < 1 << 32 else np.uint64
    keys = [np.arange(texts.n_rows, dtype=key_type) << bits]
    row_prefixes = rows.astype(key_type) << bits
    for tokens in (
        word_hashes,
        _word_shapes(
            texts.values, starts.values, lengths, word_hashes + rows.view(np.uint64)
        ),
    ):
        prev_tokens = np.roll(tokens, 1)
        prev_tokens[starts.bounds[:-1][starts.lengths > 0]] = 1
        for ngrams in (tokens, prev_tokens * GOLDEN_RATIO_64 + tokens):
            keys.append(
                row_prefixes
                | np.maximum(
                    (ngrams * GOLDEN_RATIO_64 >> 64 - bits).astype(key_type), 1
                )
            )
    keys = np.sort(np.concatenate(keys))
    bounds = run_bounds(keys)
    indices = keys[bounds[:-1]] & (1 << bits) - 1
    features = Ragged(
        indices.astype(np.int32), np.append(np.flatnonzero(indices == 0), len(indices))
    )
    values = np.diff(bounds).astype(np.float32)
    values /= np.repeat(
        np.maximum(1, starts.lengths).astype(np.float32), features.lengths
    )
    values[features.bounds[:-1]] = 1
    return features, np.sqrt(values)


def _word_shapes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Encode the classes of each word's first, middle and last byte. A repeat of the previous word gets its own shape."""
    shapes = (
        _BYTE_CLASSES[data[starts]] << 16
        | _BYTE_CLASSES[data[starts + lengths // 2]] << 8
        | _BYTE_CLASSES[data[starts + lengths - 1]]
    )
    shapes[1:][word_hashes[1:] == word_hashes[:-1]] = 1 << 24
    return shapes.astype(np.uint64)
