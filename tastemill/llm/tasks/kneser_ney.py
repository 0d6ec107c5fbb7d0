"""Interpolated Kneser-Ney word bigram models for background and flagged text, estimated from pooled counts.

Models trained separately differ by sampling noise on every common n-gram, which masks the few discriminative ones.
Bigram counts and continuation counts (the number of distinct preceding words) are therefore pooled across both
classes, and each class gets a share of every count. A share backs off from the bigram to its last word, then to
progressively shorter stems, and finally to the class prior, stopping at the first level with enough evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemill.llm.tasks.arrays import Ragged, run_bounds, splitmix64
from tastemill.llm.tasks.backoff import (
    interpolate_probabilities,
    lookup_sorted,
    build_ngram_table,
    sum_by,
)
from tastemill.llm.tasks.words import find_words, first_bytes, hash_spans

# Map non-alphanumeric ASCII to spaces so that punctuation also delimits words.
_LETTERS = np.array(
    [byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# The boundary token at the start and end of a text, and the placeholder context used for unigram counts.
_EDGE, _ALONE = 0, 1
_N_PARTS, _PART_SHIFT = 16, 60


@dataclass(frozen=True)
class KneserNey:
    """A two-class Kneser-Ney bigram model.

    An n-gram or stem is flagged if it is more than ``margin`` times as likely in class 1, and neutral otherwise.
    Either decision requires more than one occurrence and a G statistic of at least ``min_evidence``.
    """

    discount: float = 0.75
    margin: float = 4.0
    min_evidence: float = 9.0

    keys = ("context", "word", "spelling")

    def expressions(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the row indices and ``keys`` columns of all bigrams and unigrams, deduplicated within each text."""
        tokens, prev_tokens, prefixes = _bigrams(texts)
        rows = tokens.owners()
        for contexts in (prev_tokens, np.full_like(prev_tokens, _ALONE)):
            dedup_keys = _hash_bigrams(contexts, tokens.values) + rows
            sort_idx = np.argsort(dedup_keys)
            unique_idx = sort_idx[run_bounds(dedup_keys[sort_idx])[:-1]]
            yield rows[unique_idx], [
                contexts[unique_idx],
                tokens.values[unique_idx],
                prefixes[unique_idx],
            ]

    def estimate(self, keys: list[np.ndarray], counts: np.ndarray) -> tuple:
        """Fit both models from the per-class document frequency of each n-gram."""
        contexts, words, prefixes = keys
        unigram_idx = np.flatnonzero(contexts == _ALONE)
        unigram_idx = unigram_idx[np.argsort(words[unigram_idx])]
        is_bigram = contexts != _ALONE
        prior = np.float32(
            (counts[unigram_idx].sum(axis=0) + 1) / (counts[unigram_idx].sum() + 2)
        )
        stem_tables = []
        stem_shares = np.broadcast_to(prior, (len(unigram_idx), 2))
        for length in _STEM_LENGTHS:
            stems, first_idx, stem_idx = np.unique(
                _stems(prefixes[unigram_idx], length),
                return_index=True,
                return_inverse=True,
            )
            shares = self._shares(
                sum_by(stem_idx, counts[unigram_idx]), stem_shares[first_idx], prior
            )
            overrides_backoff = shares[:, 1] != stem_shares[first_idx, 1]
            stem_tables.append((stems[overrides_backoff], shares[overrides_backoff]))
            stem_shares = shares[stem_idx]

        word_shares = self._shares(counts[unigram_idx], stem_shares, prior)
        vocabulary = words[unigram_idx]
        continuation_counts = np.zeros(len(unigram_idx), np.int64)
        partition_tables = []
        # Range-partition by context to reduce peak memory. Partitions are in key order, so the result stays sorted.
        partition_ids = (contexts >> _PART_SHIFT).astype(np.int8)
        for partition_id in range(-_N_PARTS // 2, _N_PARTS // 2):
            rows = np.flatnonzero(is_bigram & (partition_ids == partition_id))
            word_idx = np.searchsorted(vocabulary, words[rows])
            continuation_counts += np.bincount(word_idx, minlength=len(unigram_idx))
            shares = self._shares(counts[rows], word_shares[word_idx], prior)
            pooled_counts = counts[rows].sum(axis=1)
            partition_tables.append(
                self._order(
                    _hash_bigrams(contexts[rows], words[rows]),
                    contexts[rows],
                    pooled_counts,
                    shares,
                )
            )
        unigrams = self._order(
            vocabulary, np.zeros_like(unigram_idx), continuation_counts, word_shares
        )
        bigrams = tuple(map(np.concatenate, zip(*partition_tables)))
        return (
            prior,
            stem_tables,
            prior + stem_shares.sum(axis=0, dtype=np.float64),
            unigrams,
            bigrams,
        )

    def log_ratios(self, texts: Ragged, models: tuple) -> np.ndarray:
        """Return each text's log-likelihood ratio of class 1 to class 0, averaged over its words and end token."""
        tokens, likelihoods = self.likelihoods(texts, models)
        return (
            tokens.sums(np.log(likelihoods[:, 1] / likelihoods[:, 0])) / tokens.lengths
        )

    def likelihoods(self, texts: Ragged, models: tuple) -> tuple[Ragged, np.ndarray]:
        """Return the tokens of each text and their per-class probabilities."""
        prior, stem_tables, share_totals, unigrams, bigrams = models
        tokens, contexts, prefixes = _bigrams(texts)
        words, word_idx = np.unique_inverse(tokens.values)
        word_prefixes = np.empty_like(words)
        shares = prior
        word_prefixes[word_idx] = prefixes
        for length, stem_table in zip(_STEM_LENGTHS, stem_tables):
            shares = lookup_sorted(_stems(word_prefixes, length), *stem_table, shares)
        unigram_probs = interpolate_probabilities(
            unigrams, words, np.zeros_like(words), shares / share_totals
        )
        return tokens, interpolate_probabilities(
            bigrams,
            _hash_bigrams(contexts, tokens.values),
            contexts,
            unigram_probs.take(word_idx, axis=0),
        )

    def _shares(
        self, counts: np.ndarray, backoff_shares: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        shares = backoff_shares.astype(np.float32)
        threshold = prior * [1, self.margin] / (prior @ [1, self.margin])
        eligible = np.flatnonzero(counts[:, 0] + counts[:, 1] > 1)
        counts, backoff_shares, total = (
            counts[eligible],
            shares[eligible],
            counts[eligible].sum(axis=1, keepdims=True),
        )
        g_statistic = 2 * np.sum(
            counts * np.log(np.maximum(counts, 1) / (total * threshold)),
            axis=1,
            keepdims=True,
        )
        estimates = np.where(
            counts[:, 1:] > total * threshold[1],
            (counts + backoff_shares) / (total + 1),
            prior,
        )
        shares[eligible] = np.where(
            g_statistic >= self.min_evidence, estimates, backoff_shares
        )
        return shares

    def _order(
        self,
        ngrams: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        shares: np.ndarray,
    ) -> tuple:
        direct_mass = shares * (counts.astype(np.float32) - self.discount)[:, None]
        return build_ngram_table(ngrams, contexts, direct_mass, shares * self.discount)


def _bigrams(texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Tokenise the texts and return each token's hash, preceding token and byte prefix."""
    starts, lengths = find_words(Ragged(_LETTERS[texts.values], texts.bounds))
    tokens, prefixes = (
        Ragged(
            encode(texts.values, starts.values, lengths).view(np.int64), starts.bounds
        ).with_last(_EDGE)
        for encode in (hash_spans, first_bytes)
    )
    return tokens, np.roll(tokens.values, 1), prefixes.values


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each bigram, preserving the high bits of its context."""
    hashes = splitmix64(contexts.view(np.uint64)).view(np.int64) + words
    low_mask = (1 << _PART_SHIFT) - 1
    return contexts & ~low_mask | hashes & low_mask


def _stems(prefixes: np.ndarray, length: int) -> np.ndarray:
    return prefixes & (1 << 8 * length) - 1
