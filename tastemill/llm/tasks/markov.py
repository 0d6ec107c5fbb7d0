"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds, concat_ranges


class Chain(NamedTuple):
    """HMM parameters or counts: ``initial[state]``, ``transition[state, next state]``, ``emission[symbol, state]``."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        return np.vstack(self)

    @classmethod
    def from_stacked(cls, rows: np.ndarray) -> Chain:
        return cls(rows[0], rows[1 : 1 + rows.shape[1]], rows[1 + rows.shape[1] :])


def random_chain(frequencies: np.ndarray, n_states: int, seed: int) -> Chain:
    """Initialise Baum-Welch with sticky transitions and randomly perturbed symbol frequencies as emissions."""
    rng = np.random.default_rng(seed)
    transition = 0.8 * np.eye(n_states) + 0.2 * rng.dirichlet(
        np.ones(n_states), n_states
    )
    emission = frequencies[:, None] * rng.dirichlet(np.ones(n_states), len(frequencies))
    return Chain(
        np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
    )


def maximise(counts: Chain, frequencies: np.ndarray, prior_tokens: float) -> Chain:
    """Run the M-step, smoothing each state's emissions towards ``frequencies`` with ``prior_tokens`` pseudocounts."""
    initial = counts.initial + 1
    transition = counts.transition + 0.01
    emission = counts.emission + prior_tokens * frequencies[:, None]
    return Chain(
        initial / initial.sum(),
        transition / transition.sum(axis=1)[:, None],
        emission / emission.sum(axis=0),
    )


def log_likelihoods(sequences: Ragged, chain: Chain) -> np.ndarray:
    """Return the exact log10 probability of each sequence, marginalised over all state paths."""
    steps, longest_first = _to_time_major(sequences)
    log_probs = np.zeros(sequences.n_rows)
    for _, _, scale in _forward(steps, chain):
        log_probs[: len(scale)] += np.log10(scale)
    return log_probs[np.argsort(longest_first)]


def expected_counts(sequences: Ragged, chain: Chain) -> Chain:
    """Run the E-step and return the expected initial-state, transition and emission counts."""
    steps, _ = _to_time_major(sequences)
    transition_sums = np.zeros(chain.transition.shape)
    posteriors = []
    message = chain.transition[:0]
    for state_probs, scaled_emission, _ in reversed(list(_forward(steps, chain))):
        n_active = len(message)
        beta = message @ chain.transition.T
        transition_sums += state_probs[:n_active].T @ message
        state_probs[:n_active] *= beta
        scaled_emission[:n_active] *= beta
        posteriors.append(state_probs.T)
        message = scaled_emission
    gamma = np.concatenate(
        posteriors[::-1],
        axis=1,
        out=np.empty((len(transition_sums), len(steps.values))),
    )
    emission_counts = np.array(
        [np.bincount(steps.values, weights, len(chain.emission)) for weights in gamma]
    )
    return Chain(
        posteriors[-1].sum(axis=1),
        transition_sums * chain.transition,
        emission_counts.T,
    )


def _to_time_major(sequences: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return one row of symbols per time step, with sequences sorted by descending length, and that sort order."""
    longest_first = np.argsort(-sequences.lengths, kind="stable")
    widths = sequences.n_rows - np.cumsum(np.bincount(sequences.lengths))[:-1]
    indices = sequences.bounds[longest_first][concat_ranges(0, widths)] + np.repeat(
        np.arange(len(widths)), widths
    )
    return (
        Ragged(sequences.values[indices].astype(np.intp), lengths_to_bounds(widths)),
        longest_first,
    )


def _forward(
    steps: Ragged, chain: Chain
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the filtered state distribution, scaled emission probabilities and scaling factor for each step."""
    predicted = np.broadcast_to(
        chain.initial, (steps.lengths.max(initial=0), len(chain.initial))
    )
    for symbols in steps.rows():
        emission = chain.emission.take(symbols, axis=0)
        predicted = predicted[: len(symbols)]
        scale = np.einsum("ij,ij->i", predicted, emission)
        emission /= scale[:, None]
        state_probs = predicted * emission
        predicted = state_probs @ chain.transition
        yield state_probs, emission, scale
