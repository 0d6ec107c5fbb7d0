"""Scan inverted lists with adaptive dimension sampling (ADSampling; Gao and Long, 2023).

After a random rotation, the squared distance over the first ``d`` of ``D`` dimensions, scaled by ``D / d``, estimates
the full squared distance. A candidate is pruned as soon as that estimate significantly exceeds the k-th best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 1 << 20
# Below this fraction of active pairs, computing them individually is cheaper than a dense matrix product.
_SPARSE_SHARE = 0.03
# Exceeds the rounding error of a single-precision squared distance.
_TOLERANCE = 1e-4


@dataclass
class TopNeighbours:
    """Running top-k neighbour IDs and cosine similarities per query, nearest first, with a minimum score per query."""

    ids: np.ndarray
    scores: np.ndarray
    floors: np.ndarray

    @classmethod
    def empty(cls, min_scores: np.ndarray, count: int) -> TopNeighbours:
        return cls(
            np.zeros((len(min_scores), count), np.int64),
            np.full((len(min_scores), count), -np.inf),
            min_scores,
        )

    def radii(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the squared distance beyond which a candidate cannot enter each query's top k."""
        return (
            2
            - 2 * np.maximum(self.floors[query_idx], self.scores[query_idx, -1])
            + _TOLERANCE
        ).astype(np.float32)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        count = self.ids.shape[1]
        query_idx = np.append(np.repeat(affected, count), query_idx)
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        sort_idx = np.lexsort((ids, -scores, query_idx))
        top_idx = sort_idx[
            np.searchsorted(query_idx[sort_idx], affected)[:, None] + np.arange(count)
        ]
        self.ids[affected], self.scores[affected] = ids[top_idx], scores[top_idx]


@dataclass(frozen=True)
class Vectors:
    """Double-precision unit vectors, with their rotated coordinates stored as column blocks."""

    ids: np.ndarray
    units: np.ndarray
    columns: list[np.ndarray]

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(
            self.ids[rows], self.units[rows], [block[rows] for block in self.columns]
        )


def random_rotation(n_dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_dims, n_dims)))
    return q * np.sign(np.diag(r))


def spherical_k_means(
    unit_vectors: np.ndarray, n_lists: int, n_iterations: int = 8
) -> np.ndarray:
    """Fit centroids with spherical k-means. The input sample must already be shuffled."""
    centroids = unit_vectors[:n_lists].copy()
    for _ in range(n_iterations):
        sums = 1e-6 * centroids
        np.add.at(sums, nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return np.unique(centroids, axis=0)


def nearest_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the IDs of each vector's ``count`` nearest inverted lists, ordered by centroid distance."""
    list_ids = []
    for batch in np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _PAIRS_PER_BATCH + 1
    ):
        distances = -batch @ centroids.T
        list_ids.append(
            distances.argmin(1)[:, None]
            if count == 1
            else np.argsort(distances, kind="stable")[:, :count]
        )
    return np.concatenate(list_ids, dtype=np.int32)


def scan_list(
    queries: Vectors,
    query_idx: np.ndarray,
    candidates: Vectors,
    top_k: TopNeighbours,
    epsilon: float,
) -> None:
    """Scan an inverted list and update ``top_k`` for the queries that probe it. Unpruned pairs are scored exactly."""
    for batch_idx in np.array_split(
        query_idx, len(query_idx) * len(candidates.ids) // _PAIRS_PER_BATCH + 1
    ):
        query_batch = queries.take(batch_idx)
        rows, columns = prune_candidates(
            query_batch, candidates, top_k.radii(batch_idx), top_k.ids.shape[1], epsilon
        )
        for chunk in _batch_slices(len(rows), queries.units.shape[1]):
            scores = np.sum(
                query_batch.units[rows[chunk]] * candidates.units[columns[chunk]],
                axis=1,
            )
            top_k.offer(batch_idx[rows[chunk]], candidates.ids[columns[chunk]], scores)


def prune_candidates(
    queries: Vectors, candidates: Vectors, radii: np.ndarray, count: int, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices that pass every pruning test and rank in the query's local top ``count``."""
    active = queries.ids[:, None] != candidates.ids
    distances = np.zeros(active.shape, np.float32)
    n_sampled = 0
    n_dims = queries.units.shape[1]
    for query_block, candidate_block in zip(queries.columns, candidates.columns):
        if np.count_nonzero(active) > _SPARSE_SHARE * active.size:
            distances += (
                np.sum(query_block**2, axis=1)[:, None]
                + np.sum(candidate_block**2, axis=1)
                - 2 * query_block @ candidate_block.T
            )
        else:
            rows, columns = np.nonzero(active)
            distances[rows, columns] += np.sum(
                (query_block[rows] - candidate_block[columns]) ** 2, axis=1
            )
        n_sampled += query_block.shape[1]
        active &= distances <= radii[:, None] * min(
            1, n_sampled / n_dims * (1 + epsilon / n_sampled**0.5) ** 2
        )
        if not active.any():
            break
    overflow_rows = np.flatnonzero(np.count_nonzero(active, axis=1) > count)
    if len(overflow_rows):
        active_distances = np.where(
            active[overflow_rows], distances[overflow_rows], np.inf
        )
        active[overflow_rows] = (
            active_distances
            <= np.partition(active_distances, count - 1, axis=1)[:, [count - 1]]
            + _TOLERANCE
        )
    return np.nonzero(active)


def _batch_slices(n_rows: int, width: int) -> Iterator[slice]:
    step = _PAIRS_PER_BATCH // width + 1
    return (slice(start, start + step) for start in range(0, n_rows, step))
