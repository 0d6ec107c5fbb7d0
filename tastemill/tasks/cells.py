"""Partition vectors into cells, each with an upper bound on its similarity scores.

A search can prune every cell whose upper bound is below the scores it has already found and
still return exact results.
"""

from __future__ import annotations

import numpy as np

from tastemill.tasks.arrow import positions_by_label

# Relative tolerance for floating-point error, so that rounding never makes a bound too tight.
MARGIN = 1e-8


class DotProductMetric:
    """Dot product similarity, where only vectors far from the mean can be a query's top match.

    Each vector maps to one coordinate: its Mahalanobis distance from the mean, negated so that the
    cells with the highest bounds come first. The Cauchy-Schwarz inequality then bounds its score.
    """

    def __init__(self, sample: np.ndarray):
        self._mean = sample.mean(axis=0)
        centred = sample - self._mean
        variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(sample))
        std_devs = np.sqrt(np.maximum(variances, 1e-6 * variances.max() or 1.0))
        self._whiten = eigenvectors / std_devs
        self._stretch = eigenvectors * std_devs

    @staticmethod
    def prepare(vectors: np.ndarray) -> np.ndarray:
        return vectors

    @staticmethod
    def finish(scores: np.ndarray) -> np.ndarray:
        return scores

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        return -np.linalg.norm(
            (vectors - self._mean) @ self._whiten, axis=1, keepdims=True
        )

    def ceilings(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        scaled_norms = np.linalg.norm(queries @ self._stretch, axis=1) * (1 + MARGIN)
        mean_scores = queries @ self._mean + MARGIN * (
            np.abs(queries) @ np.abs(self._mean)
        )
        return mean_scores[:, None] - scaled_norms[:, None] * low[:, 0]


class CosineMetric:
    """Cosine similarity rounded to nine decimals. It decreases with the distance between unit vectors."""

    def __init__(self, sample: np.ndarray):
        centred = sample - sample.mean(axis=0)
        self._main_axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :8]

    @staticmethod
    def prepare(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    @staticmethod
    def finish(scores: np.ndarray) -> np.ndarray:
        return scores.round(9)

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self._main_axes

    def ceilings(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        squared_distance, delta = np.zeros((2, len(queries), len(low)))
        for x, axis_min, axis_max in zip(
            self.coordinates(queries).T[:, :, None], low.T.copy(), high.T.copy()
        ):
            np.minimum(np.maximum(x, axis_min, out=delta), axis_max, out=delta)
            delta -= x
            squared_distance += np.square(delta, out=delta)
        return 1 + MARGIN - squared_distance / 2


SimilarityMetric = type[DotProductMetric] | type[CosineMetric]

# Sentinel for an unbounded side of a cell. Infinity would give NaN when multiplied by zero.
_COORDINATE_BOUND = 1e100


class SpacePartitioner:
    """A k-d tree whose 2 ** depth cells cover the whole space and evenly split a sample of preprocessed vectors."""

    def __init__(self, metric: SimilarityMetric, sample: np.ndarray, depth: int):
        self.measure = metric(sample)
        points = self.measure.coordinates(sample)
        self._low = np.full((1, points.shape[1]), -_COORDINATE_BOUND)
        self._high = np.full((1, points.shape[1]), _COORDINATE_BOUND)
        self._cuts: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(depth):
            self._halve(points)

    def __len__(self) -> int:
        return len(self._low)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each vector."""
        return self._descend(self.measure.coordinates(vectors))

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query and cell, an upper bound on the score of any vector in the cell."""
        return self.measure.ceilings(queries, self._low, self._high)

    def _descend(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        cell_ids = np.zeros(len(points), dtype=np.int64)
        for split_axes, split_values in self._cuts:
            cell_ids = 2 * cell_ids + (
                points[rows, split_axes[cell_ids]] > split_values[cell_ids]
            )
        return cell_ids

    def _halve(self, points: np.ndarray) -> None:
        """Split every cell at the median of its highest-variance axis."""
        parents = np.arange(len(self))
        split_axes = np.zeros(len(self), dtype=np.int64)
        split_values = self._high[:, 0].copy()
        for cell_id, members in enumerate(
            positions_by_label(self._descend(points), len(self))
        ):
            if len(members):
                split_axes[cell_id] = points[members].var(axis=0).argmax()
                split_values[cell_id] = np.median(points[members, split_axes[cell_id]])
        self._cuts.append((split_axes, split_values))
        self._low, self._high = self._low.repeat(2, axis=0), self._high.repeat(
            2, axis=0
        )
        self._high[2 * parents, split_axes] = self._low[2 * parents + 1, split_axes] = (
            split_values
        )
