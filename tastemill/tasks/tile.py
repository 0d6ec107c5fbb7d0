"""The part of a vector search that runs inside one task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.tasks.arrow import positions_by_label, to_list_array, to_matrix
from tastemill.tasks.cells import MARGIN, SpacePartitioner, SimilarityMetric

_BLOCK_ROWS = 512
_QUERIES_PER_PASS = 1024


class _CandidateBlock(NamedTuple):
    """Candidates of one cell. Equal vectors are scored once, since a matrix product may round them differently."""

    cell: int
    positions: np.ndarray
    distinct: np.ndarray
    copy_of: np.ndarray


class Tile:
    """A bounded, non-empty set of candidates: an id in the first column, other labels, and ``features``.

    Candidates are known by their position in id order, so ties go to the lower position. Of equal
    vectors only the first ``_BLOCK_ROWS`` are searched, unless a query could use all of those up.
    """

    def __init__(self, candidates: pa.Table, measure: SimilarityMetric):
        candidates = candidates.sort_by(candidates.column_names[0])
        self._measure = measure
        self._labels = (
            candidates.drop_columns("features").to_struct_array().combine_chunks()
        )
        self._vectors = measure.prepare(to_matrix(candidates["features"]))
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        kinds, copy_numbers = _copies(self._vectors)
        leading = np.flatnonzero(copy_numbers < _BLOCK_ROWS)
        self._has_spares = np.bincount(kinds)[kinds] > _BLOCK_ROWS
        self._cells = SpacePartitioner(
            measure, self._vectors[leading], (len(leading) // _BLOCK_ROWS).bit_length()
        )
        self._blocks = []
        for cell, inside in enumerate(
            positions_by_label(
                self._cells.locate(self._vectors[leading]), len(self._cells)
            )
        ):
            for start in range(0, len(inside), _BLOCK_ROWS):
                positions = leading[inside[start : start + _BLOCK_ROWS]]
                _, first, copy_of = np.unique(
                    kinds[positions], return_index=True, return_inverse=True
                )
                self._blocks.append(
                    _CandidateBlock(
                        cell, positions, self._vectors[positions[first]], copy_of
                    )
                )

    def answer(self, queries: pa.Table, count: int) -> pa.Table:
        """Replace the queries' ``features`` by their ``best`` candidates.

        Queries may also have ``hidden`` ids and a ``floor``, a score below which nothing is of use to them.
        """
        vectors = self._measure.prepare(to_matrix(queries["features"]))
        hidden = self._hidden_pairs(queries)
        floors = (
            queries["floor"].to_numpy()
            if "floor" in queries.column_names
            else np.full(len(vectors), -np.inf)
        )
        lists = _TopKAccumulator(floors, count)
        is_zero = ~vectors.any(axis=1)
        hidden_copies = np.bincount(
            hidden[:, 0], self._has_spares[hidden[:, 1]], len(vectors)
        )
        needs_spares = (
            self._has_spares.any() & (hidden_copies + count > _BLOCK_ROWS) & ~is_zero
        )
        # A zero query ties on everything, so its list lies within the first positions.
        ends = np.minimum(
            count + np.bincount(hidden[:, 0], minlength=len(vectors)),
            len(self._vectors),
        )
        for end in np.unique(ends[is_zero]):
            self._scan_first(
                end, vectors, np.flatnonzero(is_zero & (ends == end)), hidden, lists
            )
        for row in np.flatnonzero(needs_spares):
            self._scan_first(len(self._vectors), vectors, row[None], hidden, lists)
        # Queries that are alike need the same blocks, so they go into the same pass.
        ordinary = np.flatnonzero(~is_zero & ~needs_spares)
        ordinary = ordinary[np.argsort(self._cells.locate(vectors[ordinary]))]
        for start in range(0, len(ordinary), _QUERIES_PER_PASS):
            rows = np.sort(ordinary[start : start + _QUERIES_PER_PASS])
            self._scan(vectors, rows, hidden[np.isin(hidden[:, 0], rows)], lists)
        kept = [
            name
            for name in queries.column_names
            if name not in ("features", "hidden", "floor")
        ]
        return queries.select(kept).append_column("best", lists.to_arrow(self._labels))

    def _hidden_pairs(self, queries: pa.Table) -> np.ndarray:
        """Rows of query number and position of a candidate that the query must not get, by query."""
        if "hidden" not in queries.column_names:
            return np.empty((0, 2), dtype=np.int64)
        hidden = queries["hidden"].combine_chunks()
        positions = pc.index_in(hidden.flatten(), self._labels.field(0))
        return np.column_stack(
            [
                pc.list_parent_indices(hidden).filter(positions.is_valid()),
                positions.drop_null(),
            ]
        )

    def _scan(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        hidden: np.ndarray,
        lists: _TopKAccumulator,
    ) -> None:
        """Each query scans its most promising block, then the others that could still enter its list."""
        ceilings = self._cells.ceilings(vectors[rows]).T[
            [block.cell for block in self._blocks]
        ]
        first = ceilings.argmax(axis=0)
        for number in np.unique(first):
            self._scan_block(
                self._blocks[number], vectors, rows[first == number], hidden, lists
            )
        for number in np.flatnonzero((ceilings >= lists.floors(rows)).any(axis=1)):
            is_open = (first != number) & (ceilings[number] >= lists.floors(rows))
            self._scan_block(
                self._blocks[number], vectors, rows[is_open], hidden, lists
            )

    def _scan_block(
        self,
        block: _CandidateBlock,
        vectors: np.ndarray,
        rows: np.ndarray,
        hidden: np.ndarray,
        lists: _TopKAccumulator,
    ) -> None:
        queries = vectors[rows]
        scores = queries @ block.distinct.T
        margin = MARGIN * self._longest * np.linalg.norm(queries, axis=1)
        improves = scores.max(axis=1) + margin >= lists.floors(rows)
        if not improves.any():
            return
        rows = rows[improves]
        scores = self._measure.finish(scores[improves].take(block.copy_of, axis=1))
        _mask_excluded_pairs(scores, rows, block.positions, hidden)
        columns, exists = _take_top_k(scores, lists.count)
        positions = block.positions[columns]
        lists.offer(
            rows,
            np.where(exists, self._exact_scores(vectors[rows], positions), -np.inf),
            positions,
        )

    def _scan_first(
        self,
        end: int,
        vectors: np.ndarray,
        rows: np.ndarray,
        hidden: np.ndarray,
        lists: _TopKAccumulator,
    ) -> None:
        """Score all positions before ``end``."""
        positions = np.broadcast_to(np.arange(end), (len(rows), end))
        scores = self._exact_scores(vectors[rows], positions)
        _mask_excluded_pairs(scores, rows, positions[0], hidden)
        lists.offer(rows, scores, positions)

    def _exact_scores(self, queries: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Each query's scores for its row of positions, summed term by term so that all blocks agree on ties."""
        return (
            self._measure.finish(
                (self._vectors[positions] * queries[:, None]).cumsum(axis=2)[..., -1]
            )
            + 0.0
        )


class _TopKAccumulator:
    """The best scores and positions that each query has been offered so far."""

    def __init__(self, floors: np.ndarray, count: int):
        self.count, self._floors = count, floors
        self._scores = np.full((len(floors), count), -np.inf)
        self._positions = np.zeros((len(floors), count), dtype=np.int64)

    def floors(self, rows: np.ndarray) -> np.ndarray:
        """The scores that a candidate must reach to enter these queries' lists."""
        return np.maximum(self._scores[rows, -1], self._floors[rows])

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, positions: np.ndarray
    ) -> None:
        scores = np.hstack([self._scores[rows], scores])
        positions = np.hstack([self._positions[rows], positions])
        order = np.lexsort((positions, -scores))[:, : self.count]
        self._scores[rows] = np.take_along_axis(scores, order, 1)
        self._positions[rows] = np.take_along_axis(positions, order, 1)

    def to_arrow(self, labels: pa.StructArray) -> pa.ListArray:
        found = (self._scores > -np.inf) & (self._scores >= self._floors[:, None])
        columns = [*labels.take(self._positions[found]).flatten(), self._scores[found]]
        return to_list_array(
            pa.StructArray.from_arrays(columns, [*labels.type.names, "score"]),
            found.sum(axis=1),
        )


def _copies(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector: a label that equal ones share, and how many of those come before it."""
    as_bytes = np.ascontiguousarray(vectors + 0.0).view(f"V{vectors[0].nbytes}").ravel()
    _, kinds, sizes = np.unique(as_bytes, return_inverse=True, return_counts=True)
    places = np.argsort(np.argsort(kinds, kind="stable"))
    return kinds, places - (np.cumsum(sizes) - sizes)[kinds]


def _mask_excluded_pairs(
    scores: np.ndarray, rows: np.ndarray, positions: np.ndarray, hidden: np.ndarray
) -> None:
    """Strike the hidden pairs out of the scores of ascending query numbers and positions."""
    if len(hidden):
        hidden = hidden[np.isin(hidden[:, 1], positions)]
        hidden = hidden[np.isin(hidden[:, 0], rows)]
        scores[
            np.searchsorted(rows, hidden[:, 0]),
            np.searchsorted(positions, hidden[:, 1]),
        ] = -np.inf


def _take_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of each row's greatest scores, and whether there was a score left to take."""
    rows = np.arange(len(scores))
    columns = np.empty((len(rows), count), dtype=np.int64)
    exists = np.empty((len(rows), count), dtype=bool)
    for place in range(count):
        columns[:, place] = column = scores.argmax(axis=1)
        exists[:, place] = scores[rows, column] > -np.inf
        scores[rows, column] = -np.inf
    return columns, exists
