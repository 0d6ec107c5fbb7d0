"""Random-projection spill trees (Liu, Moore, Gray and Yang, 2004) and pairwise comparison within their leaves.

A node's ID is a hash of its path and determines its split direction, so the trees are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.tasks import coarse
from tastemill.llm.tasks.arrays import (
    chunk_ranges,
    splitmix64,
    label_components,
    rebatch_by_group,
)
from tastemill.llm.tasks.geometry import unit_rows

PLACEMENT_SCHEMA = "point long, node long, parent_size long"
CANDIDATE_SCHEMA = "point long, node long, size long"
LINK_RESULT_SCHEMA = "point long, n_links long, joins long"

_N_DIRECTIONS = 1024
_VALUES_PER_BATCH = 1 << 20
# Exceeds the rounding error of a squared distance.
_TOLERANCE = 1e-9


def descend(
    batches: Iterable[pa.RecordBatch], spill: float, seed: int
) -> Iterator[pa.RecordBatch]:
    """Route each point's ``embedding`` from its ``splits`` (node, size, levels) to descendant nodes.

    A vector whose projection is within ``spill`` of a split is assigned to both children.
    """
    for batch in batches:
        n_dims = pc.max(batch["embedding"].value_lengths()).as_py()
        directions = (
            np.random.default_rng(seed)
            .standard_normal((n_dims or 1, _N_DIRECTIONS))
            .T.copy()
        )
        for start, end in chunk_ranges(
            batch["splits"].value_lengths().to_numpy() * directions.shape[1],
            _VALUES_PER_BATCH,
        ):
            yield from _descend_block(batch[start:end], directions, spill)


def screen_leaves(
    batches: Iterable[pa.RecordBatch], distance: float
) -> Iterator[pa.RecordBatch]:
    """Yield candidate groups of points in each leaf that may be within ``distance``, based on their quantised ``code``.

    A group's ID (``node``) is a hash of its members, so the same group gets the same ID in every tree.
    """
    for batch, bounds in rebatch_by_group(batches, "node"):
        (unit_vectors, errors), pairs = coarse.decode(batch["code"]), []
        for start, end in pairwise(bounds.tolist()):
            radii = distance + np.add.outer(errors[start:end], errors[start:end])
            is_candidate = (
                2 - 2 * unit_vectors[start:end] @ unit_vectors[start:end].T
                <= radii**2 + _TOLERANCE
            )
            pairs.append(start + np.argwhere(np.triu(is_candidate, 1)))
        points = batch["point"].to_numpy()
        components = label_components(len(batch), *np.concatenate(pairs).T)
        group_ids = np.zeros(len(batch), np.uint64)
        sizes = np.bincount(components)[components]
        np.add.at(group_ids, components, splitmix64((points + 1).view(np.uint64)))
        candidates = pa.record_batch(
            {
                "point": points,
                "node": group_ids[components].view(np.int64),
                "size": sizes,
            }
        )
        yield candidates.filter(sizes > 1)


def compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked point's link count and the smallest point ID in its tile-local component."""
    for batch, bounds in rebatch_by_group(batches, "tile"):
        unit_vectors = unit_rows(batch["embedding"])
        results = [
            _compare_tile(batch[start:end], unit_vectors[start:end], threshold)
            for start, end in pairwise(bounds.tolist())
        ]
        yield pa.record_batch(
            list(np.hstack(results)), names=["point", "n_links", "joins"]
        )


def _descend_block(
    block: pa.RecordBatch, directions: np.ndarray, spill: float
) -> Iterator[pa.RecordBatch]:
    unit_vectors = unit_rows(block["embedding"])
    points = block["point"].to_numpy()
    rows = pc.list_parent_indices(block["splits"]).to_numpy()
    nodes, sizes, levels = map(np.asarray, block["splits"].flatten().flatten())
    while len(rows):
        projections = np.sum(
            unit_vectors[rows]
            * directions[nodes % _N_DIRECTIONS, : unit_vectors.shape[1]],
            axis=1,
        )
        branch, parent_idx = np.nonzero([projections < spill, projections >= -spill])
        nodes = splitmix64((nodes[parent_idx] + branch + 1).view(np.uint64)).view(
            np.int64
        )
        rows = rows[parent_idx]
        sizes = sizes[parent_idx]
        levels = levels[parent_idx] - 1
        done = levels == 0
        yield pa.record_batch(
            {
                "point": points[rows[done]],
                "node": nodes[done],
                "parent_size": sizes[done],
            }
        )
        rows = rows[~done]
        nodes = nodes[~done]
        sizes = sizes[~done]
        levels = levels[~done]


def _compare_tile(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Link similar points in a tile, skipping pairs within the same core.

    To avoid double counting, a pair that shares several leaves is counted only in the leaf with the smallest ID.
    """
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1) & (
        tile["part"].to_numpy()[:, None] == tile["partner"].to_numpy()
    )
    adjacency &= tile["core"].to_numpy()[:, None] != tile["core"].to_numpy()
    adjacency |= adjacency.T
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    if not len(linked_rows):
        return np.zeros((3, 0), np.int64)
    tile = tile.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]
    leaves = tile["leaves"].flatten().to_numpy()
    rows = pc.list_parent_indices(tile["leaves"]).to_numpy()
    is_earlier_leaf = leaves < tile["leaf"][0].as_py()
    unique_leaves, columns = np.unique_inverse(leaves[is_earlier_leaf])
    membership = np.zeros((len(tile), len(unique_leaves)), np.float32)
    membership[rows[is_earlier_leaf], columns] = 1
    adjacency &= membership @ membership.T == 0
    points = tile["point"].to_numpy()
    n_links = adjacency @ tile["n_copies"].to_numpy()
    return np.stack(
        [points, n_links, points[label_components(len(tile), *np.nonzero(adjacency))]]
    )[:, n_links > 0]
