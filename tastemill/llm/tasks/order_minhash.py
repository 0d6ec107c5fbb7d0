"""Order MinHash over word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019) and candidate verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tastemill.llm.tasks.alignment import within_distance
from tastemill.llm.tasks.arrays import (
    BLOCK_BYTES,
    Ragged,
    lengths_to_bounds,
    chunk_ranges,
    from_binary,
    concat_ranges,
    run_bounds,
    splitmix64,
    rebatch_by_group,
)
from tastemill.llm.tasks.words import GOLDEN_RATIO_64, hash_words
from tastemill.tasks.arrow import to_list_array

SKETCH_TYPE = "struct<wording:binary,n_words:long,buckets:array<long>>"

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_CELLS_PER_BATCH = 1 << 22


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash each window of ``size`` consecutive words. A shorter non-empty row produces a single shingle."""
    padded = np.insert(
        words.values.astype(np.uint64), np.repeat(words.bounds[1:], size - 1), 0
    )
    hashes = np.zeros(max(0, len(padded) - size + 1), np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    starts = words.bounds[:-1] + (size - 1) * np.arange(words.n_rows)
    return Ragged(
        splitmix64(hashes[concat_ranges(starts, counts)]), lengths_to_bounds(counts)
    )


def label_occurrences(ngrams: Ragged) -> Ragged:
    """Make shingles unique within each row by mixing the occurrence number into the hash of each repeat."""
    keys = ngrams.values + ngrams.owners().view(np.uint64)
    order = np.argsort(keys)
    counts = np.diff(run_bounds(keys[order]))
    repeated = order[np.repeat(counts > 1, counts)]
    repeated = repeated[np.lexsort((repeated, keys[repeated]))]
    labelled = ngrams.values.copy()
    labelled[repeated] ^= splitmix64(
        concat_ranges(0, counts[counts > 1]).view(np.uint64) * (labelled[repeated] | 1)
    )
    return Ragged(labelled, ngrams.bounds)


def sketch(
    texts: Ragged, shingle_size: int, n_sketches: int, sketch_length: int, seed: int
) -> pa.StructArray:
    """Return each text's word digest, word count and one LSH bucket per sketch. Texts with no words get no buckets.

    A sketch consists of the lowest-ranked labelled shingles under a random permutation, listed in text order.
    """
    words = hash_words(texts)
    labelled = label_occurrences(shingles(words, shingle_size))
    non_empty = labelled.lengths > 0
    starts = labelled.bounds[:-1][non_empty]
    positions = np.arange(len(labelled.values), dtype=np.uint64)
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=n_sketches, dtype=np.uint64)
        | 1
    )
    buckets = np.tile(multipliers, (len(starts), 1))
    for sketch_index, multiplier in enumerate(multipliers):
        sort_keys = labelled.values * multiplier
        min_positions = []
        sort_keys &= ~_POSITION_MASK
        sort_keys |= positions
        for _ in range(sketch_length):
            min_positions.append(
                np.minimum.reduceat(sort_keys, starts) & _POSITION_MASK
            )
            sort_keys[min_positions[-1]] |= ~_POSITION_MASK
        for position in np.sort(min_positions, axis=0):
            buckets[:, sketch_index] = splitmix64(
                buckets[:, sketch_index] + labelled.values[position]
            )
    digests = pa.array(map(xxh3_128_digest, words.rows()), pa.binary())
    fields = (
        digests,
        words.lengths,
        to_list_array(buckets.view(np.int64).ravel(), non_empty * n_sketches),
    )
    return pa.StructArray.from_arrays(fields, ["wording", "n_words", "buckets"])


def link_tiles(
    batches: Iterable[pa.RecordBatch], shingle_size: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges between near-duplicate documents in each tile, given (tile, doc, component, words) rows."""
    for batch, bounds in rebatch_by_group(batches, "tile"):
        for start, end in chunk_ranges(
            np.diff(from_binary(batch["words"]).bounds[bounds]), BLOCK_BYTES
        ):
            block = batch[bounds[start] : bounds[end]]
            ngrams = shingles(from_binary(block["words"], np.uint32), shingle_size)
            labelled, doc_ids, edges = (
                label_occurrences(ngrams),
                block["doc"].to_numpy(),
                [],
            )
            for low, high in pairwise(
                (bounds[start : end + 1] - bounds[start]).tolist()
            ):
                components = block["component"][low:high].to_pylist()
                pairs = _spanning_pairs(
                    ngrams.part(low, high),
                    labelled.part(low, high),
                    components,
                    threshold,
                )
                edges += [
                    (doc_ids[low + left], doc_ids[low + right]) for left, right in pairs
                ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T),
                names=["left", "right"],
            )


def _spanning_pairs(
    ngrams: Ragged, labelled: Ragged, components: list[int], threshold: float
) -> Iterator[tuple]:
    """Yield a spanning forest of the similarity graph, skipping alignment for pairs already in one component.

    Each shingle found only in the longer text costs an edit. This lower bound prunes most pairs with no false negatives.
    """
    max_lengths = np.maximum.outer(ngrams.lengths, ngrams.lengths)
    max_edits = ((1 - threshold) * max_lengths + 1e-9).astype(np.int64)
    slack = max_edits - (max_lengths - _pairwise_overlap_counts(labelled))
    rows, columns = np.nonzero(np.triu(slack >= 0, 1))
    candidate_order = np.argsort(-slack[rows, columns])
    texts = list(ngrams.rows())
    for left, right in zip(
        rows[candidate_order].tolist(), columns[candidate_order].tolist()
    ):
        left_root, right_root = components[left], components[right]
        if left_root != right_root and within_distance(
            texts[left], texts[right], int(max_edits[left, right])
        ):
            components = [
                left_root if component == right_root else component
                for component in components
            ]
            yield left, right


def _pairwise_overlap_counts(labelled: Ragged) -> np.ndarray:
    """Count the values shared by each pair of distinct rows."""
    order = np.argsort(labelled.values)
    counts = np.diff(run_bounds(labelled.values[order]))
    postings = Ragged(
        labelled.owners()[order[np.repeat(counts > 1, counts)]],
        lengths_to_bounds(counts[counts > 1]),
    )
    overlaps = np.zeros((labelled.n_rows, labelled.n_rows))
    chunk_size = _CELLS_PER_BATCH // labelled.n_rows
    for start in range(0, postings.n_rows, chunk_size):
        chunk = postings.part(start, start + chunk_size)
        incidence = np.zeros((chunk.n_rows, labelled.n_rows), np.float32)
        incidence[chunk.owners(), chunk.values] = 1
        overlaps += incidence.T @ incidence
    return overlaps
