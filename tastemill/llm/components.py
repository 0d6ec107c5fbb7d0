"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tastemill.llm.joins import lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.tasks.arrays import label_components

LINK_SCHEMA = "left long, right long"
MAX_TASK_LINKS = 500_000


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, max_task_edges: int = MAX_TASK_LINKS
) -> DataFrame:
    """Label each ``node`` in the (left, right) edges with its ``component``, the smallest reachable node id.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. The first iteration
    ranks by id, which collapses stars and cliques. Later ones each use a new random order, giving a logarithmic
    iteration count even on chains. Once at most ``max_task_edges`` edges remain, a single task resolves them.
    """
    labels, n_edges, iteration = None, None, 0
    while n_edges != 0:
        fits_single_task = n_edges is not None and n_edges <= max_task_edges
        node_mapping = scratch.table(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node long, target long"
            )
            if fits_single_task
            else _merge(edges, iteration)
        )
        if labels is None:
            labels = node_mapping.select("node", col("target").alias("label"))
        else:
            labels = scratch.table(_remap_nodes(labels, node_mapping, "label"))
        if fits_single_task:
            break
        sorted_endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        remaining_edges = (
            _remap_nodes(
                _remap_nodes(edges, node_mapping, "left"), node_mapping, "right"
            )
            .filter("left != right")
            .select(*sorted_endpoints)
        )
        (edges, n_edges), iteration = (
            scratch.measured(remaining_edges.distinct(), count("*")),
            iteration + 1,
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_by_integer_key(labels, component_ids, "label").select(
        "node", "component"
    )


def _merge(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            (xxhash64(lit(iteration), node_col) if iteration else lit(0)).alias("draw"),
            col(node_col).alias("node"),
        )

    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        least(sort_key("left"), sort_key("right")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _remap_nodes(df: DataFrame, node_mapping: DataFrame, column: str) -> DataFrame:
    joined = lookup_by_integer_key(
        df, node_mapping.withColumnRenamed("node", column), column, "left"
    )
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_indices = np.unique_inverse(
        np.stack([edges["left"].to_numpy(), edges["right"].to_numpy()])
    )
    yield pa.record_batch(
        {
            "node": nodes,
            "target": nodes[label_components(len(nodes), *endpoint_indices)],
        }
    )
