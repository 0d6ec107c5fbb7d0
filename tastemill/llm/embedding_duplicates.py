"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Identical vectors are deduplicated into one *point*. Each tree splits a label's points by random hyperplanes until
its nodes are small. Only quantized codes are shuffled to the leaves, where an exact bound prunes most points. The
remaining candidate groups are deduplicated across trees and verified on their full vectors. Tasks return link counts
and enough edges to preserve connectivity, so the full set of matching pairs is never materialized.

The points within half the maximum distance of a cluster's centre form its *core*. Every pair in a core is linked,
so they are counted without being compared, and a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tastemill.llm.components import connected_components
from tastemill.llm.joins import annotate, lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.tasks import coarse
from tastemill.llm.tasks.forest import (
    LINK_RESULT_SCHEMA,
    PLACEMENT_SCHEMA,
    CANDIDATE_SCHEMA,
    compare_tiles,
    descend,
    screen_leaves,
)
from tastemill.llm.tasks.geometry import padded_rows, unit_rows
from tastemill.llm.vectors import is_valid_vector
from tastemill.operators.frames import union_by_name

_MIN_SPLIT_LEVELS = 2
# Approximate sample size for estimating a cluster's centre. Any centre gives the same links; a good one saves comparisons.
_CENTRE_POINTS = 512
# Safety margin larger than the floating-point error of a distance.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for the spill tree forest.

    ``spill`` is the overlap on each side of a split, as a fraction of the maximum distance the threshold allows.
    With the defaults, a split separates a pair at the threshold with probability 0.02. The probability that
    all trees miss the pair is 3e-7 at depth 8 and 2e-3 at depth 30.
    """

    n_trees: int = 8
    leaf_size: int = 256
    spill: float = 0.4
    seed: int = 0


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, and add n_links, component_id and kept.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest vec_id in the connected
    component, and ``kept`` is true if that is the row's own id. Vectors are only compared with those of the same
    dimension and, if ``within`` names a column, the same non-null value in it. Rows with a null id, and vectors that
    are null, zero or have null or non-finite elements, are never linked. Duplicate rows are linked to each other.
    """
    group_key = col(within).cast("string") if within else lit("")
    vector = col("embedding").cast("array<double>")
    hash_halves = [
        xxhash64(lit(half), group_key, vector).alias(f"half{half}") for half in range(2)
    ]
    fingerprint = when(is_valid_vector() & group_key.isNotNull(), struct(*hash_halves))
    valid_vectors = vectors.select(
        fingerprint.alias("identity"),
        "vec_id",
        "embedding",
        xxhash64(group_key, size(vector)).alias("root"),
    ).filter(col("identity").isNotNull())
    with ScratchSpace(vectors.sparkSession) as scratch:
        deduplicated = valid_vectors.groupBy("identity", "root").agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first("embedding").alias("embedding"),
        )
        points = scratch.table(
            deduplicated.withColumn("point", monotonically_increasing_id())
        )
        max_distance = math.sqrt(max(0.0, 2 - 2 * threshold))
        with ScratchSpace(vectors.sparkSession) as tree_scratch:
            leaves = _assign_leaves(points, max_distance, forest, tree_scratch)
            candidates = scratch.table(
                _find_candidate_groups(points, leaves, max_distance, forest.leaf_size)
            )
        cores = _assign_cluster_cores(
            points,
            candidates.filter(col("size") > forest.leaf_size),
            max_distance / 2,
            scratch,
        )
        tiles = _tiles(points, candidates, cores.drop("n_links"), forest.leaf_size)
        tile_results = tiles.mapInArrow(
            partial(compare_tiles, threshold=threshold), LINK_RESULT_SCHEMA
        )
        link_results = scratch.table(
            tile_results.unionByName(cores.withColumnRenamed("core", "joins"))
        )
        link_summary = materialize_result(
            _summarize_links(points, link_results, scratch)
        )

    def build_output_columns(row: Column) -> dict[str, Column]:
        component_id = coalesce("component_id", row["vec_id"]).cast("long")
        n_links = coalesce("n_links", lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(row["vec_id"]),
        }

    return annotate(
        vectors, {"identity": fingerprint}, link_summary, build_output_columns
    )


def _assign_leaves(
    points: DataFrame, distance: float, forest: ForestSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return each point's leaves (node) and their sizes.

    Each iteration counts the points in the new nodes and splits oversized nodes by the estimated number of levels
    needed. A node that retains more than half of its parent's points is a dense cluster that hyperplanes
    barely separate, so it stays a leaf.
    """
    spill_margin = forest.spill * distance
    levels = greatest(
        ceil(log2(col("size") / forest.leaf_size)) + 2, lit(_MIN_SPLIT_LEVELS)
    ).alias("levels")
    root_nodes = explode(
        array(*[xxhash64("root", lit(tree)) for tree in range(forest.n_trees)])
    ).alias("node")
    root_sizes = points.groupBy("root").agg(count("*").alias("size"))
    frontier = lookup_by_integer_key(
        points.select("point", "root"), root_sizes, "root"
    ).select("point", "size", root_nodes)
    leaves = []
    should_split = (col("size") > forest.leaf_size) & (
        col("size") * 2 <= col("parent_size")
    )
    while True:
        splits = frontier.groupBy("point").agg(
            collect_list(struct("node", "size", levels)).alias("splits")
        )
        active_points = points.select("point", "embedding").join(splits, "point")
        assignments = scratch.table(
            active_points.mapInArrow(
                partial(descend, spill=spill_margin, seed=forest.seed), PLACEMENT_SCHEMA
            )
        )
        with_sizes = lookup_by_integer_key(
            assignments,
            assignments.groupBy("node").agg(count("*").alias("size")),
            "node",
        )
        with_sizes, n_remaining = scratch.measured(with_sizes, count_if(should_split))
        frontier = with_sizes.filter(should_split)
        leaves.append(with_sizes.filter(~should_split))
        if not n_remaining:
            return union_by_name(leaves)


def _find_candidate_groups(
    points: DataFrame, leaves: DataFrame, distance: float, leaf_size: int
) -> DataFrame:
    """Prune leaves to the distinct groups that may contain a link. Oversized leaves (clusters) are not pruned."""

    @arrow_udf("binary")
    def quantize(embeddings: pa.Array) -> pa.Array:
        return coarse.encode(embeddings)

    point_leaves = (
        leaves.filter(col("size").between(2, leaf_size))
        .groupBy("point")
        .agg(collect_list("node").alias("own"))
    )
    quantized = points.select("point", quantize("embedding").alias("code")).join(
        point_leaves, "point"
    )
    members = quantized.select(
        explode("own").alias("node"), "point", "code"
    ).repartition("node")
    groups = members.sortWithinPartitions("node").mapInArrow(
        partial(screen_leaves, distance=distance), CANDIDATE_SCHEMA
    )
    return groups.distinct().union(
        leaves.filter(col("size") > leaf_size).select(*groups.columns)
    )


def _assign_cluster_cores(
    points: DataFrame, clusters: DataFrame, radius: float, scratch: ScratchSpace
) -> DataFrame:
    """Return each core point with its core's smallest point id (core) and its link count within that core.

    Each tree finds a cluster or fragments of it. A point is assigned only to the core of the largest fragment.
    """

    @arrow_udf("array<double>")
    def estimate_centre(groups: pa.Array) -> pa.Array:
        return pa.array(
            [np.median(unit_rows(group.values), axis=0) for group in groups],
            pa.list_(pa.float64()),
        )

    @arrow_udf("boolean")
    def is_within_radius(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(unit_rows(embeddings) - padded_rows(centres), axis=1)
            < radius - _TOLERANCE
        )

    members = clusters.join(points.select("point", "n_copies", "embedding"), "point")
    samples_by_node = members.filter(
        pmod(xxhash64("point"), "size") < _CENTRE_POINTS
    ).groupBy("node")
    centres = scratch.table(
        samples_by_node.agg(estimate_centre(collect_list("embedding")).alias("centre"))
    )
    within_radius = lookup_by_integer_key(members, centres, "node").filter(
        is_within_radius("embedding", "centre")
    )
    largest_node = F.max(struct("size", "node"))["node"].alias("node")
    core_members = scratch.table(
        within_radius.groupBy("point", "n_copies").agg(largest_node)
    )
    core_stats = core_members.groupBy("node").agg(
        F.min("point").alias("core"), F.sum("n_copies").alias("n_rows")
    )
    cores = lookup_by_integer_key(core_members, core_stats, "node")
    return scratch.table(
        cores.selectExpr("point", "core", "n_rows - n_copies AS n_links")
    )


def _tiles(
    points: DataFrame, leaves: DataFrame, cores: DataFrame, leaf_size: int
) -> DataFrame:
    """Assign each leaf's points to comparison tiles, then partition and sort by tile.

    A leaf's *main* core is its largest core, if that exceeds ``leaf_size``. The main core and the remaining points
    are split into parts separately, with the non-main parts numbered first. A tile is one non-main part,
    alone or paired with any other part.
    """
    with_cores = leaves.join(cores, "point", "left")
    oversized_cores = (
        with_cores.dropna()
        .groupBy("node", "core")
        .count()
        .filter(col("count") > leaf_size)
    )
    main_cores = oversized_cores.groupBy("node").agg(
        F.max(struct("count", "core")).alias("main")
    )
    main_size = coalesce("main.count", lit(0))
    is_main = col("core") == col("main.core")
    # Let parts grow up to 8 * leaf_size to reduce replication of a large cluster's points.
    uncapped_part_size = sqrt(
        greatest(col("size") - main_size, lit(leaf_size)) * leaf_size
    )
    part_size = least(uncapped_part_size, lit(8 * leaf_size))
    point_hash = xxhash64("point")
    n_other = ceil((col("size") - main_size) / part_size)
    n_main = ceil(main_size / part_size)
    assignment = struct(
        col("node").alias("leaf"),
        when(is_main, n_other + pmod(point_hash, n_main))
        .otherwise(pmod(point_hash, n_other))
        .alias("part"),
        when(is_main, n_other).otherwise(n_other + n_main).alias("n_partners"),
    )
    by_point = lookup_by_integer_key(with_cores, main_cores, "node", "left").groupBy(
        "point", coalesce("core", "point").alias("core")
    )
    members = points.join(
        by_point.agg(collect_list(assignment).alias("own")), "point"
    ).select(
        "point",
        "core",
        "n_copies",
        "embedding",
        col("own.leaf").alias("leaves"),
        inline("own"),
    )
    paired = members.filter("n_partners > 0").withColumn(
        "partner", explode(expr("sequence(0, n_partners - 1)"))
    )
    tile_id = xxhash64("leaf", least("part", "partner"), greatest("part", "partner"))
    return (
        paired.withColumn("tile", tile_id)
        .drop("n_partners")
        .repartition("tile")
        .sortWithinPartitions("tile", "point")
    )


def _summarize_links(
    points: DataFrame, link_results: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the link count and component id of each distinct vector that has exact or near duplicates."""
    edges = link_results.filter("point != joins").select(
        col("point").alias("left"), col("joins").alias("right")
    )
    components = connected_components(edges, scratch).withColumnRenamed("node", "point")
    link_counts = (
        link_results.groupBy("point")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "point")
    )
    linked_points = points.join(link_counts, "point", "left").select(
        "identity",
        "first_id",
        (col("n_copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        coalesce("component", "point").alias("component"),
    )
    linked_points = scratch.table(linked_points.filter("n_links > 0"))
    component_ids = linked_points.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_by_integer_key(linked_points, component_ids, "component").select(
        "identity", "n_links", "component_id"
    )
