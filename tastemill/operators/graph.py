"""Connected components of the bipartite user-product rating graph."""

from __future__ import annotations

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

from tastemill.operators.frames import union_by_name
from tastemill.operators.skew import join_lookup
from tastemill.sources.workspace import create_scratch_table


def components(pairs: DataFrame) -> DataFrame:
    """Return one row per connected component with its minimum user id and its user, product and rating counts.

    Each user is merged into their most rated product, and each product into its most rated neighbour,
    which contracts most of a typical rating graph. Each later iteration draws a new random order and merges
    every node into the minimum of itself and its neighbours, until no edges remain. This takes a logarithmic
    number of iterations even on long chains (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    if "product_ratings" not in pairs.columns:
        pairs = join_lookup(
            pairs,
            pairs.groupBy("product_id").agg(count("*").alias("product_ratings")),
            "product_id",
        )
    pairs = create_scratch_table(
        pairs.select("user_id", "product_id", "product_ratings")
    )
    product_node = struct((-col("product_ratings")).alias("rarity"), "product_id")
    users = create_scratch_table(
        pairs.groupBy("user_id").agg(
            F.min(product_node).alias("node"), count("*").alias("n_ratings")
        )
    )
    raw_edges = join_lookup(pairs, users, "user_id").select(
        "node", product_node.alias("neighbour")
    )
    nodes = union_by_name(
        [
            users.select(
                "node",
                col("user_id").alias("first_user_id"),
                lit(1).alias("n_users"),
                "n_ratings",
            ),
            pairs.drop("user_id")
            .distinct()
            .select(product_node.alias("node"), lit(1).alias("n_products")),
        ]
    )
    nodes = _aggregate_nodes(nodes)
    edges = _deduplicate_edges(raw_edges)
    iteration = 0
    while not edges.isEmpty():
        merge_targets = create_scratch_table(_find_merge_targets(edges, iteration))
        nodes = _aggregate_nodes(_remap_nodes(nodes, merge_targets, "node"))
        edges = _deduplicate_edges(
            _remap_nodes(
                _remap_nodes(edges, merge_targets, "node"), merge_targets, "neighbour"
            )
        )
        iteration += 1
    return nodes.drop("node")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return create_scratch_table(
        edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()
    )


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node that has an edge to the ``target`` node it merges into."""

    def build_sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    endpoints = explode(array("node.product_id", "neighbour.product_id")).alias(
        "source"
    )
    candidates = edges.select(
        least(build_sort_key("node"), build_sort_key("neighbour")).alias("offer"),
        endpoints,
    )
    return candidates.groupBy("source").agg(F.min("offer")["node"].alias("target"))


def _remap_nodes(df: DataFrame, merge_targets: DataFrame, node_col: str) -> DataFrame:
    joined = join_lookup(
        df.withColumn("source", col(node_col)["product_id"]),
        merge_targets,
        "source",
        "left",
    )
    return joined.withColumn(node_col, coalesce("target", node_col)).drop(
        "source", "target"
    )


def _aggregate_nodes(nodes: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_users", "n_products", "n_ratings")
    ]
    return nodes.groupBy("node").agg(
        F.min("first_user_id").alias("first_user_id"), *sum_exprs
    )
