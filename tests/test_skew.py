"""Tests for operators on skewed keys and graphs with long chains."""

from itertools import accumulate

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tastemill.model import USER
from tastemill.operators import graph, preparation, vocabulary
from tastemill.operators.skew import (
    join_lookup,
    with_row_number,
    with_running_aggregate,
    top_n_per_group,
)
from tests.support import assert_same_rows, get_executed_plan

PAIRS_SCHEMA = "user_id string, product_id string"


def make_skewed_df(spark, n_rows):
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    return spark.range(n_rows, numPartitions=16).select(
        key.alias("key"), "id", F.hash("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = make_skewed_df(spark, 300_000)
    lookup_df = df.groupBy("key").count().filter("count > 200")
    actual_df, expected_df = (
        joined_df.groupBy("key").agg(F.sum(F.hash("*")))
        for joined_df in (
            join_lookup(df, lookup_df, "key", how),
            df.join(lookup_df, "key", how),
        )
    )
    assert "skew=true" in get_executed_plan(actual_df)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_join_lookup_never_matches_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("a ", 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [(None, "null"), ("a", "found")], "key string, label string"
    )
    joined_df = join_lookup(df, lookup_df, "key", "left")
    assert_same_rows(
        joined_df.collect(), [(None, 1, None), ("a", 2, "found"), ("a ", 3, None)]
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_n_per_group(make_skewed_df(spark, 3000), ["key"], ["value"], 5)
    )
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    ("combine", "plain"), [(F.sum, int.__add__), (F.min, min), (F.max, max)]
)
def test_running_aggregate_spans_range_partitions_of_hot_key(
    spark, settings, combine, plain
):
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result_df = with_running_aggregate(
        make_skewed_df(spark, 6000),
        ["key"],
        [desc("id")],
        combine,
        col("value"),
        "before",
    )
    groups = {}
    for row in sorted(result_df.collect(), key=lambda row: -row.id):
        groups.setdefault(row.key, []).append(row)
    assert sum(map(len, groups.values())) == 6000
    for rows in groups.values():
        assert [row.before for row in rows] == [
            None,
            *accumulate((row.value for row in rows[:-1]), plain),
        ]
    rows_with_partition_id = result_df.select(
        "key", "before", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == "hot"}) > 3


def test_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = with_row_number(
        make_skewed_df(spark, 5000), ["key", desc("id")], "position"
    ).collect()
    assert [
        row.position for row in sorted(rows, key=lambda row: (row.key, -row.id))
    ] == list(range(5000))


def test_vocabulary_matches_string_indexer_and_adds_new_ids_once(spark):
    ratings_df = spark.createDataFrame([(user,) for user in "bbaacddd"], [USER.id])
    vocab_df = vocabulary.fit(ratings_df, USER)
    labels = StringIndexer(inputCol=USER.id, outputCol="index").fit(ratings_df).labels
    assert [row.user_id for row in vocab_df.orderBy(USER.index).collect()] == labels
    new_ratings_df = spark.createDataFrame([(user,) for user in "axzzy"], [USER.id])
    extended_df = vocabulary.extend(vocab_df, new_ratings_df, USER)
    assert sorted(
        extended_df.filter("is_new").select(USER.index, USER.id).collect()
    ) == [(4, "z"), (5, "x"), (6, "y")]
    assert (
        vocabulary.extend(extended_df, new_ratings_df, USER).filter("is_new").isEmpty()
    )


def test_k_core_removes_sparse_chain_left_by_single_pass_filter(spark):
    core_edges = [(user, product) for user in ("a", "b") for product in ("p0", "q")]
    chain_edges = [(f"u{n}", f"p{n + step}") for n in range(8) for step in (0, 1)]
    pairs_df = spark.createDataFrame(core_edges + chain_edges, PAIRS_SCHEMA)
    assert_same_rows(
        [row[:2] for row in preparation.apply_density_filter(pairs_df, 2, 2).collect()],
        core_edges + chain_edges[:-1],
    )
    assert_same_rows(preparation.compute_k_core(pairs_df, 2, 2).collect(), core_edges)
    assert preparation.compute_k_core(pairs_df, 3, 2).isEmpty()


def test_connected_components_with_long_chain_star_and_overlapping_ids(spark):
    chain_edges = [(f"c{n:03}", f"p{n + step}") for n in range(300) for step in (0, 1)]
    star_edges = [(f"s{n:03}", "hub") for n in range(300)]
    overlapping_id_edges = [("x", "y"), ("y", "x")]
    rows = graph.components(
        spark.createDataFrame(
            chain_edges + star_edges + overlapping_id_edges, PAIRS_SCHEMA
        )
    ).collect()
    assert_same_rows(
        rows,
        [
            ("c000", 300, 301, 600),
            ("s000", 300, 1, 300),
            ("x", 1, 1, 1),
            ("y", 1, 1, 1),
        ],
    )
