"""Tests that searching a large catalogue needs disk space for only one query batch, regardless of user count."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tastemill.model import Vectors
from tastemill.operators import search
from tastemill.operators.vocabulary import model_from_vectors
from tastemill.plans.dataset import QueryOutput
from tastemill.sources import workspace
from tastemill.streaming import inference
from tests.odd_tables import make_event_payload
from tests.support import assert_same_rows, list_checkpoints, brute_force_top_k
from tests.test_search import make_vectors_df

RANK = 100

build_tiled_index = partial(search.build_index, tile_bytes=10_000)


@pytest.fixture(scope="module")
def space():
    rng = np.random.default_rng(8)
    return [
        {f"{prefix}{n}": rng.normal(size=RANK) for n in range(size)}
        for prefix, size in (("u", 1200), ("p", 60))
    ]


@pytest.fixture(autouse=True)
def six_turns(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(search, "_QUERIES_PER_TURN", 200, raising=False)


def get_shuffle_sizes(spark):
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_batched_search_bounds_peak_shuffle_disk_usage(spark, space):
    users, products = space
    index = build_tiled_index(make_vectors_df(spark, products, "product_id"))
    users_df = make_vectors_df(spark, users, "user_id")
    sizes_before = get_shuffle_sizes(spark)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: search.explode_ranked_results(
                index.search(users_df, 5), "rank", "score"
            ).collect()
        )
        while not future.done():
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for file, size in get_shuffle_sizes(spark).items()
                    if file not in sizes_before
                ),
            )
            time.sleep(0.02)
    assert_same_rows(future.result(), brute_force_top_k(users, products))
    assert 0 < peak_bytes / sum(vector.nbytes for vector in users.values()) < 6


def test_exclusions_apply_in_every_query_batch(spark, space):
    users, products = space
    exclusions = [
        (user, product) for user, _, product, _ in brute_force_top_k(users, products, 2)
    ]
    exclusions += [("u7", product) for product in products] + [("stranger", "p1")]
    index = build_tiled_index(make_vectors_df(spark, products, "product_id"))
    results_df = index.search(
        make_vectors_df(spark, users, "user_id"),
        5,
        spark.createDataFrame(exclusions, ["user_id", "product_id"]),
    )
    rows = search.explode_ranked_results(results_df, "rank", "score").collect()
    assert_same_rows(rows, brute_force_top_k(users, products, hidden=set(exclusions)))
    assert results_df.count() == len(users)


def test_micro_batch_cleans_up_scratch_tables_after_batched_search(
    spark, space, tmp_path, monkeypatch
):
    monkeypatch.setattr(inference, "build_index", build_tiled_index)
    (users, products), out = space, QueryOutput(spark, tmp_path)
    model = model_from_vectors(
        Vectors(
            make_vectors_df(spark, users, "user_id"),
            make_vectors_df(spark, products, "product_id"),
        )
    )
    messages = [(None, make_event_payload(user)) for user in users]
    out.topic().publish(
        spark.createDataFrame(messages, "msg_key binary, payload binary")
    )
    with inference.Recommender(lambda: model, out.results()) as recommender:
        checkpoints_before = list_checkpoints(spark)
        recommender.run(out.topic().stream(), out.consumer())
        assert list_checkpoints(spark) <= checkpoints_before
    rows = out.results().read().collect()
    actual = [
        (row.user_id, rank, product)
        for row in rows
        for rank, product in enumerate(row.product_ids, start=1)
    ]
    assert sorted(actual) == sorted(
        row[:3] for row in brute_force_top_k(users, products)
    )


def test_scratch_scope_removes_only_its_own_tables_even_on_failure(spark):
    unscoped_df = workspace.create_scratch_table(spark.range(2))
    checkpoints_before = list_checkpoints(spark)
    with workspace.scratch_scope():
        outer_df = workspace.create_scratch_table(spark.range(3))
        with pytest.raises(Exception, match="unreadable"), workspace.scratch_scope():
            workspace.create_scratch_table(outer_df)
            workspace.create_scratch_table(
                outer_df.selectExpr("CAST(raise_error('unreadable') AS bigint) AS id")
            )
        assert workspace.create_scratch_table(outer_df).count() == 3
    assert list_checkpoints(spark) <= checkpoints_before
    assert unscoped_df.count() == 2
