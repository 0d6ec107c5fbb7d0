import numpy as np
import pyarrow as pa
import pytest

from tastemill.model import Vectors
from tastemill.operators import recommending
from tastemill.operators.search import build_index, explode_ranked_results
from tastemill.plans import dataset_sql
from tastemill.plans.dataset import Dataset
from tastemill.tasks.arrow import from_matrix
from tastemill.tasks.cells import SpacePartitioner, CosineMetric, DotProductMetric
from tastemill.tasks.tile import Tile
from tests.support import (
    assert_same_rows,
    list_checkpoints,
    get_executed_plan,
    solve_ridge,
    select,
    served_vectors,
    brute_force_top_k,
)

parametrize_index_layouts = pytest.mark.parametrize(
    "limits",
    [{}, {"tile_bytes": 2000, "queries_per_block": 15}],
    ids=["broadcast", "distributed"],
)


def make_vectors_df(spark, vectors, id_col):
    rows = [
        (entity_id, [float(x) for x in vector]) for entity_id, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, f"{id_col} string, features array<double>")


def cosine(a, b):
    return round(a @ b / np.linalg.norm(a) / np.linalg.norm(b), 9)


@pytest.fixture(scope="module")
def space():
    """Return user and product vectors. A third of the products share one vector that ranks highly for many users."""
    rng = np.random.default_rng(1)
    shared_vector = np.full(5, 2.1)
    products = {
        f"p{n}": shared_vector if n % 3 == 0 else rng.normal(1, 1, 5)
        for n in range(240)
    }
    products.update(
        {
            "😋": 2 * shared_vector,
            "\N{FULLWIDTH TILDE}": 2 * shared_vector,
            "": -shared_vector,
        }
    )
    return {f"u{n}": rng.normal(0.3, 1, 5) for n in range(50)}, products


@parametrize_index_layouts
def test_search_matches_brute_force(spark, space, limits):
    users = {**space[0], "zero": np.zeros(5)}
    products = {**space[1], "zero": np.zeros(5)}
    results_df = build_index(
        make_vectors_df(spark, products, "product_id"), **limits
    ).search(make_vectors_df(spark, users, "user_id"), 5)
    ranked_df = explode_ranked_results(results_df, "rank", "score")
    plan = get_executed_plan(ranked_df)
    assert ("SortMergeJoin [slot" in plan) == bool(limits)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert_same_rows(ranked_df.collect(), brute_force_top_k(users, products))


@parametrize_index_layouts
def test_search_returns_top_k_with_any_number_of_exclusions(spark, space, limits):
    users, products = space
    exclusions = [
        (user, product)
        for user, _, product, _ in brute_force_top_k(users, products, 90)
        if user < "u3"
    ]
    exclusions += [("u7", product) for product in products] + [
        ("u8", product) for product in list(products)[2:]
    ]
    exclusions += [("u9", "unknown"), ("stranger", "p1"), *exclusions[:9]]
    index = build_index(make_vectors_df(spark, products, "product_id"), **limits)
    results_df = index.search(
        make_vectors_df(spark, users, "user_id"),
        5,
        spark.createDataFrame(exclusions, ["user_id", "product_id"]),
    )
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(users, products, hidden=set(exclusions)),
    )


@parametrize_index_layouts
def test_item_to_item_cosine_search_matches_brute_force(spark, space, limits):
    _, products = space
    products_df = make_vectors_df(spark, products, "product_id")
    results_df = build_index(
        products_df.withColumnRenamed("product_id", "other"), CosineMetric, **limits
    ).search(products_df, 4)
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(products, products, 4, score=cosine),
    )


@parametrize_index_layouts
def test_large_k_with_ties_matches_brute_force(spark, space, limits):
    users = {**space[0], "zero": np.zeros(5)}
    products = space[1]
    results_df = build_index(
        make_vectors_df(spark, products, "product_id"), **limits
    ).search(make_vectors_df(spark, users, "user_id"), 60)
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(users, products, 60),
    )


def test_ties_across_tiles_are_broken_by_smallest_id(spark, space):
    products = {**space[1], **{f"copy{n:04}": np.full(5, 9.0) for n in range(3000)}}
    users = {"fan": np.ones(5), "zero": np.zeros(5)}
    index = build_index(
        make_vectors_df(spark, products, "product_id"), tile_bytes=20_000
    )
    results_df = index.search(make_vectors_df(spark, users, "user_id"), 5)
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(users, products),
    )


@pytest.mark.parametrize(
    ("rank", "cores"),
    [(50, 2), (100, 30)],
    ids=["rank 50", "rank 100, tiles in several slots"],
)
def test_tiled_search_is_exact_at_tuned_model_ranks(spark, monkeypatch, rank, cores):
    rng = np.random.default_rng(rank)
    users, products = (
        {f"id{n}": rng.normal(size=rank) for n in range(size)} for size in (40, 400)
    )
    users_df = make_vectors_df(spark, users, "user_id")
    products_df = make_vectors_df(spark, products, "product_id")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    results_df = build_index(
        products_df, tile_bytes=4000 * rank, queries_per_block=7
    ).search(users_df, 5)
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(users, products),
    )


def test_cached_index_search_does_not_shuffle_tiles_or_write_checkpoints(spark, space):
    index = build_index(
        make_vectors_df(spark, space[1], "product_id"), tile_bytes=9000
    ).hold()
    checkpoints_before = list_checkpoints(spark)
    plan = get_executed_plan(
        index.search(make_vectors_df(spark, space[0], "user_id"), 5)
    )
    index.release()
    tile_subplan, cache_scan, _ = plan.rpartition("Scan ExistingRDD[user_id")[
        2
    ].partition("InMemoryTableScan")
    assert (
        cache_scan and "Exchange" not in tile_subplan and "Sort [" not in tile_subplan
    )
    assert list_checkpoints(spark) <= checkpoints_before


def test_tile_query_batches_respect_arrow_batch_size(
    spark, space, settings, monkeypatch
):
    class BatchLimitedTile(Tile):
        def answer(self, queries, count):
            if queries.num_rows > 7:
                raise MemoryError(f"{queries.num_rows} queries at a time")
            return super().answer(queries, count)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr("tastemill.operators.search.Tile", BatchLimitedTile)
    users, products = space
    exclusions = [
        (user, product)
        for user, _, product, _ in brute_force_top_k(users, products, 3)
        if user < "u3"
    ]
    index = build_index(
        make_vectors_df(spark, products, "product_id"),
        tile_bytes=4000,
        queries_per_block=20,
    )
    results_df = index.search(
        make_vectors_df(spark, users, "user_id"),
        5,
        spark.createDataFrame(exclusions, ["user_id", "product_id"]),
    )
    assert_same_rows(
        explode_ranked_results(results_df, "rank", "score").collect(),
        brute_force_top_k(users, products, hidden=set(exclusions)),
    )


@parametrize_index_layouts
def test_search_handles_empty_queries_or_candidates(spark, space, limits):
    users_df = make_vectors_df(spark, space[0], "user_id")
    products_df = make_vectors_df(spark, space[1], "product_id")
    assert (
        build_index(products_df, **limits).search(users_df.limit(0), 5).collect() == []
    )
    assert [
        row.best
        for row in build_index(products_df.limit(0), **limits)
        .search(users_df, 5)
        .collect()
    ] == [[]] * 50


@pytest.mark.parametrize("measure", [DotProductMetric, CosineMetric])
@pytest.mark.parametrize(
    ("n_rows", "rank"), [(1, 3), (4, 10), (6000, 2), (6000, 10), (3000, 50)]
)
def test_tile_pruning_preserves_exact_top_k(measure, n_rows, rank):
    rng = np.random.default_rng(rank)
    vectors = rng.normal(0.5, 1, (n_rows, rank))
    queries = rng.normal(0.2, 1, (300, rank))
    vectors[::7] = vectors[0]
    tile = Tile(
        pa.table({"id": np.arange(n_rows), "features": from_matrix(vectors)}), measure
    )
    results = tile.answer(
        pa.table({"query": np.arange(300), "features": from_matrix(queries)}), 5
    )["best"].to_pylist()
    for query, top_k in zip(measure.prepare(queries), results):
        scores = measure.finish((measure.prepare(vectors) * query).sum(axis=1))
        assert [entry["id"] for entry in top_k] == list(
            np.argsort(-scores, kind="stable")[:5]
        )


def test_tile_returns_later_duplicates_when_earlier_ones_are_excluded():
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 1, (3000, 4))
    vectors[::3] = 5
    queries = np.repeat([np.ones(4), np.zeros(4)], 4, axis=0)
    exclusions = [None, [0, 1, 6], list(range(1530)), list(range(2998))] * 2
    tile = Tile(
        pa.table({"id": np.arange(3000), "features": from_matrix(vectors)}),
        DotProductMetric,
    )
    results = tile.answer(
        pa.table(
            {
                "query": np.arange(8),
                "features": from_matrix(queries),
                "hidden": exclusions,
            }
        ),
        5,
    )
    for query, excluded_ids, top_k in zip(
        queries, exclusions, results["best"].to_pylist()
    ):
        ranking = np.argsort(-(vectors * query).sum(axis=1), kind="stable")
        assert [entry["id"] for entry in top_k] == list(
            ranking[~np.isin(ranking, excluded_ids or [])][:5]
        )


@pytest.mark.parametrize("measure", [DotProductMetric, CosineMetric])
def test_upper_bounds_are_valid_and_prune_most_cells(measure):
    rng = np.random.default_rng(2)
    vectors, queries = (
        measure.prepare(rng.normal(1, [1, 1, 0.7, 0.2, 0.2], (n, 5)))
        for n in (100_000, 50)
    )
    partitioner = SpacePartitioner(measure, vectors[:5000], depth=8)
    scores = queries @ vectors.T
    upper_bounds = partitioner.ceilings(queries)
    assert (scores <= upper_bounds[:, partitioner.locate(vectors)]).all()
    assert (upper_bounds >= np.sort(scores)[:, [-5]]).mean() < 0.1


def precision_at_five(rows, users, products):
    product_matrix = np.array(list(products.values()))
    fifth_best_scores = {
        user: np.sort(product_matrix @ vector)[-5] for user, vector in users.items()
    }
    assert sorted((row.user_id, row.rec_rank) for row in rows) == [
        (u, n) for u in sorted(users) for n in range(1, 6)
    ]
    assert all(
        row.rating == pytest.approx(users[row.user_id] @ products[row.product_id])
        for row in rows
    )
    return np.mean(
        [row.rating >= fifth_best_scores[row.user_id] - 1e-9 for row in rows]
    )


def test_approx_recommendations_meet_precision_target_at_rank_50(
    spark, large_sample_dir
):
    vectors = Dataset(spark, large_sample_dir).staged_vectors()
    users, products = (
        {key: np.array(v) for key, v in df.collect()}
        for df in (vectors.users, vectors.items)
    )
    rows = recommending.explode_recommendations(
        recommending.recommend_products_approx(vectors)
    ).collect()
    assert 0.95 <= precision_at_five(rows, users, products) < 1
    assert len({row.product_id for row in rows}) < len(products) / 3


def test_approx_recommendations_expand_user_sample_for_diverse_preferences(spark):
    rng = np.random.default_rng(4)
    users, products = (
        {f"{prefix}{n}": rng.normal(size=30) for n in range(800)} for prefix in "up"
    )
    vectors = Vectors(
        make_vectors_df(spark, users, "user_id"),
        make_vectors_df(spark, products, "product_id"),
    )
    rows = recommending.explode_recommendations(
        recommending.recommend_products_approx(vectors, panel_size=6)
    ).collect()
    assert 0.95 <= precision_at_five(rows, users, products) < 1


def reference_fold_in_top_five(data_dir):
    _, products = served_vectors(data_dir)
    latest_ratings_sql = f"""WITH {dataset_sql.COMPLETE_REVIEWS}, {dataset_sql.EVENTS}
        SELECT user_id, product_id, score FROM (FROM complete UNION ALL BY NAME FROM rating_events)
        QUALIFY {dataset_sql.IS_LATEST}"""
    events = select(
        data_dir,
        f"WITH {dataset_sql.EVENTS} SELECT user_id, product_id FROM rating_events",
    )
    active_users = {user for user, product in events if product in products}
    return brute_force_top_k(
        solve_ridge(
            [
                row
                for row in select(data_dir, latest_ratings_sql)
                if row[0] in active_users
            ],
            products,
        ),
        products,
    )


def test_popularity_fallback_excludes_all_seen_products_for_heavy_user(spark):
    ratings_df = spark.range(9000).selectExpr(
        "'fan' AS user_id", "lpad(id, 4, '0') AS product_id", "5.0 AS score"
    )
    seen_df = ratings_df.filter("product_id NOT IN ('4096', '8999')").selectExpr(
        "'heavy' AS user_id", "product_id"
    )
    users_df = spark.createDataFrame([("heavy",), ("new",), ("fan",)], ["user_id"])
    rows = recommending.recommend_popular_unseen(
        users_df, ratings_df, seen_df.union(ratings_df.drop("score")), count=3
    ).collect()
    expected = [
        ("heavy", 1, "4096"),
        ("heavy", 2, "8999"),
        ("new", 1, "0000"),
        ("new", 2, "0001"),
        ("new", 3, "0002"),
    ]
    assert sorted(row[:3] for row in rows) == expected
