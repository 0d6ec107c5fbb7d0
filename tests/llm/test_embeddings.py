import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import embedding_duplicates, neighbours, queries
from tastemill.llm.embedding_duplicates import ForestSettings, find_embedding_duplicates
from tastemill.llm.neighbours import IndexSettings, IndexLayout
from tastemill.llm.tasks import coarse
from tastemill.llm.tasks.dimension_scan import random_rotation, prune_candidates
from tastemill.llm.tasks.forest import screen_leaves
from tastemill.llm.tasks.geometry import unit_rows
from tests.llm.support import (
    EMBEDDINGS,
    find_connected_components,
    read_sample_table,
    table,
)
from tests.support import assert_same_rows

EMBEDDING_DIM = 24
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *(
        [value] + [1.0] * (EMBEDDING_DIM - 1)
        for value in (None, np.nan, np.inf, -np.inf)
    ),
]


def units(vectors):
    vectors = np.array(vectors, np.float32).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_nearest_neighbours(vectors, query_ids, count=5):
    unit_vectors = units(vectors)
    for query_id in query_ids:
        scores = np.sum(unit_vectors * unit_vectors[query_id], axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:count], start=1)
        )


@pytest.fixture(scope="module")
def vectors():
    """Generate a dense cluster, near-duplicate pairs, exact duplicates and unrelated vectors.

    The cluster makes up a third of the vectors and has cosine similarities on both sides of 0.98.
    """
    rng = np.random.default_rng(4)
    unrelated = rng.normal(size=(300, EMBEDDING_DIM))
    centre = np.ones(EMBEDDING_DIM)
    perturbed = unrelated[:150] * rng.uniform(0.1, 9, (150, 1))
    perturbed += (
        0.18
        * np.abs(perturbed).mean(axis=1, keepdims=True)
        * rng.normal(size=perturbed.shape)
    )
    cluster = centre + 0.14 * rng.normal(size=(250, EMBEDDING_DIM))
    return rng.permutation(
        np.vstack(
            [unrelated, perturbed, cluster, *[cluster[:2]] * 20, 4 * unrelated[:5]]
        )
    ).astype(np.float32)


@pytest.fixture(scope="module")
def rows(vectors):
    valid_rows = [
        (vec_id, vector, vec_id % 7 // 5)
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    return (
        valid_rows
        + [(-1 - n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)]
        + [(None, valid_rows[0][1], 0)]
    )


class TestDuplicates:
    @pytest.mark.parametrize("leaf_size", [256, 8], ids=["shallow trees", "deep trees"])
    def test_links_and_components_match_brute_force(
        self, spark, vectors, rows, leaf_size
    ):
        edge_case_rows = [
            (5000, rows[0][1], None),
            (5001, rows[0][1], None),
            (5002, [*rows[0][1], 0.0], 0),
        ]
        result_df = find_embedding_duplicates(
            table(spark, rows + edge_case_rows, EMBEDDINGS),
            0.98,
            "label",
            ForestSettings(8, leaf_size),
        )
        labels = np.array([label for _, _, label in rows[: len(vectors)]])
        adjacency = (units(vectors) @ units(vectors).T >= 0.98) & (
            labels[:, None] == labels
        )
        component_ids = find_connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        )
        expected = [
            (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
            for n in range(len(vectors))
        ]
        expected += [
            (vec_id, 0, vec_id, True)
            for vec_id, _, _ in rows[len(vectors) :] + edge_case_rows
        ]
        assert_same_rows(
            result_df.select("vec_id", "n_links", "component_id", "kept").collect(),
            expected,
        )

    def test_dense_cluster_links_are_counted_without_comparing_all_pairs(
        self, spark, monkeypatch
    ):
        rng = np.random.default_rng(3)
        make_tiles = embedding_duplicates._tiles
        pair_counts = []

        def spy_on_tiles(*args):
            tiles_df = make_tiles(*args)
            pair_counts.extend(
                size * (size - 1) // 2
                for _, size in tiles_df.groupBy("tile").count().collect()
            )
            return tiles_df

        monkeypatch.setattr(embedding_duplicates, "_tiles", spy_on_tiles)
        cluster, border_points = (
            1 + spread * rng.normal(size=(n, EMBEDDING_DIM))
            for n, spread in ((3000, 0.04), (12, 0.19))
        )
        embeddings = np.vstack(
            [
                cluster,
                cluster[:50],
                border_points,
                rng.normal(size=(100, EMBEDDING_DIM)),
            ]
        ).astype(np.float32)
        embeddings_df = table(spark, list(enumerate(embeddings.tolist())), EMBEDDINGS)
        actual = (
            find_embedding_duplicates(
                embeddings_df, forest=ForestSettings(leaf_size=32)
            )
            .orderBy("vec_id")
            .collect()
        )
        adjacency = units(embeddings) @ units(embeddings).T >= 0.98
        assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
        assert all(
            row.component_id == 0
            for row in actual
            if adjacency[row.vec_id, :3000].any()
        )
        assert sum(pair_counts) < 3000**2 / 4

    def test_quantization_error_is_within_reported_bound(self):
        rng = np.random.default_rng(1)
        embeddings = pa.array(
            [rng.standard_cauchy(size) for size in rng.integers(1, 41, 500)]
            + [np.full(40, -1e300)]
        )
        decoded, error_bounds = coarse.decode(coarse.encode(embeddings))
        actual_errors = np.linalg.norm(decoded - unit_rows(embeddings), axis=1)
        assert (actual_errors <= error_bounds + 1e-12).all() and (
            error_bounds < actual_errors + 0.01
        ).all()

    def test_screening_drops_isolated_points_and_assigns_same_group_id_across_leaves(
        self,
    ):
        rng = np.random.default_rng(2)
        unrelated = rng.normal(size=(40, 64))
        codes = coarse.encode(
            pa.array([*unrelated, unrelated[0] + 0.15 * rng.normal(size=64)])
        )
        points = [*range(20), 40, 40, 0, *range(20, 40)]
        leaves = pa.record_batch(
            {"node": [1] * 21 + [2] * 22, "point": points, "code": codes.take(points)}
        )
        actual = pa.Table.from_batches(screen_leaves([leaves], 0.2)).to_pydict()
        assert (
            actual["point"] == [0, 40, 40, 0]
            and actual["size"] == [2] * 4
            and len(set(actual["node"])) == 1
        )

    def test_duplicate_rows_link_to_each_other(self, spark):
        result_df = find_embedding_duplicates(
            table(spark, [(1, [1.0, 2.0])] * 2 + [(2, [2.0, 1.0])], EMBEDDINGS)
        )
        assert sorted(
            result_df.select("vec_id", "n_links", "component_id").collect()
        ) == [(1, 1, 1), (1, 1, 1), (2, 0, 2)]

    def test_empty_input(self, spark):
        assert find_embedding_duplicates(table(spark, [], EMBEDDINGS)).collect() == []

    def test_query_links_only_within_same_label(self, spark, tmp_path):
        rows = [
            (1, [1.0, 0.0], 0),
            (2, [1.0, 0.2], 0),
            (3, [1.0, 0.4], 0),
            (4, [1.0, 0.0], 1),
            (5, [1.0, -0.21], 0),
        ]
        table(spark, rows, EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
        expected = [
            (1, 1, 1, True),
            (2, 2, 1, False),
            (3, 1, 1, False),
            (4, 0, 4, True),
            (5, 0, 5, True),
        ]
        assert (
            sorted(queries.embedding_components(spark, tmp_path).collect()) == expected
        )


class TestNeighbours:
    def test_partial_distance_pruning_drops_most_candidates_and_keeps_true_neighbours(
        self,
    ):
        rng = np.random.default_rng(0)
        points = units(
            np.repeat(rng.normal(size=(100, 128)), 6, axis=0)
            + 0.4 * rng.normal(size=(600, 128))
        )
        rotated = IndexLayout(None, random_rotation(128, 0), None, 0, 16).rotated(
            np.arange(600), points
        )
        truncated = type(rotated)(rotated.ids, rotated.units, rotated.columns[:2])
        radii = np.full(600, 0.45, np.float32)
        assert (
            len(prune_candidates(truncated, truncated, radii, 600, 2.1)[0])
            < 0.02 * 600**2
        )
        query_indices, candidate_indices = prune_candidates(
            rotated, rotated, radii, 5, 2.1
        )
        assert (
            len(candidate_indices) == 600 * 5
            and (query_indices // 6 == candidate_indices // 6).all()
        )

    def test_probing_all_lists_across_shards_matches_brute_force(
        self, spark, vectors, rows
    ):
        embeddings_df = table(spark, rows + rows[:9], EMBEDDINGS)
        index = neighbours.build_index(
            embeddings_df,
            IndexSettings(shard_values=60 * EMBEDDING_DIM, block_width=10),
        )
        result_df = neighbours.search(
            index,
            embeddings_df.filter("vec_id % 5 = 0 OR vec_id < 0"),
            n_probes=1000,
            epsilon=9,
        )
        assert_same_rows(
            result_df.collect(),
            reference_nearest_neighbours(vectors, range(0, len(vectors), 5)),
            1e-12,
        )

    def test_search_returns_all_other_vectors_when_fewer_than_k(
        self, spark, vectors, rows
    ):
        embeddings_df = table(spark, rows[:4], EMBEDDINGS)
        result_df = neighbours.search(
            neighbours.build_index(embeddings_df), embeddings_df, n_probes=1
        )
        assert_same_rows(
            result_df.collect(),
            reference_nearest_neighbours(vectors[:4], range(4)),
            1e-12,
        )

    @pytest.mark.parametrize("n_rows", [0, 1])
    def test_search_returns_no_rows_with_fewer_than_two_vectors(
        self, spark, rows, n_rows
    ):
        embeddings_df = table(spark, rows[:n_rows], EMBEDDINGS)
        assert (
            neighbours.search(
                neighbours.build_index(embeddings_df), embeddings_df
            ).collect()
            == []
        )

    def test_build_index_rejects_mismatched_dimensions(self, spark):
        with pytest.raises(ValueError, match="of 1 and of 2"):
            neighbours.build_index(
                table(spark, [(1, [1.0]), (2, [1.0, 2.0])], EMBEDDINGS)
            )

    def test_query_recall_on_sample_embeddings(self, spark, large_sample_dir):
        sample = (
            read_sample_table(large_sample_dir, "embeddings")
            .sort_by("vec_id")
            .to_pydict()
        )
        assert sample["vec_id"] == list(range(len(sample["vec_id"])))
        expected = list(
            reference_nearest_neighbours(sample["embedding"], sample["vec_id"][::50])
        )
        actual = sorted(queries.nearest_embeddings(spark, large_sample_dir).collect())
        similarities = units(sample["embedding"]) @ units(sample["embedding"]).T
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert all(
            row.score == pytest.approx(similarities[row.query_id, row.vec_id], 1e-12)
            for row in actual
        )
        assert len(
            {row[::2] for row in actual} & {row[::2] for row in expected}
        ) >= 0.93 * len(expected)
