import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tastemill.jobs.reindexing import IndexedLists
from tastemill.model import Model
from tastemill.operators import recommending
from tastemill.operators.preparation import get_latest_ratings
from tastemill.plans.dataset import Dataset
from tastemill.sources import tables, workspace
from tastemill.sources.model_store import ModelStore, ModelUnavailable, read_mllib_model
from tastemill.sources.tables import (
    BatchTable,
    BucketedTable,
    SnapshotTable,
    create_literal_df,
)
from tastemill.streaming.consumer import Consumer
from tastemill.streaming.inference import Recommender
from tests.support import assert_same_rows, get_executed_plan, count_scanned_rows

COUNTS_SCHEMA = "key string, n bigint"


def add_counts(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def with_failing_column(rows, column):
    return rows.withColumn(
        column, raise_error("disk full").cast(rows.schema[column].dataType)
    )


class TestTables:
    def test_snapshot_replace_is_atomic(self, spark, tmp_path):
        table = SnapshotTable(spark, tmp_path)
        with pytest.raises(FileNotFoundError):
            table.read()
        first_snapshot = table.replace(spark.range(3))
        with pytest.raises(Exception, match="disk full"):
            table.replace(with_failing_column(spark.range(9), "id"))
        assert table.read().count() == 3
        table.replace(spark.range(5))
        assert (first_snapshot.count(), table.read().count()) == (3, 5)

    def test_compaction_limits_parts_and_counts_each_batch_once(self, spark, tmp_path):
        table = BatchTable(
            spark, tmp_path, COUNTS_SCHEMA, add_counts, fold=3, reader_grace_seconds=0
        )
        table.seed(create_literal_df(spark, [("all", 100)], COUNTS_SCHEMA))
        batch_ids = [0, 1, 2, 3, 5, 7, 8, 9, 10, 28, 29]
        for batch_id in batch_ids:
            for _ in range(2):
                table.append(
                    create_literal_df(
                        spark, [("all", 1), (str(batch_id), 1)], COUNTS_SCHEMA
                    ),
                    batch_id,
                )
        table.seed(create_literal_df(spark, [("all", 100)], COUNTS_SCHEMA))
        assert dict(table.read().collect()) == {
            "all": 111,
            **{str(batch_id): 1 for batch_id in batch_ids},
        }
        assert len(table.paths()) == len(list(tmp_path.glob("part_*"))) == 4

    def test_retains_parts_from_previous_run_and_recently_compacted_parts(
        self, spark, tmp_path
    ):
        batch = create_literal_df(spark, [("all", 1)], COUNTS_SCHEMA)
        table_with_grace_period = BatchTable(
            spark, tmp_path, COUNTS_SCHEMA, add_counts, fold=2
        )
        for batch_id in range(3):
            table_with_grace_period.append(batch, batch_id)
        previous_parts = set(tmp_path.glob("part_*"))
        assert len(previous_parts) == 4
        BatchTable(
            spark, tmp_path, COUNTS_SCHEMA, add_counts, fold=2, reader_grace_seconds=0
        ).append(batch, 4)
        assert previous_parts < set(tmp_path.glob("part_*"))
        assert table_with_grace_period.read().collect() == [("all", 4)]

    def test_compaction_deletes_commit_markers_but_retains_data_for_readers(
        self, spark, tmp_path
    ):
        table = BatchTable(spark, tmp_path, COUNTS_SCHEMA, add_counts, fold=2)
        batch = create_literal_df(spark, [("all", 1)], COUNTS_SCHEMA)
        table.append(batch, 0)
        pre_compaction_df = table.read()
        for batch_id in range(1, 7):
            table.append(batch, batch_id)
        assert (
            len(list(tmp_path.glob("_commits/part_*"))),
            len(list(tmp_path.glob("part_*"))),
        ) == (5, 10)
        assert (pre_compaction_df.collect(), table.read().collect()) == (
            [("all", 1)],
            [("all", 7)],
        )

    def test_empty_batch_leaves_no_part_files(self, spark, tmp_path):
        table = BatchTable(spark, tmp_path, "id bigint")
        table.append(spark.range(8).filter("id < 0"), 0)
        assert not list(tmp_path.rglob("part*"))
        table.append(spark.range(8, numPartitions=4).filter("id = 7"), 1)
        assert table.read().collect() == [(7,)]

    def test_large_batch_lookup_prunes_row_groups_by_bucket(
        self, spark, tmp_path, settings, monkeypatch
    ):
        settings({"parquet.block.row.count.limit": "100"})
        monkeypatch.setattr(tables, "KEY_BUCKETS", 512)
        table = BucketedTable(spark, tmp_path, COUNTS_SCHEMA, add_counts, ["key"])
        seed_df = spark.range(80_000).selectExpr("string(id) AS key", "1L AS n")
        batch = seed_df.filter("pmod(hash(key), 64) = 0")
        table.seed(seed_df)
        table.append(batch, 0)
        matched_df = table.read_keys(batch)
        assert (
            dict(matched_df.collect()) == {key: 2 for key, _ in batch.collect()}
            and batch.count() > 1000
        )
        assert "PushedFilters: [In(bucket" in get_executed_plan(matched_df)
        assert 2 * batch.count() <= count_scanned_rows(matched_df) < 4 * batch.count()
        assert table.read_keys(batch.limit(0)).isEmpty()

    def test_append_rejects_batches_from_different_checkpoint(
        self, spark, odd_dir, tmp_path
    ):
        table = BatchTable(spark, tmp_path / "table", "msg_offset bigint")
        messages = Dataset(spark, odd_dir).message_stream()
        Consumer(f"{tmp_path}/first").run(messages, table.append)
        with pytest.raises(Exception, match="another checkpoint"):
            Consumer(f"{tmp_path}/second").run(messages, table.append)

    def test_workspace_path_is_under_session_shared_folder(self, spark, monkeypatch):
        monkeypatch.setattr(
            type(spark.conf), "get", lambda *_: "hdfs://cluster/shared/"
        )
        assert workspace.new_workspace_path(spark, "job").startswith(
            "hdfs://cluster/shared/tastemill/job-"
        )

    def test_shared_folder_requires_checkpoint_dir_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            workspace.shared_folder(spark)

    def test_missing_input_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="rating_messages"):
            Dataset(spark, tmp_path).message_stream()


def test_reindexing_is_idempotent_and_preserves_malformed_lists(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    lists = dataset.stored_lists()
    vocab = dataset.table("item_vocab")
    shifted_vocab = vocab.withColumn("item_index", col("item_index") + 1)
    first_pass = IndexedLists(lists, vocab).renumbered(shifted_vocab).save(tmp_path)
    second_pass = (
        IndexedLists.load(spark, tmp_path).renumbered(shifted_vocab).save(tmp_path)
    )
    assert_same_rows(
        second_pass.lists.select(*lists.columns).collect(),
        first_pass.lists.select(*lists.columns).collect(),
    )
    assert_same_rows(second_pass.vocab.collect(), shifted_vocab.collect())
    malformed_rows = (
        first_pass.lists.filter("n_dropped IS NULL").select(*lists.columns).collect()
    )
    assert malformed_rows and set(malformed_rows) < set(lists.collect())


class TestModelStore:
    @pytest.fixture
    def model(self, spark, odd_dir):
        return Dataset(spark, odd_dir).served_model()

    def test_failed_save_preserves_previous_model(self, spark, model, tmp_path):
        ModelStore(spark, tmp_path).save(model, "first")
        failing_model = Model(
            model.user_vocab,
            model.item_vocab,
            model.user_factors,
            with_failing_column(model.item_factors, "features"),
        )
        with pytest.raises(Exception, match="disk full"):
            ModelStore(spark, tmp_path).save(failing_model, "second")
        loaded = ModelStore(spark, tmp_path).load()
        assert loaded.name == "first"
        assert_same_rows(loaded.item_factors.collect(), model.item_factors.collect())

    def test_missing_or_incomplete_model_raises_model_unavailable(
        self, spark, model, tmp_path
    ):
        store = ModelStore(spark, tmp_path)
        with pytest.raises(ModelUnavailable, match="No model is in service"):
            store.load()
        with pytest.raises(ModelUnavailable, match="missing"):
            store.promote("no-such-version")
        version = store.save(model)
        next(
            (tmp_path / "versions" / version / "user_vocab").glob("part-*.parquet")
        ).unlink()
        with pytest.raises(ModelUnavailable, match="incomplete: user_vocab"):
            store.load()

    def test_staging_promotion_and_rollback(self, spark, model, tmp_path):
        store = ModelStore(spark, tmp_path)
        first_version = store.save(model, "first")
        second_version = store.stage(model, "second")
        assert store.load() is store.load() and store.load().name == "first"
        for version, name in ((second_version, "second"), (first_version, "first")):
            store.promote(version)
            assert store.load().name == name

    def test_imported_model_matches_mllib_recommendation_scores(
        self, spark, odd_dir, tmp_path
    ):
        ratings = get_latest_ratings(Dataset(spark, odd_dir).reviews())
        for id_col, index_col in (("user_id", "user"), ("product_id", "item")):
            indexer = StringIndexer(
                inputCol=id_col, outputCol=index_col, handleInvalid="keep"
            ).fit(ratings)
            indexer.save(f"{tmp_path}/{index_col}")
            ratings = indexer.transform(ratings)
        als = ALS(rank=3, maxIter=2, seed=1, ratingCol="score").fit(ratings)
        als.save(f"{tmp_path}/als")
        store = ModelStore(spark, tmp_path / "store")
        store.save(
            read_mllib_model(
                spark, f"{tmp_path}/als", f"{tmp_path}/user", f"{tmp_path}/item"
            )
        )
        expected_df = als.recommendForAllUsers(5).join(
            ratings.select("user", "user_id").distinct(), "user"
        )
        actual_df = recommending.recommend_products(store.load().vectors()).select(
            "user_id", "best.score"
        )
        assert_same_rows(
            actual_df.collect(),
            expected_df.select("user_id", "recommendations.rating").collect(),
            1e-5,
        )
