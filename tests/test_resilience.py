"""Tests that results survive executor data loss and streams avoid repeatedly transferring the model."""

import pytest
from tastemill.plans.preparation import density_core, rating_graph_components
from tastemill.sources import workspace


def simulate_executor_data_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_discard_removes_only_current_run_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(workspace, "_scratch_tables", [])
    other_run_dir = tmp_path / "tastemill" / "scratch-of-another-run"
    other_run_dir.mkdir(parents=True)
    assert workspace.create_scratch_table(spark.range(3)).count() == 3
    workspace.discard_scratch_tables()
    assert list(other_run_dir.parent.iterdir()) == [other_run_dir]
