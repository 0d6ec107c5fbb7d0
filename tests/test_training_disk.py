"""Test that training keeps only one step's data on disk, regardless of grid size or iteration count."""

import time
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tastemill.model import AlsSettings
from tastemill.operators.preparation import get_training_ratings, with_split
from tastemill.sources import workspace

GRID = [AlsSettings(2, 0.1, 2), AlsSettings(3, 1.0, 2), AlsSettings(5, 0.1, 2)]


@pytest.fixture(scope="module")
def reviews(spark):
    rng = np.random.default_rng(4)
    rows = [
        (f"u{u}", f"p{p}", float(rng.integers(1, 6)), 0)
        for u, p in np.argwhere(rng.random((40, 30)) < 0.6)
    ]
    return spark.createDataFrame(
        rows, "user_id string, product_id string, score float, rated_at bigint"
    )


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect this test's intermediate tables to a temporary directory and return its path."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return tmp_path / "tastemill"


def get_shuffle_ids_on_disk(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name.split("_")[1]
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_vector_files(directory):
    return [
        file
        for file in directory.glob("*/*.parquet")
        if "features" in pq.read_schema(file).names
    ]


def test_rolling_table_keeps_only_latest_step_and_cleans_up_on_failure(spark, scratch):
    other_run_dir = scratch / "step-of-another-run"
    other_run_dir.mkdir(parents=True)
    with pytest.raises(
        Exception, match="unreadable"
    ), workspace.RollingTable() as table:
        second_step_df = table.replace(
            table.replace(spark.range(3)).selectExpr("id + 1 AS id")
        )
        assert sorted(row.id for row in second_step_df.collect()) == [1, 2, 3]
        assert len(list(scratch.iterdir())) == 2
        table.replace(
            second_step_df.selectExpr("CAST(raise_error('unreadable') AS bigint) AS id")
        )
    assert list(scratch.iterdir()) == [other_run_dir]


def test_overlapping_fits_restore_shuffle_cleanup_config(spark, settings):
    settings({workspace._SHUFFLE_CLEANUP: "false"})
    with ExitStack() as stack:
        with workspace.dropping_shuffles(spark):
            stack.enter_context(workspace.dropping_shuffles(spark))
        assert spark.conf.get(workspace._SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(workspace._SHUFFLE_CLEANUP) == "false"
