import json

import pytest

from tastemill import cli
from tastemill.operators import serving
from tastemill.plans.dataset import Dataset
from tastemill.sources.topics import FolderTopic
from tests.support import get_executed_plan


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        cli.main(command_line.split(), spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(tmp_path):
    records = [
        f"U{u},P{p},{1 + (u * p) % 5},{u + p}" for u in range(8) for p in range(8)
    ]
    (tmp_path / "reviews.csv").write_text(
        "\n".join(["UserId,ProductId,Score,Time", *records, "U1,P1,bad,1"])
    )
    return tmp_path / "reviews.csv"


def test_ingest_replay_and_daily_commands(spark, run, export, odd_dir, tmp_path):
    path_args = " ".join(
        f"--{name} {tmp_path}/{name}"
        for name in ("model", "topic", "results", "checkpoint")
    )
    run(f"ingest --input {export} --output {tmp_path}/typed")
    run(f"replay --input {odd_dir}/reviews.parquet --topic {tmp_path}/topic --slices 2")
    assert FolderTopic(spark, tmp_path / "topic").read().count() > 100
    run(
        f"daily --input {tmp_path}/typed --input-format table --ranks 2 --reg-params 0.1 --start earliest {path_args}"
    )
    assert (
        json.loads(run(f"lookup --results {tmp_path}/results --user U5"))["status"]
        == "success"
    )


def test_runs_predefined_query_by_name(spark, run, odd_dir, tmp_path):
    assert "dense_products" in run(f"query preparation_funnel --data {odd_dir}")
    run(f"query current_recommendations --data {odd_dir} --output {tmp_path}")
    assert (
        json.loads(run(f"lookup --results {tmp_path}/current_lists --user U3"))[
            "status"
        ]
        == "invalid_json"
    )


def test_propagates_errors(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"train --input {tmp_path}/absent --model {tmp_path}/model")


def test_single_lookups_match_bulk_responses(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    responses_df = serving.answer_requests(
        dataset.requests(), dataset.stored_lists()
    ).filter("user_id IS NOT NULL")
    for user_id, status, n_entries in (
        responses_df.select("user_id", "status", "n_entries").distinct().collect()
    ):
        response = serving.build_response(dataset.stored_lists(), user_id)
        assert (response["status"], len(response["data"])) == (status, n_entries)


def test_single_lookup_rejects_blank_ids_and_pushes_down_filter(spark, odd_dir):
    lists_df = Dataset(spark, odd_dir).stored_lists()
    for blank_id in (None, "", " \t\N{NO-BREAK SPACE}"):
        with pytest.raises(ValueError, match="empty"):
            serving.find_user(lists_df, blank_id)
    assert "EqualTo(user_id,U5)" in get_executed_plan(serving.find_user(lists_df, "U5"))
