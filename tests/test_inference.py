import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tastemill.operators.vocabulary import model_from_vectors
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.sources.model_store import ModelUnavailable
from tastemill.streaming.consumer import CheckpointInUse, Consumer, sole_use
from tastemill.streaming.inference import Recommender
from tests.odd_tables import make_event_payload
from tests.support import select


@pytest.fixture
def out(spark, tmp_path):
    return QueryOutput(spark, tmp_path)


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def publish_payloads(out, *payloads):
    messages = [(None, payload) for payload in payloads]
    out.topic().publish(
        out.spark.createDataFrame(messages, "msg_key binary, payload binary")
    )


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_micro_batch_writes_one_row_per_known_user_and_skips_empty_output(data, out):
    model = data.served_model()
    results = out.results()
    with Recommender(lambda: model, results) as recommender:
        for payloads in ([], [make_event_payload("stranger"), b"not json"]):
            publish_payloads(out, *payloads)
            recommender.run(out.topic().stream(), out.consumer())
        assert not results.exists()
        publish_payloads(
            out,
            make_event_payload("U5"),
            make_event_payload("U5", "P2"),
            make_event_payload("stranger"),
        )
        recommender.run(out.topic().stream(), out.consumer())
    (row,) = results.read().collect()
    assert (row.user_id, row.epoch_id, row.n_messages, row.model) == (
        "U5",
        2,
        2,
        "served",
    )
    assert [list(entry) for entry in json.loads(row.recommendations)] == [
        ["item_index", "rating"]
    ] * 5


def test_stream_does_not_start_without_model(out):
    with pytest.raises(ModelUnavailable):
        Recommender(out.models().load, out.results())


def test_running_stream_reloads_model_and_rejects_concurrent_stream(spark, data, out):
    model_store, results = out.models(), out.results()
    consumer = Consumer(out.consumer().checkpoint, interval="200 milliseconds")
    model_store.save(data.served_model(), "old")
    with Recommender(model_store.load, results) as recommender, ThreadPoolExecutor(
        1
    ) as pool:
        stream_future = pool.submit(recommender.run, out.topic().stream(), consumer)
        try:
            wait_until(lambda: spark.streams.active)
            publish_payloads(out, make_event_payload("U6"))
            wait_until(results.exists)
            with pytest.raises(CheckpointInUse):
                recommender.run(out.topic().stream(), consumer)
            out.models().save(model_from_vectors(data.staged_vectors()), "new")
            publish_payloads(out, make_event_payload("U6"))
            wait_until(lambda: len(results.paths()) == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
        stream_future.result()
    assert sorted(results.read().select("epoch_id", "model").collect()) == [
        (0, "old"),
        (1, "new"),
    ]


def test_active_lease_is_renewed_and_stale_lease_expires(spark, tmp_path):
    (tmp_path / "leases").mkdir()
    stale_lease = tmp_path / "leases" / "crashed-run"
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    with sole_use(spark, tmp_path, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(CheckpointInUse), sole_use(spark, tmp_path, lease_seconds=2):
            pass
    assert os.listdir(tmp_path / "leases") == [stale_lease.name]
