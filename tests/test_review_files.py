import csv
import io
import json
import random
from datetime import UTC, datetime
from functools import partial
from unittest.mock import MagicMock, call

import pytest

from tastemill.jobs import publishing
from tastemill.operators import messages, review_records
from tastemill.plans.dataset import Dataset
from tastemill.schemas import MESSAGES
from tastemill.sources import topics
from tastemill.sources.review_files import parse_csv_texts, read_csv_files
from tastemill.sources.tables import SnapshotTable
from tests.odd_tables import CSV_FILES
from tests.support import assert_same_rows, get_executed_plan

CSV_TEXT_SCHEMA = "file_name string, csv_text string"


def test_csv_writer_output_round_trips(spark):
    rng, files, expected = random.Random(11), [], []
    for file_index in range(40):
        columns = rng.sample(
            ["UserId", "ProductId", "Score", "Time", "Text", "Other"], 6
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for timestamp in range(20):
            user, product, body = (
                "".join(rng.choices('a",\\ \n\r😋', k=rng.randrange(6)))
                for _ in range(3)
            )
            writer.writerow(
                {
                    "UserId": user,
                    "ProductId": product,
                    "Score": 2.5,
                    "Time": timestamp,
                    "Text": body,
                }
            )
            expected.append(
                (
                    str(file_index),
                    user or None,
                    product or None,
                    2.5,
                    timestamp,
                    None,
                    None,
                    body or None,
                )
            )
        files.append((str(file_index), buffer.getvalue()))
    reviews_df = review_records.to_reviews(
        parse_csv_texts(spark.createDataFrame(files, CSV_TEXT_SCHEMA)).records
    )
    assert "Exchange" not in get_executed_plan(reviews_df)
    assert_same_rows(reviews_df.collect(), expected)


def test_large_field_is_not_truncated(spark):
    body = 'say "hi",\n' * 200_000
    escaped = body.replace('"', '""')
    files_df = spark.createDataFrame(
        [("f", f'UserId,ProductId,Score,Time,Text\nu,p,1,2,"{escaped}"\n')],
        CSV_TEXT_SCHEMA,
    )
    assert (
        review_records.to_reviews(parse_csv_texts(files_df).records).first().review_text
        == body
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 0, 100], ids=["whole", "by lines", "mixed"]
)
def test_read_csv_files_matches_parse_csv_texts(
    spark, tmp_path, settings, whole_file_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = {name: text for name, text in CSV_FILES.items() if text}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = parse_csv_texts(
        spark.createDataFrame(
            [(f"file:{tmp_path}/{n}", text) for n, text in texts.items()],
            CSV_TEXT_SCHEMA,
        )
    )
    for actual_df, expected_df in zip(
        read_csv_files(spark, str(tmp_path), whole_file_bytes), expected
    ):
        assert_same_rows(
            actual_df.select(*expected_df.columns).collect(), expected_df.collect()
        )


def test_missing_input_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_csv_files(spark, f"{tmp_path}/nothing")
    with pytest.raises(FileNotFoundError, match="holds no data"):
        read_csv_files(spark, str(tmp_path))


def test_publish_sends_typed_messages_and_records_rejections(spark, odd_dir, tmp_path):
    topic = topics.FolderTopic(spark, tmp_path / "topic")
    publishing.publish_files(Dataset(spark, odd_dir).review_files(), topic, tmp_path)
    partition_by_user = {}
    for message in topic.read().collect():
        event = json.loads(message.payload)
        assert {k: type(v) for k, v in event.items()} == {
            "UserId": str,
            "ProductId": str,
            "Score": float,
            "Time": int,
        }
        assert message.msg_key.decode() == event["UserId"]
        assert (
            partition_by_user.setdefault(event["UserId"], message.msg_partition)
            == message.msg_partition
        )
    rejected_files = {
        row.file_name
        for row in SnapshotTable(spark, tmp_path / "refused_files").read().collect()
    }
    assert rejected_files == {
        "lower_case.csv",
        "padded_name.csv",
        "blank.csv",
        "empty.csv",
        "null.csv",
    }
    rejected_records = (
        SnapshotTable(spark, tmp_path / "rejected_records").read().collect()
    )
    assert ("bad_records.csv", 10, "bad_score", 'U3,P1,"3,5",1') in rejected_records


def test_replay_offsets_follow_event_time_across_slices(spark, odd_dir, tmp_path):
    topic = topics.FolderTopic(spark, tmp_path)
    slice_sizes = list(
        publishing.replay_history(Dataset(spark, odd_dir).reviews(), topic, slices=4)
    )
    published = sorted(
        messages.decode(topic.read()).select("msg_offset", "rated_at").collect()
    )
    assert len(slice_sizes) == 4
    assert [offset for offset, _ in published] == list(range(sum(slice_sizes)))
    assert [timestamp for _, timestamp in published] == sorted(
        timestamp for _, timestamp in published
    )


def test_publish_skips_already_published_files(spark, tmp_path):
    topic = topics.FolderTopic(spark, tmp_path / "topic")
    files = [
        (f"{n}.csv", f"UserId,ProductId,Score,Time\nU{n},P,4,1\nU{n},P,4,1")
        for n in range(3)
    ]
    for batch in (files[:2], files[:2], files[1:], files):
        parsed_files = parse_csv_texts(
            spark.createDataFrame(batch, ["file_name", "csv_text"])
        )
        publishing.publish_files(parsed_files, topic, tmp_path)
    assert sorted(row.msg_key for row in topic.read().collect()) == [
        b"U0",
        b"U0",
        b"U1",
        b"U1",
        b"U2",
        b"U2",
    ]


def test_interrupted_replay_resumes_in_bounded_slices_without_duplicates(
    spark, odd_dir, tmp_path
):
    reviews_df = Dataset(spark, odd_dir).reviews()
    baseline_topic, resumed_topic = (
        topics.FolderTopic(spark, tmp_path / name) for name in ("smooth", "rough")
    )
    (n_reviews,) = publishing.replay_history(reviews_df, baseline_topic, slices=1)
    replay = partial(
        publishing.replay_history,
        reviews_df,
        resumed_topic,
        1,
        tmp_path / "progress",
        n_reviews // 2 - 1,
    )
    slice_sizes = [next(replay()), *replay(), *replay()]
    assert len(slice_sizes) == 3 and max(slice_sizes) < n_reviews / 2
    assert sorted(resumed_topic.read().drop("received_at").collect()) == sorted(
        baseline_topic.read().drop("received_at").collect()
    )


def test_passes_topic_starting_offsets_and_custom_options_to_kafka():
    mock_spark = MagicMock()
    mock_df = MagicMock(columns=["msg_key", "payload"])
    topic = topics.open_topic(
        mock_spark,
        "kafka://broker.invalid:9092/ratings",
        {"maxRecordsPerPartition": "5"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxRecordsPerPartition": "5",
    }
    topic.stream()
    topic.stream_from_latest("checkpoint")
    topic.publish(mock_df)
    reader = mock_spark.readStream.format
    writer = mock_df.select.return_value.write.format
    assert reader.call_args == writer.call_args == call("kafka")
    expected_calls = [
        call(subscribe="ratings", startingOffsets=start, **common_options)
        for start in ("earliest", "latest")
    ]
    assert reader.return_value.options.call_args_list == expected_calls
    assert (
        writer.return_value.mock_calls
        == call.options(topic="ratings", **common_options).save().call_list()
    )


def test_kafka_url_parsing_and_record_conversion(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    topic = topics.open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092")
    assert topic.name == "user-ratings"
    assert topic.options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"
    }
    # This is 01:30 in New York, an ambiguous local time because DST ends on this date.
    received_at = datetime(2025, 11, 2, 6, 30, tzinfo=UTC)
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    received_df = topics.from_kafka_records(
        spark.createDataFrame([(b"u", b"{}", "t", 3, 9, received_at)], kafka_schema)
    )
    assert ", ".join(map(" ".join, received_df.dtypes)) == MESSAGES
    assert received_df.collect() == [
        (3, 9, received_at.replace(tzinfo=None), b"u", b"{}")
    ]
    unordered_df = spark.range(50).selectExpr(
        "binary('u') AS msg_key", "binary(string(id)) AS payload", "-id AS position"
    )
    assert [
        int(row.value) for row in topics.to_kafka_records(unordered_df).collect()
    ] == list(range(49, -1, -1))
