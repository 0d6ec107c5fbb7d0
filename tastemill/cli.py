"""Command-line interface for the jobs. A failed job exits with a non-zero code."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tastemill import schemas
from tastemill.jobs import daily, publishing, training
from tastemill.model import USER
from tastemill.operators import review_records, serving, tuning
from tastemill.operators.recommending import NUM_RECOMMENDATIONS
from tastemill.plans.catalogue import get_all_queries
from tastemill.session import build_session
from tastemill.sources.database import (
    CONNECTIONS,
    DEFAULT_TABLE,
    DatabaseTable,
    read_plain_lists,
)
from tastemill.sources.model_store import ModelStore, read_mllib_model
from tastemill.sources.review_files import read_csv_files
from tastemill.sources.tables import BatchSink, BatchTable, SnapshotTable, read_table
from tastemill.sources.topics import Topic, open_topic
from tastemill.sources.workspace import discard_scratch_tables
from tastemill.streaming.consumer import Consumer
from tastemill.streaming.inference import BATCH_REPORTS, RESULTS, Recommender

Arguments = argparse.Namespace


def _read_json_object(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _open_topic_from_args(spark: SparkSession, args: Arguments) -> Topic:
    return open_topic(spark, args.topic, args.topic_options)


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    topic = _open_topic_from_args(spark, args)
    return (
        topic.stream_from_latest(args.checkpoint)
        if args.start == "latest"
        else topic.stream()
    )


def _read_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.input_format == "csv":
        return review_records.to_ratings(read_csv_files(spark, args.input).records)
    return read_table(spark, args.input, schemas.RATINGS)


def _results(spark: SparkSession, args: Arguments) -> BatchSink:
    if args.results.startswith("jdbc:"):
        return DatabaseTable(
            spark,
            args.results,
            args.table,
            args.database_options,
            RESULTS,
            args.connections,
        )
    return BatchTable(spark, args.results, RESULTS, cluster_by=[USER.id])


def _read_stored_lists(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.plain:
        return read_plain_lists(
            spark, args.results, args.table, args.database_options, args.connections
        )
    if args.results.startswith("jdbc:"):
        return _results(spark, args).read()
    return read_table(spark, args.results, serving.RECOMMENDATIONS_SCHEMA)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert review CSV files into a typed table."""
    SnapshotTable(spark, args.output).replace(
        review_records.to_reviews(read_csv_files(spark, args.input).records)
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the ratings in review CSV files to the topic."""
    publishing.publish_files(
        read_csv_files(spark, args.input),
        _open_topic_from_args(spark, args),
        args.rejects,
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay the review history to the topic in chronological order."""
    reviews = read_table(spark, args.input, schemas.REVIEWS)
    for _ in publishing.replay_history(
        reviews, _open_topic_from_args(spark, args), args.slices, args.progress
    ):
        time.sleep(args.pause)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune, evaluate and save a model."""
    store = ModelStore(spark, args.model)
    training.train_and_save(
        _read_ratings(spark, args),
        store,
        tuning.settings_grid(args.ranks, args.reg_params),
    )
    print(json.dumps({"version": store.serving_version(), **store.details()}))


def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Import a saved MLlib model as the serving version."""
    print(
        ModelStore(spark, args.model).save(
            read_mllib_model(spark, args.als, args.user_indexer, args.item_indexer)
        )
    )


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Promote a stored model version to serving, or roll back to an earlier one."""
    ModelStore(spark, args.model).promote(args.version)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Recommend products to the users on the topic."""
    reports = BatchTable(spark, args.reports, BATCH_REPORTS) if args.reports else None
    with Recommender(
        ModelStore(spark, args.model).load, _results(spark, args), reports, args.length
    ) as recommender:
        recommender.run(
            _read_message_stream(spark, args), Consumer(args.checkpoint, args.interval)
        )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model, then use it to serve recommendations."""
    daily.train_then_serve(
        _read_ratings(spark, args),
        _read_message_stream(spark, args),
        ModelStore(spark, args.model),
        _results(spark, args),
        Consumer(args.checkpoint, args.interval),
        tuning.settings_grid(args.ranks, args.reg_params),
        args.retry_delay,
    )


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Print a user's current recommendations as JSON."""
    print(
        json.dumps(
            serving.build_response(_read_stored_lists(spark, args), args.user),
            ensure_ascii=False,
        )
    )


def _answer_requests(spark: SparkSession, args: Arguments) -> None:
    """Write responses for a table of lookup requests."""
    requests = read_table(spark, args.requests, schemas.LOOKUP_REQUESTS)
    status_fn = (
        serving.answer_from_undated_lists if args.plain else serving.answer_requests
    )
    response_fn = serving.cards if args.cards else status_fn
    SnapshotTable(spark, args.output).replace(
        response_fn(requests, _read_stored_lists(spark, args))
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder."""
    query = get_all_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, output=args.output)
        if accepts_output
        else query(spark, args.data)
    )
    if args.output:
        result = SnapshotTable(spark, f"{args.output}/result").replace(result)
    result.show(truncate=60)


def _required_arg(flag: str, help_text: str) -> tuple[str, dict]:
    return flag, {"required": True, "help": help_text}


def _optional_arg(flag: str, help_text: str, **kwargs: object) -> tuple[str, dict]:
    return flag, {"help": help_text, **kwargs}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[SparkSession, Arguments], None],
        *options: tuple[str, dict],
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, command=name)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)

    csv_input_arg = _required_arg("--input", "a review CSV file or a folder of them")
    model_arg = _required_arg("--model", "the model store's folder")
    output_arg = _required_arg("--output", "the folder of the table to write")
    topic_args = (
        _required_arg(
            "--topic", "kafka://host:port/name, or a folder that stands in for a topic"
        ),
        _optional_arg(
            "--topic-options",
            "JSON file of Kafka connector options",
            type=_read_json_object,
        ),
    )
    results_args = (
        _required_arg("--results", "the results table: a folder or a JDBC URL"),
        _optional_arg(
            "--table", "the table's name in the database", default=DEFAULT_TABLE
        ),
        _optional_arg(
            "--database-options",
            "JSON file of JDBC options, such as user and password",
            type=_read_json_object,
        ),
        _optional_arg(
            "--connections",
            "how many tasks use the database at a time",
            type=int,
            default=CONNECTIONS,
        ),
    )
    plain_arg = _optional_arg(
        "--plain",
        "the database table has only UserId and recommendations",
        action="store_true",
    )
    consumer_args = (
        _required_arg(
            "--checkpoint", "the folder where the stream records its progress"
        ),
        _optional_arg(
            "--start",
            "where a new checkpoint starts",
            choices=["latest", "earliest"],
            default="latest",
        ),
        _optional_arg(
            "--interval",
            "keep running, with a batch this often, e.g. '2 seconds'; else catch up and end",
        ),
    )
    training_args = (
        _required_arg("--input", "review CSV files, or a table of ratings"),
        _optional_arg(
            "--input-format",
            "what the input is",
            choices=["csv", "table"],
            default="csv",
        ),
        _optional_arg(
            "--ranks", "ranks to try", nargs="+", type=int, default=tuning.RANKS
        ),
        _optional_arg(
            "--reg-params",
            "regularisations to try",
            nargs="+",
            type=float,
            default=tuning.REG_PARAMS,
        ),
    )

    add_command("ingest", _ingest, csv_input_arg, output_arg)
    rejects_arg = _required_arg(
        "--rejects",
        "folder for refused files and records, and for the names of published files",
    )
    add_command("publish", _publish, csv_input_arg, *topic_args, rejects_arg)
    add_command(
        "replay",
        _replay,
        _required_arg("--input", "the table of reviews"),
        *topic_args,
        _optional_arg(
            "--slices",
            "how many slices to send at least",
            type=int,
            default=publishing.REPLAY_SLICES,
        ),
        _optional_arg(
            "--progress",
            "folder that records how far the replay came, so that a rerun resumes",
        ),
        _optional_arg(
            "--pause", "seconds to wait after each slice", type=float, default=0
        ),
    )
    add_command("train", _train, *training_args, model_arg)
    add_command(
        "import-model",
        _import_model,
        _required_arg("--als", "folder of a saved ALSModel"),
        _required_arg("--user-indexer", "folder of the users' StringIndexerModel"),
        _required_arg("--item-indexer", "folder of the products' StringIndexerModel"),
        model_arg,
    )
    add_command(
        "promote",
        _promote,
        model_arg,
        _required_arg("--version", "a folder name under the store's versions"),
    )
    add_command(
        "stream",
        _stream,
        *topic_args,
        model_arg,
        *results_args,
        *consumer_args,
        _optional_arg(
            "--length", "products per list", type=int, default=NUM_RECOMMENDATIONS
        ),
        _optional_arg("--reports", "folder for a table with one report per batch"),
    )
    retry_arg = _optional_arg(
        "--retry-delay",
        "seconds before a retry",
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
    )
    add_command(
        "daily",
        _daily,
        *training_args,
        *topic_args,
        model_arg,
        *results_args,
        *consumer_args,
        retry_arg,
    )
    add_command(
        "lookup",
        _lookup,
        *results_args,
        plain_arg,
        _required_arg("--user", "the user's id"),
    )
    add_command(
        "answer",
        _answer_requests,
        *results_args,
        plain_arg,
        _required_arg("--requests", "the table of requests"),
        output_arg,
        _optional_arg(
            "--cards",
            "write display cards instead of one answer per request",
            action="store_true",
        ),
    )
    add_command(
        "query",
        _query,
        _optional_arg(
            "name",
            "one of: %(choices)s",
            choices=sorted(get_all_queries()),
            metavar="name",
        ),
        _required_arg("--data", "the folder of input tables"),
        _optional_arg(
            "--output", "folder for the result and for whatever the query stores"
        ),
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tastemill").setLevel(logging.INFO)
    if spark is not None:
        args.action(spark, args)
        return
    with build_session(f"tastemill {args.command}") as session:
        try:
            args.action(session, args)
        finally:
            discard_scratch_tables()
