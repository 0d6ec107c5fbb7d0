"""Recommendation lookup queries and serving reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tastemill.functions import stored_lists
from tastemill.jobs.reindexing import IndexedLists
from tastemill.model import ITEM, USER
from tastemill.operators import serving, serving_reports, vocabulary
from tastemill.operators.frames import with_column_evaluated_once
from tastemill.operators.preparation import get_training_pairs
from tastemill.plans.dataset import Dataset, QueryOutput
from tastemill.sources.database import CONNECTIONS, DatabaseTable, embedded_url
from tastemill.sources.tables import create_literal_df
from tastemill.streaming.lists import maintain_serving_table

DATABASE_URL_SETTING = "spark.tastemill.database.url"


def serve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest recommendations for each request, or a status explaining why there are none."""
    dataset = Dataset(spark, data_dir)
    return serving.answer_requests(dataset.requests(), dataset.stored_lists())


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's recommendations into numbered display cards with a product and a formatted rating."""
    dataset = Dataset(spark, data_dir)
    return serving.cards(dataset.requests(), dataset.stored_lists())


def lookup_single_user(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Look up the latest recommendations for ``user_id``, which defaults to the most requested user."""
    dataset = Dataset(spark, data_dir)
    user_id = (
        serving.get_most_requested_user_id(dataset.requests())
        if user_id is None
        else user_id
    )
    if user_id is None:
        return create_literal_df(
            spark,
            [],
            "user_id string, found boolean, epoch_id bigint, recommendations string",
        )
    return serving.find_user(dataset.stored_lists(), user_id)


def current_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the append-only recommendation lists into a table with one row per user, sorted for lookups."""
    compacted = serving.compact(Dataset(spark, data_dir).stored_lists())
    return QueryOutput(spark, output).replace("current_lists", compacted, USER.id)


def stream_upsert_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed recommendations into a serving table holding each user's current and previous list."""
    out = QueryOutput(spark, output)
    return maintain_serving_table(
        Dataset(spark, data_dir).stream("user_recommendations"),
        out.folder,
        out.consumer(),
    )


def recommendations_database_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Append streamed recommendations to a SQL database, then read back each user's row count and latest list.

    ``url`` defaults to the ``spark.tastemill.database.url`` session config. If neither is set, a local
    session falls back to an embedded database. ``options`` holds the credentials, and ``connections``
    limits the number of concurrent read and write tasks.
    """
    url = url or spark.conf.get(DATABASE_URL_SETTING, None) or embedded_url(spark)
    table = DatabaseTable(spark, url, options=options, connections=connections)
    QueryOutput(spark, output).consumer().run(
        Dataset(spark, data_dir).stream("user_recommendations"), table.append
    )
    return serving.get_latest_lists(table.read(), count("*").alias("n_rows")).select(
        USER.id, "n_rows", "epoch_id", "recommendations"
    )


def recommendations_with_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user's latest recommendations and map item indexes back to product IDs."""
    dataset = Dataset(spark, data_dir)
    entries = serving.explode_list_entries(
        serving.get_latest_lists(dataset.stored_lists())
    )
    entries_with_ids = serving.with_product_ids(entries, dataset.table("item_vocab"))
    return entries_with_ids.select(USER.id, "rec_rank", ITEM.index, ITEM.id, "rating")


def reindex_stored_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reindex all stored lists against a refitted item vocabulary and save them with that vocabulary."""
    dataset = Dataset(spark, data_dir)
    new_vocab = vocabulary.fit(get_training_pairs(dataset.reviews()), ITEM)
    reindexed = IndexedLists(
        dataset.stored_lists(), dataset.table("item_vocab")
    ).renumbered(new_vocab)
    saved_lists = reindexed.save(
        f"{QueryOutput(spark, output).folder}/numbered_lists"
    ).lists
    parsed = with_column_evaluated_once(
        saved_lists, "entries", stored_lists.parse_entries(col("recommendations"))
    )
    entry_exprs = "entries.item_index AS item_indexes", "entries.rating AS ratings"
    return parsed.selectExpr(
        USER.id, "epoch_id", "written_at", *entry_exprs, "n_dropped"
    )


def explain_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lookup miss by whether the user was unknown, pending or inactive."""
    dataset = Dataset(spark, data_dir)
    users = dataset.served_side(USER)
    return serving_reports.missed_lookups(
        dataset.requests(), dataset.stored_lists(), dataset.user_messages(), users
    )


def serving_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the latency between a rating and the user's next recommendation write."""
    dataset = Dataset(spark, data_dir)
    return serving_reports.serving_delays(
        dataset.user_messages(), dataset.stored_lists()
    )


def stale_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users still served an older model's list, with the products the current model recommends."""
    dataset = Dataset(spark, data_dir)
    return serving_reports.stale_lists(dataset.stored_lists(), dataset.served_model())


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exposure in the latest lists, including products that are never recommended."""
    dataset = Dataset(spark, data_dir)
    return serving_reports.exposure(dataset.stored_lists(), dataset.table("item_vocab"))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users who rate each product within a week of it first being recommended to them."""
    dataset = Dataset(spark, data_dir)
    return serving_reports.uptake(
        dataset.stored_lists(), dataset.table("item_vocab"), dataset.events()
    )
