"""Vocabularies: tables that map user and product ids to dense integer indexes.

The indexing matches MLlib's ``StringIndexer``, which can't be used at scale because it
collects all ids on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
)

from tastemill.functions.vectors import is_zero, squared_norm
from tastemill.model import ITEM, SIDES, USER, Model, Side, Vectors
from tastemill.operators.frames import union_by_name
from tastemill.operators.skew import join_lookup, with_row_number
from tastemill.session import run_concurrently


def _count_ratings(ratings: DataFrame, side: Side) -> DataFrame:
    return ratings.groupBy(side.id).agg(count("*").alias("n_ratings"))


def _index_by_frequency(counts: DataFrame, side: Side) -> DataFrame:
    return with_row_number(counts, [desc("n_ratings"), side.id], side.index)


def fit(ratings: DataFrame, side: Side) -> DataFrame:
    """Build a side's vocabulary of id, index and ``n_ratings``, indexed from 0 by descending count, then by id."""
    return _index_by_frequency(_count_ratings(ratings, side), side).select(
        side.id, side.index, "n_ratings"
    )


def extend(vocab: DataFrame, ratings: DataFrame, side: Side) -> DataFrame:
    """Append unseen ids from ``ratings`` to the vocabulary, flagged ``is_new``. Existing indexes are preserved."""
    next_index = vocab.agg(coalesce(F.max(side.index) + 1, lit(0))).scalar()
    new_entries = _index_by_frequency(
        _count_ratings(ratings, side).join(vocab, side.id, "left_anti"), side
    )
    return vocab.select(side.id, side.index, lit(False).alias("is_new")).unionByName(
        new_entries.select(
            side.id,
            (col(side.index) + next_index).alias(side.index),
            lit(True).alias("is_new"),
        )
    )


def with_index(
    df: DataFrame, vocab: DataFrame, side: Side, known_col: str
) -> DataFrame:
    """Add the side's index and the flag ``known_col``. Null and unseen ids share one out-of-vocabulary index."""
    oov_index = vocab.agg(count("*")).scalar()
    index = col(side.index)
    joined = join_lookup(df, vocab.select(side.id, side.index), side.id, "left")
    return joined.withColumns(
        {known_col: index.isNotNull(), side.index: coalesce(index, oov_index)}
    )


def model_from_vectors(vectors: Vectors) -> Model:
    """Build a model from vectors keyed by id, adding the vocabularies required to save it."""

    def index_vectors(side: Side) -> DataFrame:
        df = vectors.users if side == USER else vectors.items
        return with_row_number(df.select(side.id, "features"), [side.id], side.index)

    users, items = run_concurrently(
        vectors.users.sparkSession, index_vectors, (USER, ITEM)
    )
    return Model(users, items, users, items)


def to_entity_rows(df: DataFrame, side: Side) -> DataFrame:
    """Convert user or item rows to the shared columns ``side``, ``entity_id`` and ``entity_index``."""
    renamed = df.withColumnsRenamed({side.id: "entity_id", side.index: "entity_index"})
    return renamed.select(lit(side.name).alias("side"), "*")


def get_model_entries(model: Model) -> DataFrame:
    """Return every user and item vocabulary entry with its ``features``, null if it has no vector."""
    entries = union_by_name(
        to_entity_rows(model.vocab(s).join(model.factors(s), s.index, "left"), s)
        for s in SIDES
    )
    return entries.select("side", "entity_index", "entity_id", "features")


def check_model(model: Model) -> DataFrame:
    """Report each side's total and unmatched labels and vectors, zero vectors, vector size and maximum norm."""

    def check_side(side: Side) -> DataFrame:
        has_label = col(side.id).isNotNull()
        has_vector = col("size").isNotNull()
        vectors = model.factors(side).select(
            side.index,
            array_size("features").alias("size"),
            is_zero("features").alias("is_zero"),
            sqrt(squared_norm("features")).alias("length"),
        )
        return (
            model.vocab(side)
            .join(vectors, side.index, "full")
            .agg(
                lit(side.name).alias("side"),
                count_if(has_label).alias("n_labels"),
                count_if(has_vector).alias("n_vectors"),
                count_if(~has_vector).alias("n_labels_without_vector"),
                count_if(~has_label).alias("n_vectors_without_label"),
                count_if("is_zero").alias("n_zero_vectors"),
                F.max("size").alias("vector_size"),
                F.max("length").alias("max_norm"),
            )
        )

    return union_by_name(map(check_side, SIDES))
