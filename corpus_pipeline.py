"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last preserve the document schema. See each operator for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tastemill.llm import mixing, near_duplicates, queries, repeats, toxicity
from tastemill.llm.scratch import materialize_result

# A lower bound on the size of a 50-word passage of typical prose.
MIN_REPEAT_BYTES = 200
# Arrow batches sent to Python are copied several times off-heap, so the stages limit their size.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "6m")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents with a toxicity probability above 0.5."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir, "toxic")),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document of each group."""
    return near_duplicates.drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and drop documents that end up empty."""
    deduplicated = repeats.remove_repeats(docs, MIN_REPEAT_BYTES, keep_first=True)
    return deduplicated.withColumn("n_chars", length("text").cast("long")).filter(
        "n_chars > 0"
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source's share of the words matches its weight."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk with its token ids and sequence position."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return queries.tokenize_and_pack(docs).placed_pieces()


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage(spark, docs, sf_dir))
    return docs
