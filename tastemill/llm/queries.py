"""Predefined queries. Each applies one operator, with production settings, to a whole table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from tastemill.llm import (
    embedding_duplicates,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    toxicity,
    url_filter,
)
from tastemill.llm.url_filter import ALLOW, BLOCK, Rule

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(modulus: int = 5, remainder: int = 0) -> Column:
    """Return whether a document is held out from training, based on the CRC32 of its id. Null ids are held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % modulus == remainder, lit(True)
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def tokenize_and_pack(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> packing.PackingResult:
    """Tokenize with byte-level BPE and pack into 2048-token sequences. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(packing.tokenize(docs, tokenizer_path, END_ID))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document for a mix whose source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a hidden Markov model and a unigram model, both trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(7, 2)
    model = language_model.fit_language_model(docs.filter(~held_out))
    scored = language_model.score_texts(docs, model).withColumns(
        {"held_out": held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier trained on the URLs that match a rule."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is toxic."""
    docs = read_table(spark, data_dir, "documents")
    classifier = toxicity.fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(toxicity.score_toxicity(docs, classifier), threshold=0.5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters = near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "kept")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label vectors at a cosine similarity threshold of 0.98."""
    components = embedding_duplicates.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, "label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List all document pieces with their sequence, offset and a checksum of their token ids."""
    result = tokenize_and_pack(read_table(spark, data_dir, "documents"), tokenizer_dir)
    digests = result.pieces.withColumn("ids_crc32", crc32("ids")).join(
        result.places, packing.PIECE_KEY
    )
    return digests.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each text is high quality."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality.fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(quality.score_quality(docs, weights), threshold=0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each text after removing every 400-byte substring that occurs more than once."""
    deduplicated = repeats.find_repeats(
        read_table(spark, data_dir, "documents"), min_length=400, keep_first=False
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
