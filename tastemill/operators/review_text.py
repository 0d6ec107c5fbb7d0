"""TF-IDF product profiles built from review text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log, lower

from tastemill.functions.text import words
from tastemill.model import ITEM
from tastemill.operators.skew import join_lookup, top_n_per_group
from tastemill.sources.workspace import create_scratch_table

NUM_PROFILE_TERMS = 10


def deduplicate_texts(reviews: DataFrame) -> DataFrame:
    """Return the product id and text of each distinct review that has both.

    Duplicates are first detected by review id alone, so only their texts need to be compared.
    """
    texts = reviews.select("review_id", ITEM.id, "review_text").dropna()
    duplicate_ids = create_scratch_table(
        reviews.groupBy("review_id").count().filter("count > 1").drop("count")
    )
    unique_reviews, duplicate_reviews = (
        texts.join(duplicate_ids, "review_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_reviews.union(duplicate_reviews.distinct()).drop("review_id")


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Count each product's distinct reviews with text (``n_reviews``) without shuffling the text column."""
    distinct_reviews = (
        reviews.dropna(subset=[ITEM.id, "review_text"])
        .select("review_id", ITEM.id)
        .distinct()
    )
    return distinct_reviews.groupBy(ITEM.id).agg(F.count("*").alias("n_reviews"))


def count_terms(texts: DataFrame) -> DataFrame:
    """Count occurrences of each lowercased term per product, without concatenating review texts."""
    tokens = texts.select(ITEM.id, explode(words(col("review_text"))).alias("word"))
    return tokens.groupBy(ITEM.id, lower("word").alias("term")).agg(
        F.count("*").alias("term_count")
    )


def compute_tfidf(term_counts: DataFrame) -> DataFrame:
    """Add each term's document frequency (``n_products``) and TF-IDF ``weight``, treating products as documents."""
    term_counts = create_scratch_table(term_counts)
    total_products = term_counts.select(ITEM.id).distinct().count()
    with_doc_freq = join_lookup(
        term_counts,
        term_counts.groupBy("term").agg(F.count("*").alias("n_products")),
        "term",
    )
    return with_doc_freq.withColumn(
        "weight", col("term_count") * log(total_products / col("n_products"))
    )


def get_top_terms(weights: DataFrame, count: int = NUM_PROFILE_TERMS) -> DataFrame:
    """Return each product's highest-weighted terms with their ``term_rank``."""
    top_terms = top_n_per_group(
        weights, [ITEM.id], [F.round("weight", 9).desc(), "term"], count, "term_rank"
    )
    return top_terms.select(ITEM.id, "term_rank", "term", "term_count", "weight")
