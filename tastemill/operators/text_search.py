"""Nearest-neighbour search over product review text, without an all-pairs comparison."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tastemill.functions.numbers import sum_or_zero
from tastemill.model import ITEM
from tastemill.operators.frames import union_by_name
from tastemill.operators.skew import join_lookup, top_n_per_group
from tastemill.sources.workspace import create_scratch_table
from tastemill.tasks.arrow import sparse_dots

NUM_NEIGHBOURS = 5

_PAIR_KEYS = [ITEM.id, "neighbour_id"]
_PROBE_TERMS = 12
_TOP_POSTINGS_PER_NEIGHBOUR = 10
_CANDIDATES_PER_NEIGHBOUR = 12
_EFFORT_GROWTH = 1.5
_PRODUCT_SAMPLE_SIZE = 64
_BANDS_PER_DOUBLING = 8
_REACH_LEVELS = 32
_POSTINGS_PER_PAGE = 1024
_MAX_TERMS_PER_ROW = 2048


def find_text_neighbours(
    weights: DataFrame,
    known: DataFrame,
    count: int = NUM_NEIGHBOURS,
    quality: float = 0.9,
    miss_rate: float = 0.04,
) -> DataFrame:
    """Find approximate nearest neighbours in ``known``, by term weights, for each product not in ``known``.

    Every similarity is the exact cosine over all terms, and all but about ``miss_rate`` of them are at least
    ``quality`` times the best possible at their rank. Each product is compared with a fixed number of candidates,
    so the cost is linear in the product count. The number of candidates is increased only if it misses the target
    on a random sample of products, whose exact neighbours are computed as ground truth.
    """
    terms = _NormalizedTerms(weights, known)
    sample_ids = (
        terms.cold.select(ITEM.id)
        .distinct()
        .orderBy(xxhash64(ITEM.id))
        .limit(_PRODUCT_SAMPLE_SIZE)
    )
    sample_terms = create_scratch_table(terms.cold.join(broadcast(sample_ids), ITEM.id))
    ground_truth = create_scratch_table(
        _select_top_neighbours(
            _compute_partial_cosines(join_lookup(terms.postings, sample_terms, "term")),
            count,
        )
    )
    thresholds = ground_truth.select(
        ITEM.id, "neighbour_rank", (col("similarity") * quality - 1e-9).alias("bar")
    )
    effort = 1.0
    max_misses = miss_rate * ground_truth.count()
    while True:
        neighbours = _select_top_neighbours(
            terms.cosines(
                _generate_initial_candidates(
                    sample_terms, terms.postings, count, effort
                )
            ),
            count,
        )
        if (
            neighbours.join(thresholds, [ITEM.id, "neighbour_rank"])
            .filter("similarity < bar")
            .count()
            <= max_misses
        ):
            return _select_top_neighbours(
                terms.cosines(
                    _generate_initial_candidates(
                        terms.cold, terms.postings, count, effort
                    )
                ),
                count,
            )
        effort *= _EFFORT_GROWTH


def find_guaranteed_text_neighbours(
    weights: DataFrame,
    known: DataFrame,
    count: int = NUM_NEIGHBOURS,
    quality: float = 0.9,
) -> DataFrame:
    """Like ``find_text_neighbours``, but every row meets ``quality``; a value of 1 makes the search exact.

    After an approximate first pass, it scores every pair that can't be pruned by an upper bound. For texts made of
    common words, the number of such pairs is superlinear in the product count, so this suits smaller catalogues.
    """
    terms = _NormalizedTerms(weights, known)
    candidates = _generate_initial_candidates(
        terms.cold, terms.postings, count, effort=1
    )
    initial_neighbours = create_scratch_table(
        _select_top_neighbours(terms.cosines(candidates), count)
    )
    thresholds = initial_neighbours.filter(col("neighbour_rank") == count).select(
        ITEM.id, (col("similarity") / quality).alias("bar")
    )
    extra_candidates = create_scratch_table(
        _find_candidates_above_threshold(
            join_lookup(terms.cold, thresholds, ITEM.id), terms.postings
        ).join(candidates, _PAIR_KEYS, "left_anti")
    )
    return _select_top_neighbours(
        union_by_name(
            [initial_neighbours.drop("neighbour_rank"), terms.cosines(extra_candidates)]
        ),
        count,
    )


class _NormalizedTerms:
    """Normalized term weights of cold-start products (``cold``) and known products (``postings``).

    A term's ``share`` is its weight in the product's L2-normalized vector. Its ``reach`` is the suffix norm:
    the L2 norm of the product's terms in the same or a higher document-frequency band.
    """

    def __init__(self, weights: DataFrame, known: DataFrame):
        band = floor(log2("n_products") * _BANDS_PER_DOUBLING).alias("band")
        weights = create_scratch_table(
            weights.filter("weight > 0").select(ITEM.id, "term", "weight", band)
        )
        # A product has a few hundred bands at most, however many terms it has.
        bands = weights.groupBy(ITEM.id, "band").agg(
            F.sum(col("weight") ** 2).alias("sum"), F.count("*").alias("n")
        )
        product_window = Window.partitionBy(ITEM.id)
        bands = bands.join(
            known.select(ITEM.id, lit(True).alias("known")), ITEM.id, "left"
        ).select(
            ITEM.id,
            "band",
            col("known").isNotNull().alias("known"),
            (F.sum("n").over(product_window) > _MAX_TERMS_PER_ROW).alias("is_long"),
            sqrt(F.sum("sum").over(product_window)).alias("length"),
            sqrt(F.sum("sum").over(product_window.orderBy(desc("band")))).alias(
                "reach"
            ),
        )
        normalized_cols = (col("weight") / col("length")).alias("share"), (
            col("reach") / col("length")
        ).alias("reach")
        terms = join_lookup(weights, bands, [ITEM.id, "band"]).select(
            ITEM.id, "term", *normalized_cols, "known", "is_long"
        )
        terms = create_scratch_table(terms)
        self.cold, known_terms = (
            terms.filter(condition).drop("known", "is_long")
            for condition in ("NOT known", "known")
        )
        self.postings = known_terms.toDF(
            "neighbour_id", "term", "its_share", "its_reach"
        )
        entries = collect_list(
            when(~col("is_long"), struct(xxhash64("term").alias("key"), "share"))
        )
        vector = struct(
            entries["key"].alias("keys"), entries["share"].alias("values")
        ).alias("vector")
        self._products = create_scratch_table(
            terms.groupBy(ITEM.id, "is_long").agg(vector)
        )

    def cosines(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact cosine ``similarity`` of distinct product pairs; 0 if they have no term in common.

        Most products' term vectors fit in one row. Pairs involving a longer vector are joined term by term.
        """
        short_vectors = self._products.filter("NOT is_long").drop("is_long")
        long_vectors = self._products.filter("is_long")
        vector_pairs = join_lookup(
            join_lookup(pairs, short_vectors, ITEM.id),
            short_vectors.toDF("neighbour_id", "its_vector"),
            "neighbour_id",
        )
        similarities = vector_pairs.select(
            *_PAIR_KEYS,
            arrow_udf(sparse_dots, "double")("vector", "its_vector").alias(
                "similarity"
            ),
        )
        if long_vectors.isEmpty():
            return similarities
        long_pairs = union_by_name(
            join_lookup(pairs, long_vectors.select(ITEM.id).toDF(key), key, "left_semi")
            for key in _PAIR_KEYS
        )
        return similarities.union(
            self._term_by_term(create_scratch_table(long_pairs.distinct()))
        )

    def _term_by_term(self, pairs: DataFrame) -> DataFrame:
        cold_terms, postings = (
            join_lookup(terms, pairs.select(key).distinct(), key, "left_semi")
            for terms, key in zip((self.cold, self.postings), _PAIR_KEYS)
        )
        return _compute_partial_cosines(
            join_lookup(cold_terms, pairs, ITEM.id).join(
                postings, ["neighbour_id", "term"], "left"
            )
        )


def _compute_partial_cosines(matched_terms: DataFrame) -> DataFrame:
    return matched_terms.groupBy(_PAIR_KEYS).agg(
        sum_or_zero(col("share") * col("its_share")).alias("similarity")
    )


def _generate_initial_candidates(
    cold_terms: DataFrame, postings: DataFrame, count: int, effort: float
) -> DataFrame:
    """Select each cold-start product's best candidates from the top postings of its highest-weighted terms.

    The lowest known ids are ranked last, as padding for products that share terms with too few others.
    """
    n_postings, n_candidates = (
        math.ceil(effort * count * n)
        for n in (_TOP_POSTINGS_PER_NEIGHBOUR, _CANDIDATES_PER_NEIGHBOUR)
    )
    top_postings = top_n_per_group(
        postings, ["term"], [desc("its_share"), "neighbour_id"], n_postings
    )
    posting = struct("neighbour_id", "its_share")
    posting_lists = create_scratch_table(
        top_postings.groupBy("term").agg(collect_list(posting).alias("leaders"))
    )
    shared_terms = join_lookup(cold_terms, posting_lists, "term", "left_semi")
    probe_terms = top_n_per_group(
        shared_terms,
        [ITEM.id],
        [desc("share"), "term"],
        math.ceil(effort * _PROBE_TERMS),
    )
    fallback_ids = (
        postings.select("neighbour_id").distinct().orderBy("neighbour_id").limit(count)
    )
    fallback_postings = (
        fallback_ids.withColumn("its_share", lit(0.0))
        .agg(collect_list(posting))
        .scalar()
    )
    candidate_lists = union_by_name(
        [
            join_lookup(probe_terms, posting_lists, "term"),
            cold_terms.select(ITEM.id)
            .distinct()
            .withColumn("leaders", fallback_postings),
        ]
    )
    top_candidates = _select_top_neighbours(
        _compute_partial_cosines(
            candidate_lists.select(ITEM.id, "share", inline("leaders"))
        ),
        n_candidates,
    )
    return create_scratch_table(top_candidates.select(*_PAIR_KEYS))


def _find_candidates_above_threshold(
    cold_terms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the pairs whose cosine similarity could exceed the cold-start product's threshold (``bar``).

    All terms two products share are at least as frequent as their rarest shared term, so multiplying their
    suffix norms (``reach``) at that term gives an upper bound on the cosine. Postings are joined on term and
    quantized suffix norm, which prunes most of them, including nearly all postings of common words.
    """

    def quantize_norm(suffix_norm: Column) -> Column:
        return least(floor(suffix_norm * _REACH_LEVELS), lit(_REACH_LEVELS - 1))

    def residual_norm(norm_col: str, weight_col: str) -> Column:
        return sqrt(
            greatest(
                col(norm_col) * col(norm_col) - col(weight_col) * col(weight_col),
                lit(0.0),
            )
        )

    # Split large buckets into pages, so that each probe row joins a bounded number of postings.
    bucket_keys = ["term", "level"]
    threshold = col("bar")
    postings = postings.withColumn("level", quantize_norm(col("its_reach")))
    buckets = create_scratch_table(
        postings.groupBy(*bucket_keys).agg(
            ceil(F.count("*") / _POSTINGS_PER_PAGE).alias("pages")
        )
    )
    postings = join_lookup(postings, buckets, bucket_keys).withColumn(
        "page", pmod(xxhash64("neighbour_id"), "pages")
    )
    levels = sequence(quantize_norm(threshold / col("reach")), lit(_REACH_LEVELS - 1))
    probes = join_lookup(
        cold_terms.filter(col("reach") > threshold).withColumn(
            "level", explode(levels)
        ),
        buckets,
        bucket_keys,
    )
    probes = probes.withColumn(
        "page", explode(sequence(lit(0), col("pages") - 1))
    ).drop("pages")
    upper_bound = col("share") * col("its_share") + residual_norm(
        "reach", "share"
    ) * residual_norm("its_reach", "its_share")
    return (
        probes.join(postings, [*bucket_keys, "page"])
        .filter(upper_bound > threshold)
        .select(*_PAIR_KEYS)
        .distinct()
    )


def _select_top_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_group(
        pairs, [ITEM.id], [desc("similarity"), "neighbour_id"], count, "neighbour_rank"
    )
    return ranked.select(ITEM.id, "neighbour_rank", "neighbour_id", "similarity")
