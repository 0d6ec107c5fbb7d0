"""Near-duplicate text detection using Order MinHash.

Two texts are *similar* if the edit distance between their word shingle sequences is at most ``1 - threshold``
times the length of the longer sequence. A duplicate class is a connected component of the similarity graph.

Texts whose sketches share a bucket are candidates. Every candidate pair is resolved by banded alignment, by an
exact bound, or by already being in the same class. Pairs are never materialized. Texts are shuffled into
bounded-size *tiles* in two passes. The first assigns each candidate to one or two tiles and connects most of each
duplicate group. The second covers the buckets that still contain multiple classes, and skips all
pairs within a bucket's largest class.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemill.llm.components import LINK_SCHEMA, connected_components
from tastemill.llm.documents import (
    document_key,
    doc_id_or_surrogate,
    make_text_udf,
    utf8_bytes,
)
from tastemill.llm.joins import annotate, lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.tasks.arrays import Ragged, to_binary
from tastemill.llm.tasks.order_minhash import SKETCH_TYPE, link_tiles, sketch
from tastemill.llm.tasks.words import hash_words

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for Order MinHash.

    With the defaults, a pair exactly at the threshold shares a bucket with probability 0.999.
    ``part_docs`` and ``part_words`` limit the size of each half of a tile, which bounds task memory.
    """

    threshold: float = 0.8
    shingle_size: int = 5
    n_sketches: int = 20
    sketch_length: int = 3
    seed: int = 0
    part_docs: int = 192
    part_words: int = 500_000


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id``, the smallest doc_id in the duplicate class, and ``kept``, true if that is the row's own id.

    Matching ignores ASCII case and whitespace type, so all texts without words form one class. A text
    shorter than a shingle only matches the same word sequence. Rows that share an id share a class,
    and rows with a null id use the surrogate id from ``doc_id_or_surrogate``.
    """

    def build_output_columns(_: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce("component", "node"),
            "kept": col("component").isNull(),
        }

    return annotate(
        docs,
        {"node": doc_id_or_surrogate()},
        _find_duplicate_members(docs, method),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate each class from ``find_near_duplicates``, keeping one row with the smallest id."""
    duplicates = _find_duplicate_members(docs, method)
    return annotate(
        docs,
        {"node": doc_id_or_surrogate()},
        duplicates,
        one_per_key=True,
        where=col("component").isNull(),
    )


def _find_duplicate_members(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the documents (node) that do not have the smallest id in their class (component)."""
    texts = docs.select(
        *[key.alias(name) for name, key in document_key().items()],
        utf8_bytes().alias("text"),
    )
    sketch_udf = make_text_udf(
        lambda block: sketch(
            block,
            method.shingle_size,
            method.n_sketches,
            method.sketch_length,
            method.seed,
        ),
        SKETCH_TYPE,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.table(
            texts.select(
                *_DOCUMENT_KEY_COLUMNS, sketch_udf("text").alias("sketch")
            ).select(*_DOCUMENT_KEY_COLUMNS, "sketch.*")
        )
        canonical_doc = F.min(
            struct(*_DOCUMENT_KEY_COLUMNS, "n_words", "buckets")
        ).alias("first")
        distinct_sketches = scratch.table(
            sketches.groupBy("wording").agg(canonical_doc).select("wording", "first.*")
        )
        exact_matches = sketches.select("wording", col("doc").alias("left")).join(
            distinct_sketches.select("wording", col("doc").alias("right")), "wording"
        )

        members = scratch.table(_find_shared_buckets(distinct_sketches, method))
        candidates = members.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.min("leader").alias("leader"), first("load").alias("load")
        )
        hashed = texts.join(candidates, _DOCUMENT_KEY_COLUMNS).withColumn(
            "words", make_text_udf(_hash_words_32bit, "binary")("text")
        )
        tokenized_docs = scratch.table(
            hashed.drop("text").dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        )

        first_pass_edges = scratch.table(
            _verify_candidates(_build_candidate_group_tiles(tokenized_docs), method)
        )
        cross_class_tiles = _build_cross_class_tiles(
            members, connected_components(first_pass_edges, scratch), scratch
        )
        second_pass_edges = _verify_candidates(
            tokenized_docs.join(cross_class_tiles, _DOCUMENT_KEY_COLUMNS), method
        )
        edges = scratch.table(
            first_pass_edges.union(second_pass_edges).union(
                exact_matches.select("left", "right").filter("left != right")
            )
        )
        return materialize_result(
            connected_components(edges, scratch).filter("node != component")
        )


def _hash_words_32bit(texts: Ragged) -> pa.Array:
    hashes, bounds = hash_words(texts)
    return to_binary(Ragged(hashes.astype(np.uint32), bounds))


def _find_shared_buckets(sketches: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the members of buckets that contain multiple documents.

    ``leader`` is the bucket's smallest document id, and ``load`` is the fraction of a part's capacity the member uses.
    """
    load = greatest(col("n_words") / method.part_words, lit(1 / method.part_docs))
    members = sketches.select(
        *_DOCUMENT_KEY_COLUMNS,
        least(load, lit(0.5)).alias("load"),
        explode("buckets").alias("bucket"),
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("doc").alias("leader"), count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_by_integer_key(members, leaders.drop("size"), "bucket")


def _build_candidate_group_tiles(tokenized_docs: DataFrame) -> DataFrame:
    """Group documents with the same leader into tiles. A large group's tiles overlap to keep it connected."""
    part_counts = tokenized_docs.groupBy("leader").agg(
        ceil(F.sum("load")).alias("n_parts")
    )
    tile_ids = [
        xxhash64("leader", pmod(xxhash64("doc", lit(salt)), "n_parts"))
        for salt in range(2)
    ]
    return lookup_by_integer_key(tokenized_docs, part_counts, "leader").withColumns(
        {"tiles": array_distinct(array(*tile_ids)), "component": col("doc")}
    )


def _build_cross_class_tiles(
    members: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign documents to tiles that cover every cross-class pair within each bucket.

    A bucket's largest (*main*) class and its remaining members are split into parts separately, with the
    non-main parts numbered first. A tile pairs two parts, at least one of which is non-main.
    """
    with_components = members.join(
        components.withColumnRenamed("node", "doc"), "doc", "left"
    )
    with_components = scratch.table(
        with_components.withColumn("component", coalesce("component", "doc"))
    )
    class_loads = with_components.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = class_loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil(F.max("load")).alias("n_main"),
        ceil(F.sum("load") - F.max("load")).alias("n_other"),
    )
    n_main = col("n_main")
    n_other = col("n_other")
    member_hash = xxhash64("doc", "bucket")
    is_main = col("component") == col("largest")
    part = when(is_main, n_other + pmod(member_hash, n_main)).otherwise(
        pmod(member_hash, n_other)
    )
    partners = array_remove(
        sequence(lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1), part
    )
    tile_ids = transform(
        partners,
        lambda other: xxhash64("bucket", least(part, other), greatest(part, other)),
    )
    unresolved_members = lookup_by_integer_key(
        with_components, bucket_stats.filter(n_other > 0), "bucket"
    )
    return unresolved_members.groupBy(*_DOCUMENT_KEY_COLUMNS, "component").agg(
        flatten(collect_list(tile_ids)).alias("tiles")
    )


def _verify_candidates(tiled_docs: DataFrame, method: OrderMinHash) -> DataFrame:
    tile_members = tiled_docs.select(
        explode("tiles").alias("tile"), "doc", "component", "words"
    )
    verify = partial(
        link_tiles, shingle_size=method.shingle_size, threshold=method.threshold
    )
    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify, LINK_SCHEMA)
    )
