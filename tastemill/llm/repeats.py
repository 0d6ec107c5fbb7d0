"""Exact substring deduplication using longest previous factor (LPF) arrays.

A byte is removed if it lies in a *window* of ``min_length`` bytes whose longest previous factor is the whole
window. A single suffix array would be many times the size of the corpus, so it is built per bucket:

1. Suffixes are partitioned so that identical windows share a bucket. At first only bucket keys are shuffled, not text.
2. A bucket with a single run of windows contains no repeats, which rules out most of the corpus.
3. Text is shuffled for the remaining buckets. A suffix array is built for each, and the factors are read from it.

Identical texts and segments are deduplicated before the shuffle, and oversized buckets are split by
window, so even a passage shared by a third of the corpus doesn't cause task skew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tastemill.llm.documents import (
    document_key,
    doc_id_or_surrogate,
    fingerprint,
    make_text_udf,
    utf8_bytes,
)
from tastemill.llm.joins import annotate, lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.tasks.anchors import RUNS_TYPE, find_runs
from tastemill.llm.tasks.arrays import release_memory
from tastemill.llm.tasks.segments import SEGMENT_SCHEMA, cut_segments, settle_segments

MAX_BUCKET_RUNS = 4096
_KEY = ["doc", "variant"]


def find_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Add ``spans``, the maximal removed byte ranges (start, end), and ``kept``, the remaining bytes.

    With ``keep_first``, a window is removed if it also occurs earlier, ordered by doc_id (nulls last) and offset.
    Otherwise it is removed if it occurs anywhere else. Matches may overlap and lie in the same text, but never span
    texts. Texts shorter than ``min_length`` are unchanged. Rows with the same id and text count as one document and
    don't match each other. ``max_bucket_runs`` limits task memory and has no effect on the result.
    """
    return _add_repeat_columns(
        docs,
        min_length,
        keep_first,
        max_bucket_runs,
        lambda text, spans: {
            "spans": spans,
            "kept": _remove_spans(utf8_bytes(text), spans, whole_characters=False),
        },
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, keeping characters that a span only partly covers."""

    def build_columns(text: Column, spans: Column) -> dict[str, Column]:
        return {
            "text": when(
                text.isNotNull(),
                _remove_spans(utf8_bytes(text), spans, whole_characters=True).cast(
                    "string"
                ),
            )
        }

    return _add_repeat_columns(
        docs, min_length, keep_first, max_bucket_runs, build_columns
    )


def _add_repeat_columns(
    docs: DataFrame,
    min_length: int,
    keep_first: bool,
    max_bucket_runs: int,
    build_columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each document's text and repeated spans."""
    if min_length < 1:
        raise ValueError("min_length must be positive")

    def build_annotations(row: Column) -> dict[str, Column]:
        n_bytes = octet_length(utf8_bytes(row["text"]))
        is_original = lit(keep_first) & (
            doc_id_or_surrogate(row["doc_id"], row["text"]) == col("doc")
        )
        full_span = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
        spans = when(col("copied") & ~is_original, full_span).otherwise(
            coalesce("spans", array())
        )
        return build_columns(row["text"], spans)

    repeated_spans = _find_repeated_spans(docs, min_length, keep_first, max_bucket_runs)
    return annotate(
        docs,
        {"fingerprint": fingerprint(utf8_bytes())},
        repeated_spans,
        build_annotations,
    )


def _find_repeated_spans(
    docs: DataFrame, min_length: int, keep_first: bool, max_bucket_runs: int
) -> DataFrame:
    """For each distinct text with bytes to remove, return its first document, a duplicate flag and its spans."""
    texts = docs.select(
        *[key.alias(name) for name, key in document_key().items()],
        utf8_bytes().alias("text"),
    )
    texts = texts.filter(octet_length("text") >= min_length)
    find_runs_udf = make_text_udf(
        partial(find_runs, length=min_length), RUNS_TYPE, 4 << 20
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        with_runs = texts.select(
            *_KEY,
            fingerprint(col("text")).alias("fingerprint"),
            find_runs_udf("text").alias("runs"),
        )
        first_doc = F.min("doc").alias("doc")
        has_duplicates = (F.min("doc") < F.max("doc")).alias("copied")
        deduplicated = with_runs.groupBy("fingerprint", "variant").agg(
            first_doc, has_duplicates, first("runs").alias("runs")
        )
        distinct_texts = scratch.table(deduplicated)
        segments = texts.join(
            scratch.table(_find_shared_runs(distinct_texts, max_bucket_runs)), _KEY
        ).mapInArrow(
            partial(cut_segments, length=min_length, keep_first=keep_first),
            SEGMENT_SCHEMA,
        )
        removed = (
            segments.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(settle_segments, keep_first=keep_first), SEGMENT_SCHEMA)
        )
        result = distinct_texts.join(
            _merge_spans(removed, min_length), _KEY, "left"
        ).filter("copied OR spans IS NOT NULL")
        return materialize_result(
            result.select("fingerprint", "doc", "copied", "spans")
        )


def _find_shared_runs(distinct_texts: DataFrame, max_bucket_runs: int) -> DataFrame:
    """Collect each document's runs that share a bucket with at least one other run."""
    runs = distinct_texts.select(*_KEY, inline("runs"))
    shared_buckets = runs.groupBy("bucket").count().filter("count > 1")
    run = struct(
        "bucket",
        "start",
        "n_windows",
        (col("count") > max_bucket_runs).alias("crowded"),
    )
    return (
        lookup_by_integer_key(runs, shared_buckets, "bucket")
        .groupBy(*_KEY)
        .agg(collect_list(run).alias("runs"))
    )


def _merge_spans(removed: DataFrame, min_length: int) -> DataFrame:
    """Merge overlapping or adjacent ranges. Ranges may be nested, so each end is first set to the running maximum."""
    end = col("start") + col("n_windows") + (min_length - 1)
    extended = removed.withColumn(
        "end", F.max(end).over(Window.partitionBy(*_KEY).orderBy("start"))
    )
    parts = col("parts")
    opening = F.filter(
        parts,
        lambda part, i: coalesce(part["start"] > get(parts, i - 1)["end"], lit(True)),
    )
    closing = F.filter(
        parts,
        lambda part, i: coalesce(part["end"] < get(parts, i + 1)["start"], lit(True)),
    )
    spans = zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )
    grouped = extended.groupBy(*_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("parts")
    )
    return grouped.select(*_KEY, spans.alias("spans"))


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_ranges(text: bytes, ranges: list[dict]) -> bytes:
        chunks, position = [], 0
        for start, end in map(dict.values, ranges):
            while whole_characters and start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(text)
                and text[end] & 0xC0 == 0x80
            ):
                end -= 1
            chunks.append(text[position:start])
            position = end
        return b"".join([*chunks, text[position:]])

    @arrow_udf("binary")
    def remove_ranges_udf(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        result = pa.array(
            map(remove_ranges, texts.to_pylist(), ranges.to_pylist()), pa.binary()
        )
        release_memory()
        return result

    # Otherwise Spark would duplicate the UDF call in a filter on its result and start a second Python worker per task.
    nondeterministic_udf = remove_ranges_udf.asNondeterministic()
    # Only texts with spans to remove are sent to Python.
    has_spans = size(spans) > 0
    return when(
        has_spans, nondeterministic_udf(when(has_spans, data).otherwise(b""), spans)
    ).otherwise(data)
