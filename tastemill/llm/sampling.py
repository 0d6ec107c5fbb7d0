"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tastemill.llm.documents import utf8_bytes
from tastemill.llm.scratch import ScratchSpace


@dataclass(frozen=True)
class SampleSize:
    """Maximum number of rows and text bytes in a training sample. Each of the two classes may use up to half."""

    rows: int
    bytes: int


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    size: SampleSize,
    scratch: ScratchSpace,
    seed: int = 0,
) -> DataFrame:
    """Sample whole documents labelled 0 or 1 in ``labels`` (doc_id, label), using a hash of the id.

    Returns doc_id, text (as bytes), label and weight, the number of labelled documents that the row represents.
    An id with both labels is labelled 1, and an id with several texts is deduplicated to one. Null ids and other
    labels are ignored. Only ids and lengths are joined; the corpus's texts are never shuffled.
    """
    lengths = docs.select("doc_id", octet_length(utf8_bytes()).alias("n_bytes"))
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    labelled = scratch.table(
        lengths.unionByName(valid_labels, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("label").cast("int").alias("label"), F.max("n_bytes").alias("n_bytes")
        )
        .dropna()
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    sampled = pa.concat_tables(
        _sample_class(labelled, label, class_counts.get(label, 0), size, seed)
        for label in (0, 1)
    )
    return scratch.table(
        docs.select("doc_id", utf8_bytes().alias("text"))
        .join(broadcast(docs.sparkSession.createDataFrame(sampled)), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max("text").alias("text"))
    )


def _sample_class(
    labelled: DataFrame, label: int, n_docs: int, size: SampleSize, seed: int
) -> pa.Table:
    """Sample one class by smallest id hash, up to half of ``size``. Much larger hashes are dropped before the sort."""
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    is_candidate = (
        (col("label") == label)
        & (col("n_bytes") <= size.bytes // 2)
        & (sample_key * n_docs <= size.rows)
    )
    candidates = (
        labelled.filter(is_candidate)
        .orderBy(sample_key, "doc_id")
        .limit(size.rows // 2)
        .toArrow()
    )
    sampled = candidates[
        : np.searchsorted(
            np.cumsum(candidates["n_bytes"].to_numpy()), size.bytes // 2, "right"
        )
    ]
    return sampled.drop_columns("n_bytes").append_column(
        "weight", [np.full(len(sampled), n_docs / max(1, len(sampled)))]
    )
