"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader (FTRL)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tastemill.llm.documents import make_text_udf, utf8_bytes
from tastemill.llm.sampling import SampleSize, labelled_sample
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.summing import sum_arrays
from tastemill.llm.tasks.arrays import Ragged, iter_blocks, from_binary
from tastemill.llm.tasks.ftrl import Ftrl, hashed_features

SAMPLE_SIZE = SampleSize(rows=200_000, bytes=64 << 20)
SHARD_BYTES = 8 << 20


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    epochs: int = 5,
    sample_size: SampleSize = SAMPLE_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> np.ndarray:
    """Train on at most ``sample_size`` of the documents in ``labels`` (doc_id, label) and return the weights.

    The examples are hash-partitioned into shards. In each epoch, every shard runs FTRL updates from the shared state
    and the resulting states are averaged. Sharding and example order depend on the ids, not on the input partitioning.
    See ``labelled_sample`` for how invalid or conflicting labels are handled. With no labels, all weights are zero.
    """
    state = np.zeros((2, 1 << learner.bits), np.float32)
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = labelled_sample(docs, labels, sample_size, scratch)
        n_bytes, mean_weight = sample.agg(
            F.sum(octet_length("text")), avg("weight")
        ).first()
        n_partitions = (n_bytes or 0) // shard_bytes + 1
        id_hash = xxhash64("doc_id", lit("order"))
        example = struct(
            id_hash.alias("draw"),
            "text",
            "label",
            (col("weight") / (mean_weight or 1)).alias("weight"),
        )
        sharded = sample.withColumn(
            "shard", pmod(id_hash, lit(n_partitions)).cast("int")
        ).repartitionById(n_partitions, "shard")
        shards, n_shards = scratch.measured(
            sharded.groupBy("shard").agg(
                sort_array(collect_list(example)).alias("examples")
            ),
            count("*"),
        )
        for _ in range(epochs if n_shards else 0):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
            state_sum = sum_arrays(
                shards,
                partial(_train_shards, learner=learner, start=broadcast_state),
                state.size,
            )
            state = (state_sum / n_shards).astype(np.float32).reshape(state.shape)
            broadcast_state.destroy()
    return learner.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1, using one sparse dot product per row and no shuffle.

    The score depends only on the text, so identical texts score the same. A text with no words is scored by
    the intercept alone.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    def compute_margins(texts: Ragged) -> pa.Array:
        indices, values = hashed_features(texts, bits)
        return pa.array(indices.sums(broadcast_weights.value[indices.values] * values))

    return docs.withColumn(
        "score", 1 / (1 + exp(-make_text_udf(compute_margins, "double")(utf8_bytes())))
    )


def _train_shards(
    batches: Iterable[pa.RecordBatch], learner: Ftrl, start: Broadcast
) -> Iterator[np.ndarray]:
    for batch in batches:
        for examples in batch["examples"]:
            state = start.value.astype(np.float64)
            for block in iter_blocks(
                [pa.RecordBatch.from_struct_array(examples.values)], "text"
            ):
                features = hashed_features(from_binary(block["text"]), learner.bits)
                learner.learn(
                    state,
                    *features,
                    block["label"].to_pylist(),
                    block["weight"].to_pylist(),
                )
            yield state.ravel()
