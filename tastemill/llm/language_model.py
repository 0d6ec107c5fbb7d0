"""Text scoring with a hidden Markov language model trained on the whole corpus using Baum-Welch.

A text is tokenized into its words, with ASCII letters lowercased, plus an end token; each token is a 64-bit hash.
States emit frequent tokens directly. All other tokens map to a single "rare" symbol, whose probability is shared
among them in proportion to their count plus one, with unseen tokens having a count of zero. This keeps the matrices
sent to tasks at a fixed size, while the full token counts stay in a table that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    size,
)

from tastemill.llm.documents import make_text_udf, utf8_bytes
from tastemill.llm.joins import lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.summing import sum_arrays
from tastemill.llm.tasks.arrays import (
    BLOCK_BYTES,
    Ragged,
    iter_blocks,
    lengths_to_bounds,
    chunk_ranges,
    from_binary,
    concat_ranges,
    to_binary,
)
from tastemill.llm.tasks.markov import (
    Chain,
    expected_counts,
    log_likelihoods,
    maximise,
    random_chain,
)
from tastemill.llm.tasks.words import hash_words
from tastemill.tasks.arrow import to_list_array

_END_TOKEN = 0
_BLOCKS_PER_COUNT_BATCH = 48
_TRAINING_BLOCK_BYTES = 1 << 20
_SCORING_BLOCK_BYTES = 12 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Configuration for the hidden Markov language model.

    The emission vocabulary has up to ``n_symbols`` tokens that occur at least ``min_count`` times.
    Counts for up to ``n_broadcast`` tokens are broadcast and the rest are joined, which does not affect
    results. Training splits each text into consecutive sequences of ``training_length`` tokens to bound the
    memory of the backward pass; scoring always uses the whole text.
    """

    n_states: int = 12
    n_iterations: int = 6
    n_symbols: int = 30_000
    min_count: int = 3
    prior_tokens: float = 1000.0
    n_broadcast: int = 500_000
    training_length: int = 256
    seed: int = 0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted HMM. ``counts`` (token, n) covers all training tokens; ``frequent`` has the top ones in symbol order."""

    chain: Chain
    counts: DataFrame
    frequent: Broadcast
    n_tokens: int
    n_distinct: int

    @property
    def rare_symbol(self) -> int:
        return len(self.chain.emission) - 1


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> HiddenMarkovModel:
    """Count tokens and train the model on all rows, including duplicates. With empty input, every token is unseen."""
    spark = docs.sparkSession
    texts = docs.select(utf8_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, n long")
    counts = materialize_result(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    )
    top_counts, n_tokens, n_distinct = _most_frequent(
        counts, max(settings.n_broadcast, settings.n_symbols)
    )
    vocab_counts = top_counts[top_counts >= settings.min_count].to_numpy()[
        : settings.n_symbols
    ]
    frequencies = np.append(vocab_counts, n_tokens - vocab_counts.sum() + 1) / (
        n_tokens + 1
    )
    frequent = spark.sparkContext.broadcast(top_counts)
    rare_symbol = len(vocab_counts)

    def encode_symbols(block: Ragged) -> pa.Array:
        tokens = _tokenize(block)
        return to_binary(
            Ragged(
                np.minimum(_frequency_ranks(tokens, frequent.value), rare_symbol),
                tokens.bounds,
            )
        )

    chain = random_chain(frequencies, settings.n_states, settings.seed)
    with ScratchSpace(spark) as scratch:
        encoded = scratch.table(
            texts.select(
                make_text_udf(encode_symbols, "binary")("text").alias("symbols")
            )
        )
        for _ in range(settings.n_iterations):
            broadcast_chain = spark.sparkContext.broadcast(
                chain.stacked().astype(np.float32)
            )
            e_step = partial(
                _run_expectation_step,
                current=broadcast_chain,
                length=settings.training_length,
            )
            sufficient_stats = sum_arrays(
                encoded, e_step, chain.stacked().size
            ).reshape(-1, settings.n_states)
            chain = maximise(
                Chain.from_stacked(sufficient_stats), frequencies, settings.prior_tokens
            )
            broadcast_chain.destroy()
    return HiddenMarkovModel(chain, counts, frequent, n_tokens, n_distinct)


def score_texts(docs: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Return doc_id (nullable), n_tokens, n_known (seen in training), base_score and score for every row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under a
    unigram model with add-one smoothing. An empty text consists of only the end token.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(model.chain.stacked())
    score_udf = make_text_udf(
        partial(_measure, frequent=model.frequent, chain=broadcast_chain),
        "struct<n_tokens:long,n_rare:long,of_symbols:double,of_counts:double,of_rare:double,others:array<long>>",
        _SCORING_BLOCK_BYTES,
    )
    smoothed_total = model.n_tokens + model.n_distinct + 1
    smoothed_rare_total = (
        smoothed_total
        - int(model.frequent.value.iloc[: model.rare_symbol].sum())
        - model.rare_symbol
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        with_measures = docs.select("doc_id", score_udf(utf8_bytes()).alias("measures"))
        partial_scores = scratch.table(
            with_measures.select(
                "doc_id", "measures.*", monotonically_increasing_id().alias("row_id")
            )
        )
        tail_scores = (
            lookup_by_integer_key(
                partial_scores.select("row_id", explode("others").alias("token")),
                model.counts,
                "token",
            )
            .groupBy("row_id")
            .agg(
                count("*").alias("n_joined"),
                F.sum(log10(col("n") + 1)).alias("of_joined"),
            )
        )
        scored = (
            partial_scores.withColumn("n_others", size("others"))
            .drop("others")
            .join(tail_scores, "row_id", "left")
        )
        return materialize_result(
            scored.fillna(0, ["n_joined", "of_joined"]).select(
                "doc_id",
                "n_tokens",
                expr("n_tokens - n_others + n_joined").alias("n_known"),
                (
                    expr("of_counts + of_joined")
                    - col("n_tokens") * math.log10(smoothed_total)
                ).alias("base_score"),
                (
                    expr("of_symbols + of_rare + of_joined")
                    - col("n_rare") * math.log10(smoothed_rare_total)
                ).alias("score"),
            )
        )


def _tokenize(texts: Ragged) -> Ragged:
    hashes, bounds = hash_words(texts).with_last(_END_TOKEN)
    return Ragged(hashes.view(np.int64), bounds)


def _frequency_ranks(tokens: Ragged, frequent: pd.Series) -> np.ndarray:
    """Return each token's index in ``frequent``, or ``len(frequent)`` if it is missing."""
    return np.minimum(
        frequent.index.get_indexer(tokens.values).astype(np.uint32), len(frequent)
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_blocks = (
        _tokenize(from_binary(block["text"])).values
        for block in iter_blocks(batches, "text")
    )
    for block_batch in batched(token_blocks, _BLOCKS_PER_COUNT_BATCH):
        yield pa.record_batch(
            list(np.unique_counts(np.concatenate(block_batch))), names=["token", "n"]
        )


def _most_frequent(counts: DataFrame, limit: int) -> tuple[pd.Series, int, int]:
    """Return up to ``limit`` top token counts in descending order, the total token count and the distinct count.

    The cutoff is computed from a histogram of the counts, which has at most sqrt(2 * tokens) rows.
    """
    frequencies, n_types = map(
        np.asarray,
        counts.groupBy("n").count().toArrow().sort_by([("n", "descending")]).columns,
    )
    cutoff = frequencies[np.cumsum(n_types) > limit].max(initial=0)
    top_counts = (
        counts.where(col("n") > int(cutoff))
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    return (
        pd.Series(np.asarray(top_counts["n"]), np.asarray(top_counts["token"])),
        int(frequencies @ n_types),
        int(n_types.sum()),
    )


def _run_expectation_step(
    batches: Iterable[pa.RecordBatch], current: Broadcast, length: int
) -> Iterator[np.ndarray]:
    for block in iter_blocks(batches, "symbols", _TRAINING_BLOCK_BYTES):
        texts = from_binary(block["symbols"], np.uint32)
        n_sequences = -(-texts.lengths // length)
        starts = np.repeat(texts.bounds[:-1], n_sequences) + length * concat_ranges(
            0, n_sequences
        )
        sequences = Ragged(texts.values, np.append(starts, len(texts.values)))
        yield expected_counts(
            sequences, Chain.from_stacked(current.value)
        ).stacked().ravel()


def _measure(texts: Ragged, frequent: Broadcast, chain: Broadcast) -> pa.StructArray:
    """Compute each text's partial scores from broadcast data, and list the tokens whose counts need a join."""
    chunks = [
        _tokenize(texts.part(start, end))
        for start, end in chunk_ranges(texts.lengths, BLOCK_BYTES)
    ] or [_tokenize(texts)]
    tokens = Ragged(
        np.hstack([chunk.values for chunk in chunks]),
        lengths_to_bounds(np.hstack([chunk.lengths for chunk in chunks])),
    )
    model = Chain.from_stacked(chain.value)
    ranks = _frequency_ranks(tokens, frequent.value)
    rare_symbol = len(model.emission) - 1
    log_counts = np.log10(np.append(frequent.value, 0) + 1)[ranks]
    is_rare = ranks >= rare_symbol
    needs_lookup = ranks == len(frequent.value)
    measures = {
        "n_tokens": tokens.lengths,
        "n_rare": tokens.sums(is_rare).astype(np.int64),
        "of_symbols": log_likelihoods(
            Ragged(np.minimum(ranks, rare_symbol), tokens.bounds), model
        ),
        "of_counts": tokens.sums(log_counts),
        "of_rare": tokens.sums(log_counts * is_rare),
        "others": to_list_array(
            tokens.values[needs_lookup], tokens.sums(needs_lookup).astype(np.int64)
        ),
    }
    return pa.StructArray.from_arrays(list(measures.values()), list(measures))
