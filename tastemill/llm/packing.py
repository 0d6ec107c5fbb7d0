"""Sequence packing for training data, solved as a cutting-stock problem.

Spark reduces the corpus to a histogram of piece lengths. A linear program chooses how often to use each
cutting pattern, and each piece is then assigned to a sequence by its rank among the pieces of the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    arrays_zip,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tastemill.llm.documents import make_text_udf, utf8_bytes
from tastemill.llm.scratch import materialize_result
from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds, to_binary
from tastemill.llm.tasks.cutting_stock import cut_stock
from tastemill.llm.tasks.tokens import encode, word_encoder
from tastemill.operators.skew import with_running_aggregate
from tastemill.tasks.arrow import to_list_array

PIECE_KEY = ["row_id", "start"]
ID_BYTES = 4
# Words are encoded once per block, so large blocks save work, but encoding one takes over ten times its size in memory.
_TOKENIZER_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments, both keyed by ``PIECE_KEY``.

    ``pieces`` has doc_id, length, doc_tokens and ids; ``places`` has sequence_id and offset.
    """

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def placed_pieces(self) -> DataFrame:
        """Return one row per piece, with its token ids, sequence and offset."""
        assigned = self.pieces.join(self.places, PIECE_KEY)
        return assigned.select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: sequence_id, n_tokens, input_ids, and its pieces' doc_ids and offsets.

        ``input_ids`` is padded to the capacity, unless its length is already a power of two.
        """
        grouped = (
            self.placed_pieces()
            .groupBy("sequence_id")
            .agg(
                array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
                    "pieces"
                ),
                F.sum("length").alias("n_tokens"),
            )
        )
        unpack = make_text_udf(
            lambda ids: to_list_array(ids.values.view("<i4"), ids.lengths // ID_BYTES),
            "array<int>",
        )
        concatenated = grouped.withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        )
        pad_length = (
            when(bit_count("n_tokens") == 1, 0)
            .otherwise(self.capacity - col("n_tokens"))
            .cast("int")
        )
        return concatenated.select(
            "sequence_id",
            "n_tokens",
            concat(unpack("ids"), array_repeat(lit(pad_id), pad_length)).alias(
                "input_ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )


@dataclass(frozen=True)
class _Layout:
    """The granularities at which documents are split in addition to ``capacity``, and the cutting patterns to use."""

    grains: list[int]
    widths: np.ndarray
    patterns: np.ndarray
    repeats: np.ndarray


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return each row's doc_id and ``ids``: its token ids followed by ``end_id``, encoded as little-endian uint32.

    ``tokenizer_path`` points to a ``tokenizers`` definition and only needs to exist on the driver. An empty text
    yields just ``end_id``, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_encoders = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, word_encoder(tokenizer))
    )

    def encode_texts(texts: Ragged) -> pa.Array:
        return to_binary(encode(texts, *broadcast_encoders.value).with_last(end_id))

    text = make_valid_utf8(utf8_bytes().cast("string")).cast("binary")
    return docs.select(
        "doc_id",
        make_text_udf(encode_texts, "binary", _TOKENIZER_BLOCK_BYTES)(text).alias(
            "ids"
        ),
    )


def pack(
    tokens: DataFrame, capacity: int = 2048, max_padding: float = 0.01
) -> PackingResult:
    """Pack the output of ``tokenize`` into sequences of at most ``capacity`` tokens, each token in exactly one piece.

    Documents are split only at multiples of the capacity, unless more than ``max_padding`` of the sequence space
    would be wasted. In that case the remainders are also split at half the capacity, then at a quarter,
    and so on as needed.

    Every row is packed, including duplicates and rows with a null id. Pieces of the same length are assigned
    in hash order, which spreads each source across the sequences and is deterministic across runs.
    """
    with_counts = tokens.select(
        "doc_id", "ids", expr(f"octet_length(ids) div {ID_BYTES}").alias("doc_tokens")
    )
    docs = materialize_result(
        with_counts.withColumns(
            {"row_id": monotonically_increasing_id(), "draw": xxhash64("doc_id", "ids")}
        )
    )
    layout = _choose_layout(_length_histogram(docs, capacity), max_padding)
    pieces = _split_into_pieces(docs, capacity, layout.grains)
    return PackingResult(
        pieces.drop("draw"), _assign_to_sequences(pieces, layout, capacity), capacity
    )


def _length_histogram(docs: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length from 0 to the capacity."""
    by_remainder = docs.filter("doc_tokens > 0").groupBy(col("doc_tokens") % capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for remainder, n_docs, n_full in by_remainder.agg(
        count("*"), F.sum(expr(f"doc_tokens div {capacity}"))
    ).collect():
        counts[remainder] += n_docs
        counts[capacity] += n_full
    return counts


def _bucket_widths(capacity: int) -> np.ndarray:
    """Round each length up by at most 1/32 of itself and 1/256 of the capacity, giving about 350 bucket widths."""
    lengths = np.arange(capacity + 1)
    steps = 2 ** np.log2(
        np.maximum(1, np.minimum(lengths // 32, capacity // 256))
    ).astype(np.int64)
    return np.minimum(capacity, -(-lengths // steps) * steps)


def _choose_layout(counts: np.ndarray, max_padding: float) -> _Layout:
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    max_sequences = np.ceil(counts @ lengths / capacity / (1 - max_padding))
    split_sizes = []
    if not max_sequences:
        return _Layout([], lengths[:0], np.zeros((0, 0), np.int64), lengths[:0])
    while True:
        demand = np.zeros_like(counts)
        np.add.at(demand, _bucket_widths(capacity)[1:], counts[1:])
        widths = np.flatnonzero(demand)
        layout = _Layout(
            split_sizes, widths, *cut_stock(widths, demand[widths], capacity)
        )
        split_size = capacity >> len(split_sizes) + 1
        if layout.repeats.sum() <= max_sequences or not split_size:
            return layout
        lengths_to_split = lengths[
            split_size : split_sizes[-1] if split_sizes else capacity
        ]
        split_counts = counts[lengths_to_split]
        counts = counts.copy()
        split_sizes = [*split_sizes, split_size]
        counts[lengths_to_split] = 0
        np.add.at(counts, lengths_to_split % split_size, split_counts)
        np.add.at(
            counts, lengths_to_split - lengths_to_split % split_size, split_counts
        )


def _split_into_pieces(
    docs: DataFrame, capacity: int, split_sizes: list[int]
) -> DataFrame:
    total, start = col("doc_tokens"), col("start")
    remainder, ends = total % capacity, []
    for split_size in split_sizes:
        remainder = remainder % split_size
        ends.append(total - remainder)
    edges = array_distinct(
        concat(sequence(lit(0).cast("long"), total, lit(capacity)), array(*ends, total))
    )
    spans = arrays_zip(
        col("edges").alias("start"), F.slice("edges", 2, size("edges")).alias("end")
    )
    length = col("end") - start
    ids = col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    pieces = (
        docs.withColumn("edges", edges)
        .select(*docs.columns, inline(spans))
        .filter("end IS NOT NULL")
    )
    return pieces.withColumns({"length": length, "ids": ids}).drop("end")


def _assign_to_sequences(
    pieces: DataFrame, layout: _Layout, capacity: int
) -> DataFrame:
    """Assign each piece a sequence and an offset, without shuffling the token ids."""
    widths = expr(f"array({', '.join(map(str, _bucket_widths(capacity)))})")
    bucketed = pieces.select(
        *PIECE_KEY, "length", "draw", widths[col("length").cast("int")].alias("width")
    )
    ranked = with_running_aggregate(
        bucketed, ["width"], ["draw", "start", "row_id"], F.sum, lit(1), "rank"
    )

    # A slot is a (pattern, width) pair and covers a range of that width's ranks.
    pattern_idx, width_idx = np.nonzero(layout.patterns)
    slot_sizes = layout.patterns * layout.repeats[:, None]
    slots = {
        "width": layout.widths[width_idx],
        "first_rank": (np.cumsum(slot_sizes, axis=0) - slot_sizes)[
            pattern_idx, width_idx
        ],
        "n_ranks": slot_sizes[pattern_idx, width_idx],
        "first_sequence": lengths_to_bounds(layout.repeats)[pattern_idx],
        "n_sequences": layout.repeats[pattern_idx],
    }
    rank_in_slot = coalesce("rank", lit(0)) - col("first_rank")
    assigned = (
        ranked.join(
            broadcast(pieces.sparkSession.createDataFrame(pa.table(slots))), "width"
        )
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("n_ranks")))
        .withColumn(
            "sequence_id", col("first_sequence") + rank_in_slot % col("n_sequences")
        )
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("width"), "rank")
    )
    return assigned.select(
        *PIECE_KEY, "sequence_id", (cumulative_length - col("length")).alias("offset")
    )
