import os
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import packing, queries
from tastemill.llm.tasks.cutting_stock import (
    cut_stock,
    price_patterns,
    solve_relaxation,
)
from tastemill.llm.tasks.tokens import encode, word_encoder
from tests.llm.support import make_text_block, generate_text, read_sample_table, table

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "'s",
    "'ll",
    "word",
    "Été",
    "42",
    "!?",
    "<",
]
FRAGMENTS += ["<|endoftext|>", "語", "😋", "ж", "\x00", "x" * 300]


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def engines():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return tokenizer, word_encoder(tokenizer)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_padding_ratio(chunks, capacity):
    """Return the padding ratio, asserting that each sequence is contiguous and within capacity."""
    sequence_lengths = []
    for _, sequence_chunks in groupby(
        sorted(chunks, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        sequence_lengths.append(0)
        for chunk in sequence_chunks:
            assert chunk.offset == sequence_lengths[-1] and chunk.length > 0
            sequence_lengths[-1] += chunk.length
    assert max(sequence_lengths) <= capacity
    return 1 - sum(sequence_lengths) / capacity / len(sequence_lengths)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_word_encoder_matches_reference_tokenizer(engines, texts):
    assert engines[1] is not None
    actual = [row.tolist() for row in encode(make_text_block(texts), *engines).rows()]
    assert actual == [reference_token_ids(engines[0], text) for text in texts]


def test_word_encoder_matches_tokenizer_on_all_one_and_two_byte_characters(engines):
    text = "".join(f" a{chr(code)}1 {chr(code)}{chr(code)}." for code in range(0x800))
    assert encode(
        make_text_block([text]), *engines
    ).values.tolist() == reference_token_ids(engines[0], text)


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert word_encoder(tokenizer) is None
    assert encode(
        make_text_block(["Two  Words"]), tokenizer, None
    ).values.tolist() == reference_token_ids(tokenizer, "Two  Words")


def test_tokenizing_large_batch_has_bounded_peak_memory(
    spark, engines, monkeypatch, tmp_path
):
    def encode_with_memory_tracing(*args):
        # Warm up first so that imports on a worker's first call don't count towards the block's peak memory.
        encode(*args)
        tracemalloc.start()
        token_ids = encode(*args)
        with (tmp_path / "peaks").open("a") as peaks_file:
            print(tracemalloc.get_traced_memory()[1], file=peaks_file)
        tracemalloc.stop()
        return token_ids

    monkeypatch.setattr(packing, "encode", encode_with_memory_tracing)
    text = generate_text(0, 2000)
    docs_df = table(spark, [(n, text) for n in range(1000)], partitions=1)
    actual = (
        packing.tokenize(docs_df, get_tokenizer_path(), end_id=1)
        .groupBy("ids")
        .count()
        .collect()
    )
    assert actual == [
        (np.array([*reference_token_ids(engines[0], text), 1], "<u4").tobytes(), 1000)
    ]
    assert max(map(int, (tmp_path / "peaks").read_text().split())) < 16 << 20


def test_pricing_finds_highest_value_pattern_for_each_width():
    widths = np.array([3, 7, 8, 13])
    prices = np.array([0.1, 0.29, -0.1, 0.53])
    feasible = np.array(
        [counts for counts in product(range(10), repeat=4) if widths @ counts <= 29]
    )
    patterns = price_patterns(widths, prices, 29)
    assert (patterns @ widths <= 29).all()
    assert patterns @ prices == pytest.approx(
        [max(feasible[feasible[:, n] > 0] @ prices) for n in range(4)]
    )


def test_column_generation_finds_optimum_missed_by_first_fit():
    """First-fit decreasing needs 11,000 bins for this input."""
    widths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert solve_relaxation(widths, demand, 100)[1].sum() == pytest.approx(9000)
    patterns, pattern_counts = cut_stock(widths, demand + 1, 100)
    assert (
        (pattern_counts @ patterns == demand + 1).all()
        and (patterns @ widths <= 100).all()
        and pattern_counts.sum() == 9002
    )


def test_packing_round_trips_edge_case_rows_and_lengths(spark, engines):
    rows = [(n, " the" * 69) for n in range(200)] + [
        (200 + n, generate_text(n, n)) for n in range(20)
    ]
    rows += [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, " a" * 127),
        (303, generate_text(0, 3000)),
        *[(304, "again")] * 3,
    ]
    result = packing.pack(
        packing.tokenize(table(spark, rows), get_tokenizer_path(), end_id=1),
        capacity=128,
    )
    chunks = result.placed_pieces().collect()
    sequences = {row.sequence_id: row for row in result.sequences(9).collect()}
    assert compute_padding_ratio(chunks, 128) < 0.02
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start + n,
            sequences[chunk.sequence_id].input_ids[chunk.offset + n],
        )
        for chunk in chunks
        for n in range(chunk.length)
    )
    expected = (
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*reference_token_ids(engines[0], text), 1])
    )
    assert actual == Counter(expected)
    for row in sequences.values():
        assert row.input_ids[row.n_tokens :] == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        )


def test_empty_input(spark):
    assert queries.tokenize_and_pack(table(spark, [])).sequences().collect() == []


def test_query_packs_all_sample_tokens_with_low_padding(spark, sample_dir, engines):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert compute_padding_ratio(chunks, 2048) < 0.01
    chunks_by_doc = {
        doc_id: list(doc_chunks)
        for doc_id, doc_chunks in groupby(sorted(chunks), lambda row: row.doc_id)
    }
    for doc in read_sample_table(sample_dir, "documents").to_pylist():
        token_ids = np.array([*reference_token_ids(engines[0], doc["text"]), 1], "<u4")
        start = 0
        for chunk in chunks_by_doc.pop(doc["doc_id"]):
            assert chunk[1:5] == (
                start,
                chunk.length,
                zlib.crc32(token_ids[start : start + chunk.length]),
                len(token_ids),
            )
            start += chunk.length
        assert start == len(token_ids)
    assert not chunks_by_doc
