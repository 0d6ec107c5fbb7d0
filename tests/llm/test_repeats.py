import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.repeats import find_repeats, remove_repeats
from tastemill.llm.tasks.anchors import find_runs
from tastemill.llm.tasks.suffixes import longest_previous_factors, suffix_array
from tests.llm.support import make_text_block, generate_text, read_sample_table, table


def reference_remove_repeated_spans(texts, length, keep_first):
    """Yield each text's removed spans and remaining bytes, computed by hashing every sliding window."""
    window_hashes = [
        [hash(text[n : n + length]) for n in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    seen = set()
    for text, doc_hashes in zip(texts, window_hashes):
        removal_mask = np.zeros(len(text), np.uint8)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        spans = [
            match.span() for match in re.finditer(b"\x01+", removal_mask.tobytes())
        ]
        yield spans, np.frombuffer(text, np.uint8)[removal_mask == 0].tobytes()


@settings(database=None, deadline=None)
@given(st.text("ab", min_size=1, max_size=90), st.integers(1, 70))
def test_longest_previous_factors_match_brute_force(text, depth):
    def common_prefix_length(left, right):
        return next(
            (n for n in range(depth) if text[left + n] != text[right + n]), depth
        )

    starts = np.arange(max(0, len(text) - depth + 1))
    suffix_order, lcp = suffix_array(make_text_block([text]).values, starts, depth)
    expected = [
        max(
            (common_prefix_length(start, prev_start) for prev_start in range(start)),
            default=0,
        )
        for start in suffix_order
    ]
    assert longest_previous_factors(suffix_order, lcp).tolist() == expected


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text("aab", max_size=60), max_size=4), st.integers(1, 12))
def test_duplicate_windows_share_a_bucket_with_multiple_runs(texts, length):
    runs = find_runs(make_text_block(texts), length).to_pylist()
    bucket_sizes = Counter(run["bucket"] for doc_runs in runs for run in doc_runs)
    buckets_by_window = {}
    for text, doc_runs in zip(texts, runs):
        windows = [
            (run["start"] + n, run["bucket"])
            for run in doc_runs
            for n in range(run["n_windows"])
        ]
        assert [start for start, _ in windows] == list(range(len(text) - length + 1))
        for start, bucket in windows:
            buckets_by_window.setdefault(text[start : start + length], []).append(
                bucket
            )
    assert all(
        len(set(buckets)) == 1 and bucket_sizes[buckets[0]] > 1
        for buckets in buckets_by_window.values()
        if len(buckets) > 1
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    passage = generate_text("passage", 25)
    texts = [
        f"{generate_text(n, rng.randrange(30))} {passage[rng.randrange(60) :]} {generate_text(-n, 9)}"
        for n in range(1, 40)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=200)) for _ in range(6)] + [
        "a" * 3000,
        "é😋" * 50,
        "xyz " * 11,
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        texts[3],
        passage[:39],
        passage[:40],
        passage[:20],
        passage[20:40],
    ]
    return [*texts, generate_text("long", 30_000) + passage]


@pytest.mark.parametrize(
    ("keep_first", "max_bucket_runs"),
    [(True, 4096), (False, 4096), (True, 3), (False, 3)],
)
def test_spans_match_brute_force(spark, corpus, keep_first, max_bucket_runs):
    rows = [*enumerate(corpus), (None, corpus[5] + " without id")]
    actual = find_repeats(
        table(spark, [*rows, rows[0], rows[-2]]), 40, keep_first, max_bucket_runs
    ).collect()
    expected = dict(
        zip(
            rows,
            reference_remove_repeated_spans(
                [(text or "").encode() for _, text in rows], 40, keep_first
            ),
        )
    )
    assert len(actual) == len(rows) + 2
    for row in actual:
        assert (row.spans, row.kept, row["a.b"]) == (
            *expected[row.doc_id, row.text],
            "extra",
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_nested_match_does_not_truncate_enclosing_span(spark, keep_first):
    passages = [generate_text(seed, 20) for seed in range(5)]
    texts = [
        text
        for passage in passages
        for text in (f"one:{passage}", f"other;{passage}", passage[-41:-1])
    ]
    actual = (
        find_repeats(table(spark, list(enumerate(texts))), 40, keep_first)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_remove_repeated_spans(
        [text.encode() for text in texts], 40, keep_first
    )
    assert [(row.spans, row.kept) for row in actual] == list(expected)


def test_removal_preserves_first_occurrence_utf8_boundaries_and_schema(spark):
    passage = generate_text(1, 20)
    docs_df = table(
        spark,
        [
            (1, f"ĩ{passage}é"),
            (2, f"é{passage}è"),
            (3, None),
            (4, "one id"),
            (4, "two texts"),
        ],
    )
    trimmed_df = remove_repeats(docs_df, 40)
    assert trimmed_df.dtypes == docs_df.dtypes
    expected = {
        (1, f"ĩ{passage}é"),
        (2, "éè"),
        (3, None),
        (4, "one id"),
        (4, "two texts"),
    }
    assert {row[:2] for row in trimmed_df.collect()} == expected


def test_empty_input(spark):
    assert find_repeats(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents").to_pydict()
    texts = [text.encode() for text in docs["text"]]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, text, (spans, remaining_bytes) in zip(
            docs["doc_id"], texts, reference_remove_repeated_spans(texts, 400, False)
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )
