import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tastemill.llm.tasks.alignment import within_distance
from tastemill.llm.tasks.order_minhash import sketch
from tests.llm.support import (
    make_text_block,
    find_connected_components,
    edit_distance,
    generate_text,
    read_sample_table,
    table,
    split_words,
)

symbol_lists = st.lists(st.integers(0, 2), max_size=70)


def reference_duplicate_clusters(texts):
    """Cluster near-duplicates by brute force, using the edit distance between shingle sequences."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = [
            hash(tuple(words[n : n + 5])) for n in range(max(1, len(words) - 4))
        ]
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}

    def is_similar(left_id, right_id):
        max_edits = max(len(shingles[left_id]), len(shingles[right_id])) // 5
        if (
            abs(len(shingles[left_id]) - len(shingles[right_id])) > max_edits
            or len(shingle_sets[left_id] - shingle_sets[right_id]) > max_edits
        ):
            return False
        return edit_distance(shingles[left_id], shingles[right_id]) <= max_edits

    return find_connected_components(
        texts, (pair for pair in combinations(texts, 2) if is_similar(*pair))
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"edit{seed}x{edit}"]
    return " ".join(words)


@settings(database=None, deadline=None, max_examples=300)
@given(symbol_lists, symbol_lists)
def test_banded_alignment_matches_full_edit_distance(left, right):
    distance = int(edit_distance(left, right))
    pair = (np.array(left, np.uint64), np.array(right, np.uint64))
    assert within_distance(*pair, distance) and not within_distance(*pair, distance - 1)


def test_alignment_widens_band_for_shifted_text():
    text = np.arange(1, 2000, dtype=np.uint64)
    assert within_distance(text[150:], text[:-150], 300) and not within_distance(
        text[150:], text[:-150], 299
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(n, 300) for n in range(8)]
    texts = [
        " ".join(parts),
        apply_random_edits(" ".join(parts), 5, 0),
        " ".join(parts[::-1]),
        " ".join(parts * 4),
    ]
    original, *variants = np.array(
        sketch(make_text_block(texts), 5, 200, 3, 0).field("buckets").to_pylist()
    )
    edited_similarity, reordered_similarity, repeated_similarity = (
        np.mean(original == variant) for variant in variants
    )
    assert (
        edited_similarity > 0.85
        and reordered_similarity < 0.1
        and repeated_similarity < 0.1
    )


@pytest.fixture(scope="module")
def corpus():
    """Generate a corpus with near-duplicates, keyed by document ID.

    A third of the documents are variants of one text, on both sides of the similarity threshold.
    The corpus also includes a chain of successive edits whose endpoints are not similar to each other.
    """
    base = generate_text("base", 120)
    chain = [generate_text("chain", 150)]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], 4, 100 + step))
    texts = (
        [apply_random_edits(base, 1 + n % 8, n) for n in range(60)]
        + chain[::-1]
        + [generate_text(n, 40 + n) for n in range(60)]
    )
    texts += [
        f"{generate_text('footer', 30)} {generate_text(-n, 10)}" for n in range(1, 30)
    ]
    texts += [
        base,
        base.upper().replace(" ", "\n"),
        None,
        "",
        " ",
        "two words",
        "Two  words",
        "two more",
    ]
    texts += [
        "spam " * 900,
        "spam " * 880,
        "spam " * 300,
        generate_text("long", 6000),
        apply_random_edits(generate_text("long", 6000), 99, 7),
    ]
    return dict(enumerate(texts))


@pytest.mark.parametrize("part_docs", [192, 4], ids=["whole buckets", "tiled buckets"])
def test_clusters_match_brute_force(spark, corpus, part_docs):
    rows = find_near_duplicates(
        table(spark, corpus.items()), OrderMinHash(part_docs=part_docs)
    ).collect()
    assert {row.doc_id: row.class_id for row in rows} == reference_duplicate_clusters(
        corpus
    )
    assert all(
        row.kept == (row.doc_id == row.class_id) and row.node == "extra" for row in rows
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    null_id_rows = [(None, text), (None, other_text), (None, other_text)]
    docs_df = table(
        spark,
        [
            (7, text),
            (7, text),
            (9, apply_random_edits(text, 1, 0)),
            (3, None),
            *null_id_rows,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (3, None),
        (7, text),
        (None, other_text),
    ]


def test_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents").to_pydict()
    actual = {
        row.doc_id: row.class_id
        for row in queries.near_duplicate_classes(spark, sample_dir).collect()
    }
    assert actual == reference_duplicate_clusters(
        dict(zip(docs["doc_id"], docs["text"]))
    )
