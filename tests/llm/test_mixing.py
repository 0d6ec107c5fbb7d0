import random
from collections import Counter

import numpy as np
import pytest

from tastemill.llm import mixing, queries, queries_sql
from tests.llm.support import (
    generate_text,
    read_sample_table,
    select,
    table,
    split_words,
)


def reference_targets(sizes, weights):
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return targets


def assert_meets_targets(rows):
    sizes = {row.source: row.source_size for row in rows}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in reference_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.target for row in source_rows} == {
            source_rows[0].target
        } and source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)
        assert all(
            abs(row.copies - row.rate) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in source_rows
        )
        log_rates_per_word = [
            np.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-300 < row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


@pytest.fixture(scope="module")
def corpus():
    """Generate documents from sources of uneven size.

    Sources "b" and "😋" hit the upsampling cap, "c" comes close, and "hot" has many equal-length documents.
    """
    rng = random.Random(5)
    doc_counts = {"": 150, "b": 3, "c": 75, "é": 120, "😋": 1, None: 90}
    texts = [
        (generate_text(n, rng.randrange(1, 80)), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    texts += [(generate_text(0, 30), "hot")] * 400 + [
        (None, "b"),
        ("", "wordless"),
        (generate_text(1, 9000), "é"),
    ]
    return [(doc_id, text, source) for doc_id, (text, source) in enumerate(texts)] + [
        (None, "no id", "c")
    ]


def test_sources_meet_capped_targets_and_mix_matches_plan(spark, corpus):
    docs_df = table(spark, corpus)
    weights_df = mixing.assign_cyclic_weights(docs_df, [1, 2, 3])
    rows = mixing.plan_mix(docs_df, weights_df).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in corpus
    }
    assert_meets_targets(rows)
    mixed_df = mixing.mix(
        table(spark, corpus[::-1] + corpus[:50], partitions=5), weights_df
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_source_without_weight_is_not_sampled(spark):
    docs_df = table(
        spark, [(n, "five words in each text", "ab"[n % 2]) for n in range(20)]
    )
    weights_df = spark.createDataFrame(
        [("a", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    assert {
        (row.source, row.copies)
        for row in mixing.plan_mix(docs_df, weights_df).collect()
    } == {("a", 2), ("b", 0)}


def test_empty_input(spark):
    docs_df = table(spark, [])
    assert (
        mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1])).collect() == []
    )


def test_query_meets_targets_on_sample_documents(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    expected = select(
        queries_sql.DOCUMENT_AND_SOURCE_SIZES,
        documents=read_sample_table(sample_dir, "documents"),
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_meets_targets(rows)
