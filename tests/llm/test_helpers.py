import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import scratch as scratch_module
from tastemill.llm.components import LINK_SCHEMA, connected_components
from tastemill.llm.sampling import SampleSize, labelled_sample
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.tasks.arrays import rebatch_by_group
from tastemill.llm.tasks.words import hash_words
from tests.llm.support import (
    make_text_block,
    find_connected_components,
    table,
    split_words,
)


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aAb \t\r\x1c\x00é\N{NO-BREAK SPACE}", max_size=40), max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(make_text_block(texts))
    expected = [split_words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    words = [word for row in expected for word in row]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_rebatch_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [1, 2, 3], [3, 4])
    ]
    actual = [batch["key"].to_pylist() for batch, _ in rebatch_by_group(batches, "key")]
    assert actual == [[1, 1, 1, 1, 2], [3, 3], [4]]


@pytest.mark.parametrize("max_task_links", [0, 1000], ids=["all passes", "one pass"])
def test_connected_components_on_chain_star_and_pairs(spark, max_task_links):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (5, -7),
        (5, -7),
        (8, 8),
    ]
    with ScratchSpace(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, LINK_SCHEMA), scratch, max_task_links
        ).collect()
    assert sorted(actual) == sorted(
        find_connected_components(np.unique(edges).tolist(), edges).items()
    )


def test_labelled_sample_respects_size_limits_and_upweights_downsampled_class(spark):
    edge_case_rows = [(None, "no id"), (0, "y"), (300, "z" * 999), (301, None)]
    docs_df = table(spark, [(n, "x" * 10) for n in range(300)] + edge_case_rows)
    label_rows = [(n, int(n < 10)) for n in range(300)]
    label_rows += [(0, 0), (None, 1), (300, 1), (301, 1), (302, 1), (5, None), (11, 7)]
    with ScratchSpace(spark) as scratch:
        labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
        rows = labelled_sample(
            docs_df, labels_df, SampleSize(rows=100, bytes=400), scratch
        ).collect()
    assert sorted(row.doc_id for row in rows if row.label) == [*range(10), 301]
    assert [row.weight for row in rows if not row.label] == [290 / 20] * 20


def test_scratch_space_cleans_up_only_its_own_tables_on_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch_module, "shared_folder", lambda _: str(tmp_path))
    other_run_dir = tmp_path / "tastemill" / "steps-of-another-run"
    other_run_dir.mkdir(parents=True)
    with pytest.raises(OSError), ScratchSpace(spark) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        raise OSError
    assert list(other_run_dir.parent.iterdir()) == [other_run_dir]
