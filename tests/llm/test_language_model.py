import random
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import queries, queries_sql
from tastemill.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_texts,
)
from tastemill.llm.tasks.arrays import Ragged, lengths_to_bounds
from tastemill.llm.tasks.markov import (
    Chain,
    expected_counts,
    log_likelihoods,
    maximise,
    random_chain,
)
from tests.llm.support import read_sample_table, select, table
from tests.support import assert_same_rows

SEQUENCES = [[0, 1, 1, 3, 2], [2], [3, 3, 0], [1, 0, 2, 2, 1]]
FREQUENCIES = np.array([0.1, 0.2, 0.3, 0.4])


def make_ragged(sequences):
    return Ragged(
        np.concatenate(sequences), lengths_to_bounds(list(map(len, sequences)))
    )


def test_likelihoods_and_expected_counts_match_path_enumeration():
    chain = random_chain(FREQUENCIES, 3, seed=1)
    counts = Chain(*map(np.zeros_like, chain))
    likelihoods = []
    for symbols in SEQUENCES:
        path_probabilities = {
            path: chain.initial[path[0]]
            * np.prod([chain.transition[state_pair] for state_pair in pairwise(path)])
            * np.prod(chain.emission[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            counts.initial[path[0]] += probability / likelihoods[-1]
            np.add.at(
                counts.transition,
                (list(path[:-1]), list(path[1:])),
                probability / likelihoods[-1],
            )
            np.add.at(counts.emission, (symbols, path), probability / likelihoods[-1])
    assert log_likelihoods(make_ragged(SEQUENCES), chain) == pytest.approx(
        np.log10(likelihoods)
    )
    assert expected_counts(make_ragged(SEQUENCES), chain).stacked() == pytest.approx(
        counts.stacked()
    )


def test_training_increases_likelihood_of_long_sequence_without_underflow():
    sequence = make_ragged([([0, 1] * 10 + [2, 3] * 10) * 100])
    chain = random_chain(FREQUENCIES, 2, seed=0)
    scores = []
    for _ in range(6):
        scores.append(log_likelihoods(sequence, chain)[0])
        chain = maximise(expected_counts(sequence, chain), FREQUENCIES, 0.01)
    assert scores == sorted(scores) and -3000 < scores[0] < scores[-1] - 300


def test_scores_are_log_probabilities_independent_of_broadcast_size(spark):
    rng = random.Random(3)
    base_settings = LanguageModelSettings(
        n_states=2, n_iterations=4, n_symbols=4, prior_tokens=1, training_length=16
    )
    rows = [
        (n, " ".join(rng.choices("abc" if n % 2 else "xyz", [9, 9, 1], k=40)))
        for n in range(60)
    ]
    train_df = table(spark, [*rows, rows[0], (None, "A"), (60, None)])
    test_df = table(
        spark,
        enumerate(
            [
                "a b " * 20,
                "a x " * 20,
                "a c",
                "a z",
                "a unseen",
                "",
                None,
                "a b " * 20_000,
            ]
        ),
    )
    scores, joined_scores = (
        sorted(score_texts(test_df, fit_language_model(train_df, settings)).collect())
        for settings in (base_settings, replace(base_settings, n_broadcast=5))
    )
    assert_same_rows(joined_scores, scores, 1e-5)
    assert [row[1:3] for row in scores[4:]] == [
        (3, 2),
        (1, 1),
        (1, 1),
        (40_001, 40_001),
    ]
    assert (
        scores[1].score < scores[1].base_score
        and scores[0].base_score < scores[0].score < 0
    )
    for rare_word_row in scores[2:4]:
        assert rare_word_row.score - scores[4].score == pytest.approx(
            rare_word_row.base_score - scores[4].base_score
        )


def test_empty_input(spark):
    model = fit_language_model(table(spark, []), LanguageModelSettings(n_iterations=1))
    assert score_texts(table(spark, []), model).collect() == []
    assert_same_rows(
        score_texts(table(spark, [(None, "all unseen")]), model).collect(),
        [(None, 3, 0, 0.0, 0.0)],
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    docs = read_sample_table(sample_dir, "documents")
    held_out_ids = [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = select(
        queries_sql.UNIGRAM_SCORES,
        documents=docs,
        held_out=pa.table({"doc_id": held_out_ids}),
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in rows], expected)
    held_out_rows = [row for row in rows if row.held_out]
    assert sorted(row.doc_id for row in held_out_rows) == sorted(held_out_ids)
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )
