import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import quality, queries, queries_sql, toxicity, url_filter
from tastemill.llm.tasks.byte_models import VariableOrder, probabilities
from tastemill.llm.tasks.ftrl import Ftrl, hashed_features
from tastemill.llm.tasks.kneser_ney import KneserNey
from tastemill.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.support import (
    make_text_block,
    generate_text,
    read_sample_table,
    select,
    table,
)

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string()})
EDGE_CASE_DOCUMENTS = [
    (None, "no id"),
    (900, None),
    (901, ""),
    (902, " \n"),
    (903, "é😋"),
]
EDGE_CASE_DOCUMENTS += [(904, generate_text(0, 50_000, 300))] * 2


def fit_classifier(method, texts, labels):
    ngrams = [
        np.column_stack([*keys, np.array(labels)[rows]])
        for rows, keys in method.expressions(make_text_block(texts))
    ]
    ngrams = np.vstack(ngrams)
    keys, key_indices = np.unique(ngrams[:, :-1], axis=0, return_inverse=True)
    counts = np.zeros((len(keys), 2), np.int64)
    np.add.at(counts, (key_indices, ngrams[:, -1]), 1)
    return method.estimate(list(keys.T.copy()), counts)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def generate_toxic_text(seed, suffixes="abcdef"):
    """Generate text in which every thirtieth word is a synthetic insult."""
    rng = random.Random(seed)
    words = generate_text(seed, 120, 300).split()
    words[::30] = [f"Snarg{rng.choice(suffixes)}!" for _ in words[::30]]
    return " ".join(words)


def held_out_accuracy(rows, data_dir, label_col, threshold):
    """Validate the scored rows and return per-class accuracy on the held-out documents."""
    labels = read_sample_table(data_dir, "labels").to_pydict()
    labels = dict(zip(labels["doc_id"], labels[label_col]))
    assert sorted(row.doc_id for row in rows) == sorted(
        read_sample_table(data_dir, "documents")["doc_id"].to_pylist()
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [row for row in rows if row.held_out]
    return [
        np.mean(
            [
                row.predicted == label
                for row in held_out
                if labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]


class TestToxicity:
    def test_both_classes_match_standard_kneser_ney_without_class_evidence(self):
        method = KneserNey(discount=0.5)
        models = fit_classifier(method, ["a b", "a c", "b c"], [0, 1, 0])
        _, likelihoods = method.likelihoods(make_text_block(["a c"]), models)
        # Of 7 distinct bigrams, 2 end in "c". The discounted mass is split evenly over 4 tokens plus an unseen one.
        continuation_prob = (2 - 0.5) / 7 + (4 * 0.5 / 7) / 5
        assert likelihoods[1] == pytest.approx(
            [(1 - 0.5) / 2 + (2 * 0.5 / 2) * continuation_prob] * 2
        )

    def test_next_token_probabilities_sum_to_one_per_class(self):
        texts = [generate_text(n, 20, 9) + " snarg" * (n % 9 == 0) for n in range(90)]
        method = KneserNey()
        next_words = [*(f"w{n}" for n in range(9)), "snarg", "unseen", ""]
        models = fit_classifier(method, texts, [int(n % 9 == 0) for n in range(90)])
        for context in ("w1", "snarg", "unseen"):
            tokens, likelihoods = method.likelihoods(
                make_text_block([f"{context} {word}" for word in next_words]), models
            )
            next_token_probs = likelihoods[tokens.bounds[:-1] + 1]
            assert next_token_probs.sum(axis=0) == pytest.approx([1, 1], abs=1e-5)
            assert next_token_probs[9, 1] > 20 * next_token_probs[9, 0]

    def test_drops_seen_and_unseen_insult_variants_and_keeps_edge_cases(self, spark):
        rows = [
            (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 120, 300))
            for n in range(400)
        ]
        docs = table(
            spark, [*rows, (400, generate_toxic_text(400, "xyz")), *EDGE_CASE_DOCUMENTS]
        )
        classifier = toxicity.fit_toxicity(
            docs, make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(240)])
        )
        filtered_df = toxicity.drop_toxic(docs, classifier)
        assert filtered_df.dtypes == docs.dtypes
        expected = [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
            n for n in range(400) if n % 8
        ]
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            expected, key=str
        )
        assert toxicity.score_toxicity(docs.limit(0), classifier).collect() == []

    @pytest.mark.parametrize(
        "marks", [[], [(903, 0), (901, None)]], ids=["no labels", "one class"]
    )
    def test_predicts_non_toxic_without_positive_labels(self, spark, marks):
        docs = table(spark, EDGE_CASE_DOCUMENTS)
        rows = toxicity.score_toxicity(
            docs, toxicity.fit_toxicity(docs, make_labels_df(spark, marks))
        ).collect()
        assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
            0 < row.score < 0.5 for row in rows
        )

    def test_query_accuracy_on_held_out_documents(self, spark, large_sample_dir):
        rows = queries.toxicity_scores(spark, large_sample_dir).collect()
        non_toxic_accuracy, toxic_accuracy = held_out_accuracy(
            rows, large_sample_dir, "toxic", 0.5
        )
        assert non_toxic_accuracy > 0.99 and toxic_accuracy > 0.93


class TestQuality:
    def test_updates_match_published_ftrl_rule(self):
        learner = Ftrl(bits=6, alpha=0.5, beta=1, l1=0.1, l2=0.2)
        labels = [1, 0, 1, 0]
        indices, values = hashed_features(
            make_text_block(["a b a", "b c!", "", "C d"]), learner.bits
        )
        state, (z, n) = np.zeros((2, 64)), np.zeros((2, 64))
        learner.learn(state, indices, values, labels, [1] * 4)
        for start, end, label in zip(indices.bounds, indices.bounds[1:], labels):
            x = dict(zip(indices.values[start:end], values[start:end].tolist()))
            w = {
                i: -np.sign(z[i])
                * max(abs(z[i]) - 0.1, 0)
                / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
                for i in x
            }
            error = 1 / (1 + np.exp(-sum(w[i] * x[i] for i in x))) - label
            for i in x:
                z[i] += (
                    error * x[i]
                    - ((n[i] + (error * x[i]) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
                )
                n[i] += (error * x[i]) ** 2
        assert state == pytest.approx(np.array([z, n]))

    def test_features_are_independent_of_other_texts_in_batch(self):
        indices, values = hashed_features(
            make_text_block(["one two", "two three two", "", "three"]), 12
        )
        expected_indices, expected_values = hashed_features(
            make_text_block(["two three two"]), 12
        )
        span = slice(*indices.bounds[1:3])
        assert (
            indices.values[span].tolist() == expected_indices.values.tolist()
            and values[span].tolist() == expected_values.tolist()
        )

    def test_sharded_training_learns_word_order_regardless_of_partitioning(self, spark):
        phrases = ["good fine", "fine good"]
        rows = [
            (
                n,
                f"{generate_text(n, 8, 50)} {phrases[n % 2]} {generate_text(-n, 3, 50)}",
            )
            for n in range(400)
        ] + EDGE_CASE_DOCUMENTS
        labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
        weights, repartitioned_weights = (
            quality.fit_quality(
                table(spark, rows, partitions=n), labels, Ftrl(14), 3, shard_bytes=5000
            )
            for n in (1, 5)
        )
        assert weights == pytest.approx(repartitioned_weights, abs=1e-4)
        scores = {
            row.doc_id: row.score
            for row in quality.score_quality(table(spark, rows), weights).collect()
        }
        assert all(round(scores[n]) == n % 2 for n in range(300, 400))
        assert 0 < scores[900] == scores[901] == scores[902] < 1

    def test_handles_empty_input(self, spark):
        weights = quality.fit_quality(table(spark, []), make_labels_df(spark, []))
        assert quality.score_quality(table(spark, []), weights).collect() == []
        assert {
            row.score
            for row in quality.score_quality(
                table(spark, EDGE_CASE_DOCUMENTS), weights
            ).collect()
        } == {0.5}

    def test_query_accuracy_on_held_out_documents(self, spark, large_sample_dir):
        rows = queries.quality_scores(spark, large_sample_dir).collect()
        low_quality_accuracy, high_quality_accuracy = held_out_accuracy(
            rows, large_sample_dir, "quality", 0.3
        )
        assert low_quality_accuracy > 0.95 and high_quality_accuracy > 0.99


class TestUrls:
    def test_next_byte_probabilities_sum_to_one_per_context(self):
        method = VariableOrder(order=3, min_context=2)
        models = fit_classifier(method, ["abcabd", "abcab", "xbc", "abx"], [0, 0, 1, 1])
        for context in (b"ab", b"xb", b"zz"):
            ngrams = int.from_bytes(context, "little") + (np.arange(256) << 16)
            assert probabilities(ngrams, models).sum(axis=0) == pytest.approx(
                [1, 1], abs=1e-5
            )

    def test_applies_longest_matching_rule(self, spark):
        cases = {
            "HTTP://WWW.Example.NET/en/a?b#c": (
                "www.example.net",
                "/en/a",
                "example.net/en/",
                ALLOW,
            ),
            "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
            "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
            "x://net/": ("net", "/", "net/", BLOCK),
            "http://a.net?q=/": ("a.net", "", None, None),
            "http://internet/": ("internet", "/", None, None),
            "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
            "://É.org/fr/\n?u=http://b.net/": ("É.org", "/fr/\n", "org/fr/", ALLOW),
            "example.net/en/": ("", "", None, None),
            None: ("", "", None, None),
        }
        rows = url_filter.apply_rules(
            table(spark, enumerate(cases), PAGES), queries.URL_RULES
        ).collect()
        assert {
            row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
        } == cases

    def test_classifies_unmatched_urls_by_similarity(self, spark):
        rng = random.Random(1)
        keywords = {
            ALLOW: ["library", "museum", "science", "history"],
            BLOCK: ["casino", "jackpot", "bonus777", "xbet"],
        }

        def make_url(verdict, domain):
            return f"https://{'-'.join(rng.sample(keywords[verdict], 2))}.{domain}/{rng.choice(keywords[verdict])}"

        matched = [
            make_url(verdict, f"{verdict}.test")
            for verdict in keywords
            for _ in range(60)
        ]
        unmatched = {
            make_url(verdict, "other.example"): verdict
            for verdict in keywords
            for _ in range(20)
        }
        pages = table(
            spark,
            [
                *enumerate([*matched, *unmatched, None, "", "x" * 200_000]),
                (None, matched[0]),
            ],
            PAGES,
        )
        rows = url_filter.classify_urls(
            pages, [Rule(verdict, f"{verdict}.test") for verdict in keywords]
        ).collect()
        assert len(rows) == pages.count() and {row.verdict for row in rows} == {
            ALLOW,
            BLOCK,
        }
        assert {
            row.url: row.verdict for row in rows if row.url in unmatched
        } == unmatched

    def test_handles_empty_input(self, spark):
        assert url_filter.classify_urls(table(spark, [], PAGES), []).collect() == []

    def test_query_matches_reference_sql_on_sample_pages(self, spark, sample_dir):
        rows = queries.url_verdicts(spark, sample_dir).collect()
        expected = select(
            queries_sql.LONGEST_URL_RULES, pages=read_sample_table(sample_dir, "pages")
        )
        assert sorted((*row[:4], row.rule and row.verdict) for row in rows) == sorted(
            expected
        )
        assert all(
            (row.verdict == BLOCK) == (row.block_probability >= 0.5) for row in rows
        )
