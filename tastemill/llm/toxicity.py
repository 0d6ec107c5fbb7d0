"""Toxicity classification using class-conditional Kneser-Ney models of toxic and non-toxic text.

The models need no word lists and generalise to unseen forms of known stems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.llm.documents import utf8_bytes
from tastemill.llm.likelihood_ratio import RatioClassifier, fit_ratio_classifier
from tastemill.llm.sampling import SampleSize, labelled_sample
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.tasks.kneser_ney import KneserNey

SAMPLE_SIZE = SampleSize(rows=100_000, bytes=12 << 20)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    method: KneserNey = KneserNey(),
    sample_size: SampleSize = SAMPLE_SIZE,
) -> RatioClassifier:
    """Fit a classifier on at most ``sample_size`` of the documents in ``labels`` (doc_id, label), where 1 is toxic.

    See ``labelled_sample`` for how unexpected labels are handled. Without toxic examples, no text scores as toxic.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        return fit_ratio_classifier(
            labelled_sample(docs, labels, sample_size, scratch), method, scratch
        )


def score_toxicity(docs: DataFrame, classifier: RatioClassifier) -> DataFrame:
    """Add ``log_ratio`` and ``score``, the probability that the text is toxic, to every row.

    Scores depend only on the text, so duplicates score the same. Empty text is scored on its end-of-sequence marker.
    """
    scored = docs.withColumn("log_ratio", classifier.log_ratio(utf8_bytes()))
    return scored.withColumn("score", classifier.probability(col("log_ratio")))


def drop_toxic(
    docs: DataFrame, classifier: RatioClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(
        classifier.probability(classifier.log_ratio(utf8_bytes())) < threshold
    )
