"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from tastemill.llm.documents import utf8_bytes
from tastemill.llm.likelihood_ratio import RatioClassifier, fit_ratio_classifier
from tastemill.llm.sampling import SampleSize, labelled_sample
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.tasks.byte_models import VariableOrder

ALLOW, BLOCK = "allow", "block"
SAMPLE_SIZE = SampleSize(rows=100_000, bytes=8 << 20)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``, or an empty string."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the URL path without the query string or fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s host and path, plus the longest matching ``rule`` and its ``verdict`` (null if unmatched).

    Block rules take precedence over allow rules of the same length.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_filter(
    labelled_urls: DataFrame,
    method: VariableOrder = VariableOrder(),
    sample_size: SampleSize = SAMPLE_SIZE,
) -> RatioClassifier:
    """Fit variable-order Markov models to the allowed and blocked URLs in ``labelled_urls`` (url, verdict).

    URLs are deduplicated and capped at ``sample_size``. Without blocked examples, the filter blocks nothing.
    """
    examples = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        xxhash64("url").alias("doc_id"),
        col("url").alias("text"),
        (col("verdict") == BLOCK).alias("label"),
    )
    with ScratchSpace(labelled_urls.sparkSession) as scratch:
        return fit_ratio_classifier(
            labelled_sample(examples, examples, sample_size, scratch), method, scratch
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: RatioClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add the classifier's ``log_ratio`` and ``block_probability``, and fill in missing verdicts.

    Unmatched URLs, including null or malformed ones, are blocked if the probability is at least ``threshold``.
    By default, the classifier is trained on the URLs that match a rule.
    """
    labelled_urls = apply_rules(pages, rules)
    classifier = classifier or fit_url_filter(labelled_urls)
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        labelled_urls.withColumn(
            "log_ratio", classifier.log_ratio(utf8_bytes(col("url")))
        )
        .withColumn("block_probability", classifier.probability(col("log_ratio")))
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )
