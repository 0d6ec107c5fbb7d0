"""Text classification using the calibrated likelihood ratio of two language models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count, count_if, exp, lit, pmod, xxhash64

from tastemill.llm.documents import make_text_udf
from tastemill.llm.scratch import ScratchSpace
from tastemill.llm.tasks.arrays import iter_blocks, from_binary, release_memory
from tastemill.llm.tasks.byte_models import VariableOrder
from tastemill.llm.tasks.kneser_ney import KneserNey

N_FOLDS = 3
_BLOCK_BYTES = 1 << 20
_ROWS_PER_FETCH = 400_000
_CLASS_COUNT_COLUMNS = ("n0", "n1")

Method = KneserNey | VariableOrder


@dataclass(frozen=True)
class RatioClassifier:
    """Two broadcast language models and the logistic calibration that maps their likelihood ratio to a probability."""

    method: Method
    models: Broadcast
    scale: float
    slope: float
    intercept: float

    def log_ratio(self, text: Column) -> Column:
        """Return the per-token log-likelihood ratio of class 1 to class 0 for a binary text column."""
        return _log_ratio(self.method, self.models, text)

    def probability(self, log_ratio: Column) -> Column:
        return 1 / (
            1 + exp(-self.intercept - self.slope * asinh(log_ratio / self.scale))
        )


def fit_ratio_classifier(
    sample: DataFrame, method: Method, scratch: ScratchSpace
) -> RatioClassifier:
    """Fit both models on a ``labelled_sample``, whose size in bytes bounds the model size.

    Calibration uses out-of-fold ratios. Identical texts share a fold, so exact duplicates cannot leak.
    """
    spark = sample.sparkSession
    with_folds = sample.withColumn("fold", pmod(F.hash("text"), lit(N_FOLDS)))
    schema = ", ".join(
        ["fold int", "label int", *[f"{key} long" for key in method.keys]]
    )
    ngrams = with_folds.mapInArrow(partial(_extract_expressions, method=method), schema)
    count_exprs = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(_CLASS_COUNT_COLUMNS)
    ]
    counts = scratch.table(ngrams.groupBy("fold", *method.keys).agg(*count_exprs))

    def fit_and_broadcast(train_counts: DataFrame) -> Broadcast:
        models = spark.sparkContext.broadcast(
            method.estimate(*_collect_class_counts(train_counts, method, scratch))
        )
        release_memory()
        return models

    held_out = []
    for fold in range(N_FOLDS):
        models = fit_and_broadcast(counts.filter(col("fold") != fold))
        ratio = _log_ratio(method, models, col("text")).alias("ratio")
        held_out.append(
            with_folds.filter(col("fold") == fold)
            .select(ratio, "label", "weight")
            .toArrow()
        )
        models.destroy()
    return RatioClassifier(
        method,
        fit_and_broadcast(counts),
        *calibrate(*map(np.asarray, pa.concat_tables(held_out).columns)),
    )


def calibrate(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling, a weighted logistic regression on ``asinh(ratio / scale)``; return scale, slope and intercept.

    The asinh keeps a few very short texts with extreme ratios from flattening the curve. With fewer than
    two classes, the probability is constant at the smoothed class 1 prior, which is 0.25 if there are no labels.
    """
    if len(np.unique(labels)) < 2:
        return (
            1.0,
            0.0,
            float(np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.75))),
        )
    scale = max(
        abs(np.median(ratios[labels == 1]) - np.median(ratios[labels == 0])) / 4, 1e-3
    )
    design = np.column_stack([np.arcsinh(ratios / scale), np.ones(len(ratios))])
    weights = weights / weights.mean()
    coefficients, ridge = np.zeros(2), 1e-2
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (weights * (labels - probabilities)) - ridge * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return float(scale), *coefficients.tolist()


def _collect_class_counts(
    counts: DataFrame, method: Method, scratch: ScratchSpace
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the keys and per-class counts in chunks, to avoid holding two full copies on the driver."""
    sum_exprs = [F.sum(name).cast("int").alias(name) for name in _CLASS_COUNT_COLUMNS]
    totals, n_rows = scratch.measured(
        counts.groupBy(*method.keys).agg(*sum_exprs), count("*")
    )
    keys = np.empty((len(method.keys), n_rows), np.int64)
    class_counts = np.empty((n_rows, 2), np.int32)
    offset = 0
    n_chunks = -(-n_rows // _ROWS_PER_FETCH)
    for chunk_index in range(n_chunks):
        chunk = totals.filter(
            pmod(xxhash64(*method.keys), lit(n_chunks)) == chunk_index
        ).toArrow()
        for buffer, column in zip([*keys, *class_counts.T], chunk.columns):
            buffer[offset : offset + len(chunk)] = column.to_numpy()
        offset += len(chunk)
    return list(keys), class_counts


def _log_ratio(method: Method, models: Broadcast, text: Column) -> Column:
    return make_text_udf(
        lambda texts: pa.array(method.log_ratios(texts, models.value)),
        "double",
        _BLOCK_BYTES,
    )(text)


def _extract_expressions(
    batches: Iterable[pa.RecordBatch], method: Method
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        for row_indices, keys in method.expressions(from_binary(block["text"])):
            metadata = {
                name: block[name].take(row_indices) for name in ("fold", "label")
            }
            yield pa.record_batch(metadata | dict(zip(method.keys, keys)))
