"""Mixing sources to target weights by entropy balancing.

Among all document sampling rates ``r`` that meet every source's target word count, entropy balancing
picks those closest to sampling each document once: it minimises ``sum(r log r - r)``
(Hainmueller, "Entropy balancing for causal effects", 2012). The solution is an exponential tilting,
``r = min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source.
Long documents thus absorb most of the adjustment, and as few documents as possible are dropped or repeated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tastemill.llm.documents import document_key, make_text_udf, utf8_bytes
from tastemill.llm.joins import annotate
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.tasks.words import find_words
from tastemill.operators.skew import (
    join_lookup,
    with_row_number,
    with_running_aggregate,
)

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 50


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "number"
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return sources.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``share`` times the total word count is split among the sources in ``weights`` (source, weight). Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.

    Returns doc_id, size (words), source_size, target, taken (size times copies), source, rate and copies.
    Null is treated as a regular source. A source with no positive weight or no words contributes nothing;
    in other sources, an empty text is included once. Rows with the same id (including null), text and source count
    as one document. Ties between documents of equal size are broken by a hash of the id, so reruns are deterministic.
    """
    return _build_plan(docs, weights, share, max_copies, seed).drop(*_key())


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with as many copies of each document as ``plan_mix`` assigns."""
    copies = _build_plan(docs, weights, share, max_copies, seed).select(
        *_key(), "copies"
    )

    def explode_copies(row: Column) -> dict[str, Column]:
        return {"doc_id": explode(array_repeat(row["doc_id"], "copies"))}

    return annotate(docs, _key(), copies, explode_copies, one_per_key=True)


def _key() -> dict[str, Column]:
    return {**document_key(), "origin": _source_join_key()}


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    count_words = make_text_udf(
        lambda texts: pa.array(find_words(texts)[0].lengths), "long"
    )
    keys = [key.alias(name) for name, key in _key().items()]
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(
            docs.select(
                "doc_id", "source", *keys, count_words(utf8_bytes()).alias("size")
            ).distinct()
        )
        # Documents with the same source and size share a sampling rate, so the solver only needs their count.
        cells = scratch.table(
            doc_sizes.groupBy("origin", "size").agg(F.count("*").alias("n_docs"))
        )
        sources = _solve_dual(
            cells,
            _compute_source_targets(cells, weights, share, max_copies, scratch),
            max_copies,
            scratch,
        )
        cell_rates = join_lookup(cells, sources, "origin").select(
            *cells.columns,
            "source_size",
            "target",
            _sampling_rate(max_copies).alias("rate"),
        )
        quotas = cell_rates.groupBy("origin").applyInArrow(
            _round_source_rates, f"{cell_rates.schema.toDDL()}, quota long"
        )

        hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc", "variant"))
        ranked = with_running_aggregate(
            hashed, ["origin", "size"], ["draw", "doc"], F.sum, lit(1), "rank"
        )
        gets_extra_copy = coalesce("rank", lit(0)) < col("quota") % col("n_docs")
        copies = (expr("quota div n_docs") + gets_extra_copy.cast("int")).cast("int")
        plan = join_lookup(ranked, quotas, ["origin", "size"]).withColumns(
            {"copies": copies, "taken": copies * col("size")}
        )
        output_columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "rate",
            "copies",
        ]
        return materialize_result(plan.select(*output_columns, *_key()))


def _compute_source_targets(
    cells: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute source targets by water-filling: scale up all weights until the capped targets fill the budget."""
    n_words = col("size") * col("n_docs")
    source_stats = cells.groupBy("origin").agg(
        F.sum(n_words).alias("source_size"),
        try_divide(F.sum(n_words.cast("double") * col("size")), F.sum(n_words)).alias(
            "typical_size"
        ),
        F.max("size").alias("largest_size"),
    )
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    clamped_weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    sources = scratch.table(
        source_stats.join(source_weights, "origin", "left").withColumn(
            "weight", clamped_weight
        )
    )

    max_target = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_target
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn(
                "target", least(max_target, col("weight") * scale)
            )
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    capped_rate = when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        exp(exponent)
    )
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _solve_dual(
    cells: DataFrame, sources: DataFrame, max_copies: int, scratch: ScratchSpace
) -> DataFrame:
    """Solve for each source's tilt. Each Newton step is one aggregation of the dual's gradient and diagonal Hessian.

    Steps use the log of the sampled word count, which is nearly linear in the tilt. The rate cap makes it
    non-smooth, so the solver falls back to bisection when a step leaves the interval that brackets the solution.
    """
    log_ratio = log(try_divide("target", "source_size"))
    is_at_bound = (col("target") <= 0) | (
        col("target") >= col("source_size") * max_copies
    )
    initial_tilt = when(is_at_bound, math.log(max_copies)).otherwise(
        try_divide(log_ratio, "typical_size")
    )
    bracket = log_ratio, try_divide(log_ratio, "largest_size")
    state = sources.withColumns(
        {
            "tilt": initial_tilt,
            "low": least(*bracket),
            "high": greatest(*bracket),
            "settled": is_at_bound,
        }
    )
    state = state.select(
        "origin", "source_size", "target", "tilt", "low", "high", "settled"
    )

    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    sampled_words = col("drawn")
    target = col("target")
    cell_words = rate * col("size") * col("n_docs")
    moments = F.sum(cell_words).alias("drawn"), F.sum(
        when(rate < max_copies, cell_words * col("size"))
    ).alias("curvature")
    low = when(sampled_words < target, tilt).otherwise(col("low"))
    high = when(sampled_words > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, sampled_words)) * try_divide(
        sampled_words, "curvature"
    )
    has_converged = col("settled") | (
        F.abs(sampled_words - target) <= TOLERANCE * target
    )
    geometric_midpoint = signum(low) * sqrt(low * high)
    next_tilt = (
        when(has_converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise(geometric_midpoint)
    )
    for _ in range(MAX_NEWTON_STEPS):
        with_moments = (
            join_lookup(cells, state, "origin").groupBy(*state.columns).agg(*moments)
        )
        next_state = with_moments.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "settled": has_converged}
        ).select(*state.columns)
        state, n_unconverged = scratch.measured(next_state, count_if(~col("settled")))
        if not n_unconverged:
            break
    return state


def _round_source_rates(cells: pa.Table) -> pa.Table:
    """Add an integer copy quota for each size. A source has one row per size, at most sqrt(2 * words) + 1 rows.

    Each document's rate is rounded up or down. Sizes are processed in descending order and the rounding error
    is carried forward, so the final residual is about half the size of a short document.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, n_docs, rates = (
        cells[name].to_numpy() for name in ("size", "n_docs", "rate")
    )
    residual = cells["target"][0].as_py() - np.sum(sizes * n_docs * rates)
    quotas = []
    for size, count, rate in zip(sizes.tolist(), n_docs.tolist(), rates.tolist()):
        unclamped_quota = round(count * rate + (residual / size if size else 0))
        quotas.append(
            min(max(unclamped_quota, count * math.floor(rate)), count * math.ceil(rate))
        )
        residual += (count * rate - quotas[-1]) * size
    return cells.append_column("quota", pa.array(quotas, pa.int64()))
