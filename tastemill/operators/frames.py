"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    parse the same text several times. Wrapping the expression in a generator prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summary_rows(rows: DataFrame, summaries: Iterable[dict[str, Column]]) -> DataFrame:
    """Compute one row per set of named aggregates in a single pass, even if the input is empty."""
    structs = [
        struct(*[expr.alias(name) for name, expr in summary.items()])
        for summary in summaries
    ]
    return rows.agg(array(*structs).alias("summaries")).select(inline("summaries"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
