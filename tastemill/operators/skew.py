"""Joins, rankings and running aggregates that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from tastemill.sources.workspace import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has one row per key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions of ``df`` across several tasks. It skips the split when the lookup table is
    already partitioned by the join key, as after any aggregation on it, or when a downstream step would
    reuse the join's partitioning. Casting the join keys to binary prevents both cases.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    binary_keys = {
        f"_{key}_bytes": col(key).cast("string").cast("binary") for key in keys
    }
    joined = df.withColumns(binary_keys).join(
        lookup.withColumns(binary_keys).drop(*keys), list(binary_keys), how
    )
    return joined.drop(*binary_keys)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark applies the limit before the shuffle too, so a task sends at most ``count`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id, assigning groups to partitions round-robin. Hashing could colocate large groups."""
    return df.repartitionById(
        get_task_count(df.sparkSession, n_groups), group_col
    ).groupBy(group_col)


def get_task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the task count: one per group, capped at the larger of default parallelism and shuffle partitions."""
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(n_groups, max_tasks))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number, using a distributed sort instead of a single-partition window."""
    ordered = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return ordered.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over the preceding rows with the same non-null keys; null for the first row."""
    return with_running_aggregates(df, keys, order_by, agg_func, {output_col: value})


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute ``with_running_aggregate`` for several named values at once.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``. Rows are evenly range-partitioned by ``keys`` and
    ``order_by``, so a hot key spans many tasks. Only a partition's first and last keys can extend into
    another partition, so each needs at most two carry-over rows. Sampling the range boundaries
    scans the input an extra time, so expensive inputs should be materialised.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_keys = ["_range", *keys]
    key = struct(*keys)
    boundary_keys = partitioned.groupBy("_range").agg(
        array(F.min(key), F.max(key)).alias("ends")
    )
    carry_cols = {name: f"_carried_{name}" for name in values}
    carry_over = (
        partitioned.join(
            broadcast(boundary_keys.select("_range", inline("ends"))),
            segment_keys,
            "left_semi",
        )
        .groupBy(*segment_keys)
        .agg(
            *[agg_func(value).alias(carry_cols[name]) for name, value in values.items()]
        )
        .withColumns(
            {
                carry_col: _over_preceding_rows(
                    agg_func(col(carry_col)), keys, ["_range"]
                )
                for carry_col in carry_cols.values()
            }
        )
    )
    running_aggs = [
        _PAIRWISE_COMBINERS[agg_func](
            col(carry_cols[name]),
            _over_preceding_rows(agg_func(value), segment_keys, order_by),
        ).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(broadcast(carry_over), segment_keys, "left").select(
        *df.columns, *running_aggs
    )


def _over_preceding_rows(
    aggregate: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    return aggregate.over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


_PAIRWISE_COMBINERS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda a, b: coalesce(a + b, a, b),
}
