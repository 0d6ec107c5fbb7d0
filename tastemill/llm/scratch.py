"""Temporary tables that are deleted as soon as an operator is done with them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemill.sources.locations import Location, ManagedLocation
from tastemill.sources.workspace import (
    dropping_shuffles,
    create_scratch_table,
    shared_folder,
)


class ScratchSpace:
    """Writes Parquet tables to the cluster's shared folder, and removes them when the ``with`` block ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedLocation(
            Location(spark, f"{shared_folder(spark)}/tastemill"),
            f"steps-{uuid.uuid4().hex}",
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def table(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with dropping_shuffles(self._spark):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and return the table with an aggregate ``metric`` observed during the write."""
        observation = Observation()
        return (
            self.table(rows.observe(observation, metric.alias("value"))),
            observation.get["value"],
        )


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize an operator's result, which outlives its ``ScratchSpace`` until ``workspace.discard_scratch_tables``."""
    with dropping_shuffles(rows.sparkSession):
        return create_scratch_table(rows)
