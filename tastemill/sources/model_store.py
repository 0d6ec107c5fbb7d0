"""Model storage with immutable versions and a pointer to the serving version."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tastemill.model import ITEM, USER, Model, Side
from tastemill.schemas import MODEL_TABLES
from tastemill.session import run_concurrently
from tastemill.sources.locations import Location
from tastemill.sources.tables import conform_to_schema

_MANIFEST = "manifest.json"


class ModelUnavailable(FileNotFoundError):
    """Raised when the requested model is missing or incomplete."""


class ModelStore:
    """A directory of model versions, each containing the user and item factors and vocabularies.

    A version is committed once its manifest is written, and served once the latest pointer file under
    ``serving`` references it. Promotion is therefore atomic: readers see either the old model or the
    new one, and are unaffected by an interrupted save.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self._versions = self.folder / "versions"
        self._serving = self.folder / "serving"
        self._last_loaded: dict[str, Model] = {}

    def save(
        self,
        model: Model,
        name: str | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> str:
        """Save a model, promote it to serving and return its version."""
        version = self.stage(model, name, details)
        self.promote(version)
        return version

    def stage(
        self,
        model: Model,
        name: str | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> str:
        """Save a model without promoting it and return its version. ``name`` defaults to the version."""
        version = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        )
        version_dir = self._versions / version

        def write_table(table: str) -> tuple[str, int]:
            conform_to_schema(getattr(model, table), MODEL_TABLES[table]).write.parquet(
                (version_dir / table).path
            )
            return table, len((version_dir / table).data_files())

        file_counts = dict(run_concurrently(self.spark, write_table, MODEL_TABLES))
        manifest = {
            "name": name or version,
            "files": file_counts,
            "details": dict(details or {}),
        }
        (version_dir / _MANIFEST).write_text(json.dumps(manifest, indent=2))
        return version

    def promote(self, version: str) -> None:
        """Promote a saved version to serving. To roll back, promote an older version."""
        self._manifest(version)
        pointers = self._pointers()
        (
            self._serving / f"{pointers[-1][0] + 1 if pointers else 1:010d}_{version}"
        ).write_text()

    def serving_version(self) -> str | None:
        pointers = self._pointers()
        return pointers[-1][1] if pointers else None

    def load(self, version: str | None = None) -> Model:
        """Load a model, defaulting to the serving version. The last loaded instance is cached and reused."""
        version = version or self.serving_version()
        if version not in self._last_loaded:
            name = self._manifest(version)["name"]
            tables = {
                table: self.spark.read.schema(schema).parquet(
                    f"{self._versions.path}/{version}/{table}"
                )
                for table, schema in MODEL_TABLES.items()
            }
            self._last_loaded = {version: Model(**tables, name=name)}
        return self._last_loaded[version]

    def details(self, version: str | None = None) -> dict[str, Any]:
        """Return the metadata saved with a model, such as its hyperparameters and test error."""
        return self._manifest(version or self.serving_version())["details"]

    def _pointers(self) -> list[tuple[int, str]]:
        matches = (re.fullmatch(r"(\d+)_(.+)", name) for name in self._serving.names())
        return [(int(match[1]), match[2]) for match in matches if match]

    def _manifest(self, version: str | None) -> dict[str, Any]:
        if version is None:
            raise ModelUnavailable(f"No model is in service in {self.folder.path}")
        version_dir = self._versions / version
        if not (version_dir / _MANIFEST).exists():
            raise ModelUnavailable(
                f"The model in {version_dir.path} is missing or was not saved to the end"
            )
        manifest = json.loads((version_dir / _MANIFEST).read_text())
        incomplete = [
            table
            for table, n in manifest["files"].items()
            if len((version_dir / table).data_files()) != n
        ]
        if incomplete:
            raise ModelUnavailable(
                f"The model in {version_dir.path} is incomplete: {', '.join(incomplete)}"
            )
        return manifest


def read_mllib_model(
    spark: SparkSession, als_path: str, user_indexer_path: str, item_indexer_path: str
) -> Model:
    """Load a model saved as an MLlib ``ALSModel`` and two ``StringIndexerModel`` directories."""
    als = ALSModel.load(als_path)

    def read_vocab(path: str, side: Side) -> DataFrame:
        labels = spark.read.parquet(f"{path}/data")
        return labels.select(
            posexplode(col("labelsArray")[0]).alias(side.index, side.id)
        )

    return Model(
        read_vocab(user_indexer_path, USER),
        read_vocab(item_indexer_path, ITEM),
        als.userFactors.withColumnRenamed("id", USER.index),
        als.itemFactors.withColumnRenamed("id", ITEM.index),
    )
