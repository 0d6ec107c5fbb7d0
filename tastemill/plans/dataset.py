"""Input table readers and output storage for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.model import ITEM, USER, Model, Side, Vectors
from tastemill.operators import messages
from tastemill.schemas import INPUT_TABLES, MODEL_TABLES
from tastemill.sources import review_files
from tastemill.sources.locations import Location
from tastemill.sources.model_store import ModelStore
from tastemill.sources.tables import BatchTable, SnapshotTable
from tastemill.sources.topics import FolderTopic
from tastemill.sources.workspace import new_workspace_path
from tastemill.streaming.consumer import Consumer
from tastemill.streaming.inference import RESULTS

# Tables in this size range benefit from parallel parsing but may consist of a single Parquet row group.
_REPARTITION_BYTES_RANGE = range(512 * 2**10, 256 * 2**20)
_BATCH_BYTES_PER_CORE = 512 * 2**20


class Dataset:
    """An input directory with a ``<name>.parquet`` file or subdirectory for each table in ``schemas.INPUT_TABLES``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self._location(name).path
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files regardless of age, scaling the micro-batch size with cluster parallelism."""
        self._location(name)
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        # Use a glob so the path can also be a single file, which the streaming file source otherwise rejects.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def reviews(self) -> DataFrame:
        return self.table("reviews")

    def review_files(self) -> review_files.CsvFiles:
        return review_files.parse_csv_texts(
            self._spread("review_files", self.table("review_files"))
        )

    def review_file_stream(self) -> DataFrame:
        return self._spread("review_files", self.stream("review_files"))

    def messages(self) -> DataFrame:
        return self._spread("rating_messages", self.table("rating_messages"))

    def message_stream(self) -> DataFrame:
        return self._spread("rating_messages", self.stream("rating_messages"))

    def user_messages(self) -> DataFrame:
        return messages.user_messages(self.messages())

    def events(self) -> DataFrame:
        return messages.rating_events(self.messages())

    def stored_lists(self) -> DataFrame:
        return self.table("user_recommendations")

    def requests(self) -> DataFrame:
        return self.table("lookup_requests")

    def served_model(self) -> Model:
        return Model(**{name: self.table(name) for name in MODEL_TABLES}, name="served")

    def served_vectors(self) -> Vectors:
        return self.served_model().vectors()

    def served_side(self, side: Side) -> DataFrame:
        """Return ID, index and features for one side of the served model. The other side's tables are not required."""
        vocab_df = self.table(f"{side.name}_vocab")
        factors_df = self.table(f"{side.name}_factors")
        return vocab_df.join(factors_df, side.index).select(
            side.id, side.index, "features"
        )

    def staged_vectors(self) -> Vectors:
        def read_factors(side: Side) -> DataFrame:
            factors_df = self.table("staged_factors").filter(col("side") == side.name)
            return factors_df.select(col("entity_id").alias(side.id), "features")

        return Vectors(read_factors(USER), read_factors(ITEM))

    def _location(self, name: str) -> Location:
        location = Location(self.spark, f"{self.folder}/{name}.parquet")
        if not location.exists():
            raise FileNotFoundError(f"The input table {location.path} does not exist")
        return location

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a mid-sized table across all cores before parsing. Large tables are never shuffled."""
        if self._location(name).size() in _REPARTITION_BYTES_RANGE:
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df


class QueryOutput:
    """The output directory for a query's tables, models, topic and checkpoint."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_workspace_path(spark, "output")
        )

    def replace(self, name: str, df: DataFrame, *cluster_by: str) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", cluster_by).replace(
            df
        )

    def consumer(self) -> Consumer:
        return Consumer(f"{self.folder}/checkpoint")

    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.folder}/model")

    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.folder}/topic")

    def results(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/results", RESULTS, cluster_by=[USER.id]
        )
