"""Lightweight file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory path for markers and manifests. Use Spark's readers and writers for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def data_files(self) -> list[str]:
        """Return the names of the Parquet files in the directory."""
        return [name for name in self.names() if name.endswith(".parquet")]

    def has_rows(self) -> bool:
        """Check whether any Parquet file in the directory has rows. Reads only footers, so no Spark job runs."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footers = (
            reader.readFooter(self._files.getConf(), (self / name)._path)
            for name in self.data_files()
        )
        return any(footer.getBlocks() for footer in footers)

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        statuses = self._files.globStatus(self._path)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write_text(self, text: str = "") -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")


class ManagedLocation(Location):
    """A new, uniquely named path owned by this run. Only managed locations can be deleted."""

    def __init__(self, parent: Location, unique_name: str):
        super().__init__(parent.spark, f"{parent.path}/{unique_name}")
        if self.exists():
            raise FileExistsError(f"{self.path} was not made by this run")

    def remove(self) -> None:
        self._files.delete(self._path, True)
