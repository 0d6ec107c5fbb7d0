"""Intermediate results, persisted in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.locations import Location, ManagedLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_tables: list[ManagedLocation] = []
_scoped_tables: ContextVar[list[ManagedLocation]] = ContextVar("scoped_tables")
_earlier_cleanup: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session that leaves it unset gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastemill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tastemill/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table, retained until ``discard_scratch_tables`` or its scope exits.

    Prefer this to ``materialize`` for tables that are joined or benefit from column pruning: Spark picks
    join strategies from the table's actual size, whereas a checkpoint inherits a rough estimate.
    """
    spark = rows.sparkSession
    table = ManagedLocation(
        Location(spark, f"{shared_folder(spark)}/tastemill"),
        f"scratch-{uuid.uuid4().hex}",
    )
    _scoped_tables.get(_scratch_tables).append(table)
    rows.write.parquet(table.path)
    return spark.read.schema(rows.schema).parquet(table.path)


def discard_scratch_tables() -> None:
    """Delete this process's unscoped scratch tables. Results not yet written may still depend on them."""
    while _scratch_tables:
        _scratch_tables.pop().remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables this thread created inside the block, even if it raised."""
    tables: list[ManagedLocation] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


class RollingTable:
    """A Parquet table holding a computation's latest iteration. Use it as a context manager, or call ``release``.

    Checkpointing every iteration would leave files on disk until a later garbage collection.
    """

    def __init__(self):
        self._tables: list[ManagedLocation] = []
        self._rows: DataFrame | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous iteration's table, and then delete that table."""
        if rows is not self._rows:
            spark = rows.sparkSession
            table = ManagedLocation(
                Location(spark, f"{shared_folder(spark)}/tastemill"),
                f"step-{uuid.uuid4().hex}",
            )
            self._tables.append(table)
            rows.write.parquet(table.path)
            self._rows = spark.read.schema(rows.schema).parquet(table.path)
            while len(self._tables) > 1:
                self._tables.pop(0).remove()
        return self._rows

    def release(self) -> None:
        self._rows = None
        while self._tables:
            self._tables.pop().remove()

    def __enter__(self) -> RollingTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each query ends, instead of waiting for garbage collection.

    Multiple threads may use this concurrently. The last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        previous_values = _earlier_cleanup.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())
