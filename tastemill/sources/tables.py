"""Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible when an empty marker file with the same name
is created under ``_commits``. The protocol needs no overwrites or renames, so it is also safe on
object stores, and a failed write leaves the table unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, pmod, struct
from pyspark.sql.types import StructType

from tastemill.operators.skew import join_lookup
from tastemill.sources.locations import Location, ManagedLocation

SEED_BATCH = -1
KEY_BUCKETS = 2**16


class BatchSink(Protocol):
    """An idempotent sink for streaming micro-batches: writing the same batch again has no effect."""

    def append(self, rows: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    actual = dict(rows.dtypes)
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    # Skip redundant casts (e.g. on a database VARCHAR column), which would block predicate pushdown.
    exprs = [
        name if actual.get(name) == dtype else f"CAST({name} AS {dtype})"
        for name, dtype in expected.items()
    ]
    return rows.selectExpr(*exprs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals so that it can be evaluated without a Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def claim_for_stream(
    spark: SparkSession, earlier_writers: Iterable[str], table: str
) -> str:
    """Return the current streaming query ID ('' outside a stream), raising if another query wrote to the table.

    A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for retries.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    if query_id and set(earlier_writers) - {query_id, ""}:
        raise ValueError(
            f"{table} was filled from another checkpoint; resume from that one or use a new table"
        )
    return query_id


class _Part(NamedTuple):
    """A directory of Parquet files covering write IDs ``first`` through ``last``."""

    first: int
    last: int
    token: str

    @classmethod
    def new(cls, first: int, last: int) -> _Part:
        return cls(first, last, uuid.uuid4().hex)

    @classmethod
    def named(cls, name: str) -> _Part:
        _, first, last, token = name.split("_")
        return cls(int(first), int(last), token)

    @property
    def name(self) -> str:
        return f"part_{self.first}_{self.last}_{self.token}"


class _Table:
    def __init__(self, spark: SparkSession, path: str, cluster_by: Sequence[str] = ()):
        self.spark = spark
        self.folder = Location(spark, path)
        self._commits = self.folder / "_commits"
        self._cluster_by = list(cluster_by)

    def exists(self) -> bool:
        return bool(self._commits.names())

    def paths(self) -> list[str]:
        """Return the paths of the active parts. All other ``part_`` directories are obsolete or uncommitted."""
        return self._paths(self._parts())

    def _paths(self, parts: Iterable[_Part]) -> list[str]:
        return [f"{self.folder.path}/{part.name}" for part in parts]

    def _parts(self) -> list[_Part]:
        """Return the committed parts that have not been superseded, newest first."""
        parts: list[_Part] = []
        for part in sorted(
            map(_Part.named, self._commits.names()), key=lambda p: (-p.last, p.first)
        ):
            if not parts or part.last < parts[-1].first:
                parts.append(part)
        return parts

    def _write(self, rows: DataFrame, part: _Part) -> ManagedLocation:
        part_dir = ManagedLocation(self.folder, part.name)
        rows.write.parquet(part_dir.path)
        return part_dir

    def _commit(self, part: _Part) -> ManagedLocation:
        marker = ManagedLocation(self._commits, part.name)
        marker.write_text()
        return marker

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Sort by the clustering columns so that key lookups can skip most row groups using Parquet statistics."""
        return rows.orderBy(*self._cluster_by) if self._cluster_by else rows


class SnapshotTable(_Table):
    """A table that is fully replaced on each run."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written snapshot."""
        part = _Part.new(
            0, max((existing.last + 1 for existing in self._parts()), default=0)
        )
        part_dir = self._write(self._clustered(rows), part)
        self._commit(part)
        return self.spark.read.schema(rows.schema).parquet(part_dir.path)

    def read(self) -> DataFrame:
        paths = self.paths()
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return self.spark.read.parquet(*paths)


class BatchTable(_Table):
    """A table written by a single streaming query with exactly-once semantics. Empty batches are discarded.

    If ``merge`` is given, appends become merge-on-read upserts, and each batch writes only its own keys.
    ``merge`` must reduce rows to one per key and be associative and commutative.

    Compaction is tiered: every ``fold`` batches are compacted into one part, every ``fold`` of those
    into a larger part, and so on. This keeps the part count low without rewriting the whole table each time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: Sequence[str] = (),
        fold: int = 16,
        reader_grace_seconds: float = 3600,
    ):
        super().__init__(spark, path, cluster_by)
        self._schema = schema
        self._merge = merge or (lambda rows: rows)
        self._fold = fold
        self._reader_grace_seconds = reader_grace_seconds
        self._own_data: dict[_Part, ManagedLocation] = {}
        self._own_markers: dict[_Part, ManagedLocation] = {}
        self._folded_at: dict[_Part, float] = {}

    def seed(self, rows: DataFrame) -> None:
        """Load the initial data that precedes the stream's first batch, unless the table already has data."""
        if not self.exists():
            self._store(self._clustered(self._merge(rows)), SEED_BATCH, SEED_BATCH)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._claim()
        parts = self._parts()
        if parts and batch_id <= parts[0].last:
            # A retried batch must still be evaluated, or a stateful query would not update its state.
            rows.write.format("noop").mode("append").save()
            return
        self._fold_before(batch_id, parts)
        self._store(self._merge(rows), batch_id, batch_id)

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def _read(
        self,
        parts: list[_Part],
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], self._schema)
        rows = prefilter(
            self.spark.read.schema(self._schema).parquet(*self._paths(parts))
        )
        return (
            rows
            if len(parts) == 1
            else conform_to_schema(self._merge(rows), self._schema)
        )

    def _store(self, rows: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        part = _Part.new(first_batch_id, last_batch_id)
        part_dir = self._write(conform_to_schema(rows, self._schema), part)
        if part_dir.has_rows():
            self._own_data[part], self._own_markers[part] = part_dir, self._commit(part)
        else:
            part_dir.remove()

    def _claim(self) -> None:
        writers_dir = self.folder / "_stream"
        earlier_writers = writers_dir.names()
        query_id = claim_for_stream(self.spark, earlier_writers, self.folder.path)
        if query_id and not earlier_writers:
            (writers_dir / query_id).write_text()

    def _fold_before(self, batch_id: int, parts: list[_Part]) -> None:
        """Compact the parts in the largest aligned batch range that ``batch_id`` has just moved past."""
        batch_parts = [part for part in parts if part.last != SEED_BATCH]
        if not batch_parts:
            return
        last_batch_id, span = batch_parts[0].last, 1
        while last_batch_id // (span * self._fold) != batch_id // (span * self._fold):
            span *= self._fold
        parts_to_compact = [
            part for part in batch_parts if part.first // span == last_batch_id // span
        ]
        if len(parts_to_compact) > 1:
            self._store(
                self._clustered(self._read(parts_to_compact)),
                parts_to_compact[-1].first,
                last_batch_id,
            )
            self._retire(parts_to_compact)

    def _retire(self, compacted_parts: list[_Part]) -> None:
        """Delete parts that this instance wrote and compacted, after a grace period for in-flight readers.

        Their commit markers are deleted by the next compaction regardless, to keep listing commits fast.
        """
        now = time.monotonic()
        self._folded_at.update(
            {part: now for part in compacted_parts if part in self._own_data}
        )
        for part, compacted_at in list(self._folded_at.items()):
            has_expired = now - compacted_at >= self._reader_grace_seconds
            if part in self._own_markers and (
                has_expired or part not in compacted_parts
            ):
                self._own_markers.pop(part).remove()
            if has_expired:
                del self._folded_at[part]
                self._own_data.pop(part).remove()


class BucketedTable(BatchTable):
    """A ``BatchTable`` optimized for looking up the keys in a micro-batch.

    Rows are clustered by ``bucket``, a hash of ``key`` modulo ``KEY_BUCKETS``. Lookups filter on the
    buckets they need, so Parquet can skip the row groups that contain none of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
    ):
        self._key = list(key)
        self._bucket = pmod(F.hash(*key), lit(KEY_BUCKETS))

        def merge_with_bucket(rows: DataFrame) -> DataFrame:
            return merge(rows).withColumn("bucket", self._bucket)

        super().__init__(
            spark, path, f"{schema}, bucket int", merge_with_bucket, ["bucket", *key]
        )

    def read(self) -> DataFrame:
        return super().read().drop("bucket")

    def read_keys(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``."""
        buckets = ", ".join(
            str(bucket) for (bucket,) in batch.select(self._bucket).distinct().collect()
        )
        keys = batch.select(*self._key).distinct()
        predicate = f"bucket IN ({buckets or 'NULL'})"
        matched = self._read(
            self._parts(),
            lambda rows: join_lookup(
                rows.filter(predicate), keys, self._key, "left_semi"
            ),
        )
        return matched.drop("bucket")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet data, or the committed parts of one of this module's tables (unmerged), with ``schema``."""
    table = _Table(spark, path)
    if not table.folder.exists():
        raise FileNotFoundError(f"The table {path} does not exist")
    return spark.read.schema(schema).parquet(*(table.paths() or [path]))
