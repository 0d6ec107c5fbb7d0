"""Exact top-k vector search without a cross join of queries and candidates.

Candidates are preprocessed once into tiles of bounded size. A single tile is broadcast. Multiple tiles stay on
the executors, and query blocks are shuffled to them for one pass of matrix multiplications. Each query is replicated
to every tile, so large query sets are processed in chunks, with only one chunk's replicas on disk at a time.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tastemill.functions.numbers import sum_or_zero
from tastemill.operators.frames import union_by_name
from tastemill.operators.skew import group_round_robin, top_n_per_group
from tastemill.sources.workspace import (
    RollingTable,
    dropping_shuffles,
    materialize,
    create_scratch_table,
)
from tastemill.tasks.cells import DotProductMetric, SimilarityMetric
from tastemill.tasks.tile import Tile

TILE_BYTES = 64 * 2**20
QUERIES_PER_BLOCK = 20_000

_QUERIES_PER_TURN = 60_000
_MIN_CANDIDATES_TO_REPARTITION = 2048


class VectorIndex(ABC):
    """A reusable search index over candidate vectors. Create one with ``build_index``."""

    def __init__(self, candidates: DataFrame):
        self._candidates = candidates
        self._id = candidates.columns[0]
        self._best_type = ArrayType(
            _schema_without_features(candidates).add("score", DoubleType())
        )

    @abstractmethod
    def search(
        self, queries: DataFrame, count: int, hidden: DataFrame | None = None
    ) -> DataFrame:
        """Replace each query's ``features`` with ``best``, an array of its top ``count`` candidates.

        The first column of ``queries`` must be a unique id. Each entry has the candidate's columns and
        ``score``; entries are sorted by descending score, then by candidate id. ``hidden`` holds the
        (query id, candidate id) pairs to exclude. Results for large query sets may be backed by scratch
        tables, so a streaming job should run the search and write its results within a ``scratch_scope``.
        """

    def hold(self) -> VectorIndex:
        """Cache the candidates on the executors for repeated searches, until ``release`` is called."""
        return self

    def release(self) -> None:
        """Unpersist the candidates to free executor memory. The index remains usable."""

    def _answer_type(self, queries: DataFrame) -> StructType:
        return _schema_without_features(queries).add("best", self._best_type)


def build_index(
    candidates: DataFrame,
    measure: SimilarityMetric = DotProductMetric,
    tile_bytes: int = TILE_BYTES,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> VectorIndex:
    """Build an index from rows with a unique id in the first column, other short label columns, and ``features``."""
    labels = [
        col(name).cast("string") for name in candidates.columns if name != "features"
    ]
    row_bytes = 16 * array_size("features") + octet_length(concat_ws("", *labels)) + 32
    n_rows, n_bytes = candidates.agg(F.count("*"), sum_or_zero(row_bytes)).first()
    if n_rows == 0:
        return _EmptyIndex(candidates)
    if n_bytes <= tile_bytes:
        return _BroadcastIndex(candidates, measure, n_rows)
    return _TiledIndex(
        candidates, measure, math.ceil(n_bytes / tile_bytes), queries_per_block
    )


def explode_ranked_results(results: DataFrame, rank: str, score: str) -> DataFrame:
    """Explode ``best`` into one row per entry, ranked from 1."""
    passthrough_cols = [name for name in results.columns if name != "best"]
    entries = results.select(
        *passthrough_cols, posexplode("best").alias("position", "entry")
    )
    return entries.select(
        *passthrough_cols, (col("position") + 1).alias(rank), "entry.*"
    ).withColumnRenamed("score", score)


def _schema_without_features(rows: DataFrame) -> StructType:
    return StructType(
        [
            StructField(field.name, field.dataType)
            for field in rows.schema
            if field.name != "features"
        ]
    )


def _split_batch_at_non_null(
    batch: pa.RecordBatch, column: str
) -> list[pa.RecordBatch]:
    """Split the batch so that ``column`` can be non-null only in the first row of each slice."""
    boundaries = {
        0,
        *pc.indices_nonzero(batch[column].is_valid()).to_pylist(),
        len(batch),
    }
    return [batch[start:end] for start, end in pairwise(sorted(boundaries))]


class _EmptyIndex(VectorIndex):
    def search(
        self, queries: DataFrame, count: int, hidden: DataFrame | None = None
    ) -> DataFrame:
        return queries.drop("features").withColumn(
            "best", array().cast(self._best_type)
        )


class _BroadcastIndex(VectorIndex):
    def __init__(self, candidates: DataFrame, measure: SimilarityMetric, n_rows: int):
        super().__init__(candidates)
        self._context = candidates.sparkSession.sparkContext
        self._tile = self._context.broadcast(
            cloudpickle.dumps(Tile(candidates.toArrow(), measure))
        )
        self._is_costly = n_rows >= _MIN_CANDIDATES_TO_REPARTITION

    def search(
        self, queries: DataFrame, count: int, hidden: DataFrame | None = None
    ) -> DataFrame:
        query_id = queries.columns[0]
        result_schema = self._answer_type(queries)
        broadcast_tile = self._tile
        if self._is_costly:
            # Spark sizes partitions by bytes, so these few compute-heavy rows would otherwise use only a few cores.
            queries = queries.repartition(self._context.defaultParallelism, query_id)
        if hidden is not None:
            # Collect only ids present in the tile, so each query's exclusion set is bounded by the tile size.
            exclusions = hidden.join(
                broadcast(self._candidates.select(self._id)), self._id, "left_semi"
            )
            exclusion_sets = exclusions.groupBy(query_id).agg(
                collect_set(self._id).alias("hidden")
            )
            queries = queries.join(exclusion_sets, query_id, "left")

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tile = None
            for batch in filter(len, batches):
                tile = tile or pickle.loads(broadcast_tile.value)
                yield from tile.answer(pa.table(batch), count).to_batches()

        return queries.mapInArrow(search_partition, result_schema)

    def release(self) -> None:
        self._tile.unpersist()


class _TiledIndex(VectorIndex):
    """An index with one partition (*slot*) per tile replica. Tiles are replicated if there are fewer tiles than cores."""

    def __init__(
        self,
        candidates: DataFrame,
        measure: SimilarityMetric,
        min_tiles: int,
        queries_per_block: int,
    ):
        super().__init__(candidates)
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        self._n_tiles = max(min_tiles, min(4 * min_tiles, cores))
        self._queries_per_block = queries_per_block
        self._copies = max(1, cores // self._n_tiles)
        self._tile_number = pmod(xxhash64(self._id), lit(self._n_tiles)).cast("int")

        def build_tile(rows: pa.Table) -> pa.Table:
            serialized_tile = cloudpickle.dumps(
                Tile(rows.drop_columns("tile"), measure)
            )
            return pa.table({"tile": rows["tile"][:1], "ready": [serialized_tile]})

        grouped = group_round_robin(
            candidates.withColumn("tile", self._tile_number), "tile", self._n_tiles
        )
        with dropping_shuffles(candidates.sparkSession):
            tiles = materialize(
                grouped.applyInArrow(build_tile, "tile int, ready binary")
            )
        replicas = tiles.withColumn(
            "block", explode(sequence(lit(1), lit(self._copies)))
        )
        self._slots = self._in_slots(replicas).sortWithinPartitions("slot")

    def search(
        self, queries: DataFrame, count: int, hidden: DataFrame | None = None
    ) -> DataFrame:
        n_queries = queries.count()
        n_chunks = math.ceil(n_queries / (self._copies * _QUERIES_PER_TURN))
        if n_chunks <= 1:
            return self._visit_tiles(queries, n_queries, count, hidden)
        id_field = queries.schema[0]
        # Salt the hash; otherwise all queries in a chunk could hash to the same block.
        chunk_id = pmod(
            xxhash64(lit("turn"), col(id_field.name).cast(id_field.dataType)),
            lit(n_chunks),
        )

        def split_into_chunks(rows: DataFrame, table: RollingTable) -> list[DataFrame]:
            # Cluster by chunk id so that each chunk scans only its own part of the table.
            staged = table.replace(
                rows.withColumn("_turn", chunk_id).hint("rebalance", "_turn")
            )
            return [
                staged.filter(col("_turn") == i).drop("_turn") for i in range(n_chunks)
            ]

        with dropping_shuffles(
            queries.sparkSession
        ), RollingTable() as query_table, RollingTable() as exclusion_table:
            exclusion_chunks = (
                [None] * n_chunks
                if hidden is None
                else split_into_chunks(hidden, exclusion_table)
            )
            return union_by_name(
                create_scratch_table(
                    self._visit_tiles(
                        query_chunk, n_queries // n_chunks, count, exclusions
                    )
                )
                for query_chunk, exclusions in zip(
                    split_into_chunks(queries, query_table), exclusion_chunks
                )
            )

    def _visit_tiles(
        self, queries: DataFrame, n_queries: int, count: int, hidden: DataFrame | None
    ) -> DataFrame:
        query_id = queries.columns[0]
        query_cols = _schema_without_features(queries).names
        n_blocks = self._copies * (
            n_queries // (self._copies * self._queries_per_block) + 1
        )
        block = pmod(xxhash64(query_id), lit(n_blocks)).cast("int").alias("block")
        query_blocks = queries.groupBy(block).agg(
            collect_list(struct(*queries.columns)).alias("queries")
        )
        query_blocks = query_blocks.withColumn(
            "tile", explode(sequence(lit(0), lit(self._n_tiles - 1)))
        )
        if hidden is not None:
            exclusion_sets = hidden.groupBy(
                query_id, self._tile_number.alias("tile")
            ).agg(collect_set(self._id).alias("ids"))
            block_exclusions = exclusion_sets.groupBy(block, "tile").agg(
                collect_list(struct(query_id, "ids")).alias("hidden")
            )
            query_blocks = query_blocks.join(
                block_exclusions, ["block", "tile"], "left"
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                part
                for batch in batches
                for part in _split_batch_at_non_null(batch, "ready")
            ):
                if rows["ready"][0].is_valid:
                    first_row = rows[:1]
                    tile = pickle.loads(rows["ready"][0].as_buffer())
                query_table = pa.Table.from_struct_array(rows["queries"])
                if "hidden" in first_row.column_names:
                    query_ids, excluded_ids = first_row["hidden"].flatten().flatten()
                    query_table = query_table.append_column(
                        "hidden",
                        excluded_ids.take(
                            pc.index_in(query_table[query_id], query_ids)
                        ),
                    )
                yield from tile.answer(query_table, count).to_batches()

        joined = (
            self._in_slots(query_blocks)
            .join(self._slots.hint("merge"), "slot")
            .drop("slot")
        )
        # Emit one row per query, with the tile only on a block's first row. A batch of whole blocks would hold many tiles.
        first_row_cols = {
            name: array(name) for name in joined.columns if name != "queries"
        }
        joined = joined.withColumns(first_row_cols).select(
            inline(arrays_zip(*joined.columns))
        )
        matches = joined.mapInArrow(
            search_partition, self._answer_type(queries)
        ).select(*query_cols, explode_outer("best").alias("entry"))
        top_matches = top_n_per_group(
            matches, [query_id], [desc("entry.score"), f"entry.{self._id}"], count
        )
        sorted_entries = sort_array(collect_list(struct("rank", "entry")))["entry"]
        return top_matches.groupBy(*query_cols).agg(
            array_compact(sorted_entries).alias("best")
        )

    def hold(self) -> VectorIndex:
        self._slots.persist().count()
        return self

    def release(self) -> None:
        self._slots.unpersist()

    def _in_slots(self, rows: DataFrame) -> DataFrame:
        slot = col("tile") * self._copies + col("block") % self._copies
        return (
            rows.withColumn("slot", slot)
            .drop("tile", "block")
            .repartitionById(self._n_tiles * self._copies, "slot")
        )
