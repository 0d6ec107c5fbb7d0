"""Approximate nearest neighbours by cosine: inverted lists with an adaptive dimension scan.

Every vector lies in the list of its nearest centre, randomly rotated and stored in blocks of columns. Lists are
laid end to end and cut into *shards* of equal size, so a crowded list spans several. A query is sent once to each
shard that holds one of its lists. It scans its own list first, and the distance found there lets the
tests of ``dimension_scan`` abandon candidates early in all other lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tastemill.llm.joins import lookup_by_integer_key
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tastemill.llm.tasks.arrays import lengths_to_bounds, concat_ranges, run_bounds
from tastemill.llm.tasks.dimension_scan import (
    TopNeighbours,
    Vectors,
    nearest_lists,
    random_rotation,
    scan_list,
    spherical_k_means,
)
from tastemill.llm.tasks.geometry import unit_rows
from tastemill.llm.vectors import is_valid_vector
from tastemill.operators.skew import top_n_per_group
from tastemill.tasks.arrow import positions_by_label, to_list_array

_LISTS_SCHEMA = "shard long, list int, ids array<long>, embeddings array<{embedding}>, columns array<binary>"
_PROBES_SCHEMA = (
    "vec_id long, embedding array<double>, floor double, shard long, lists array<int>"
)
_RESULTS_SCHEMA = "query_id long, vec_id long, score double"
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """There are about sqrt(rows) lists, ``max_lists`` at most.

    Their centres are fitted on a sample of at most ``sample_values`` components, which also bounds what is sent
    to every task. ``shard_values`` bounds the components of a shard, and of the queries that meet it in one task.
    """

    max_lists: int = 4096
    sample_values: int = 1 << 23
    shard_values: int = 1 << 20
    block_width: int = 16
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """The centres and the rotation, and where each list starts when all are laid end to end."""

    centres: np.ndarray
    rotation: np.ndarray
    list_bounds: np.ndarray
    shard_rows: int
    block_width: int

    def rotated(self, ids: np.ndarray, units: np.ndarray) -> Vectors:
        turned = (units @ self.rotation).astype(np.float32)
        return Vectors(
            ids,
            units,
            np.hsplit(
                turned, range(self.block_width, turned.shape[1], self.block_width)
            ),
        )


@dataclass(frozen=True)
class VectorIndex:
    """``lists`` has a row per list and shard: its vectors as they were given, and rotated in blocks of columns."""

    lists: DataFrame
    layout: IndexLayout

    @property
    def members(self) -> DataFrame:
        """Each vector with its list."""
        return self.lists.select(
            "list", inline(arrays_zip("ids", "embeddings")).alias("vec_id", "embedding")
        )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every usable row: with an id and a vector that isn't null or zero and has only finite parts.

    An id that comes again counts once. The usable vectors must be of one size; else this raises ValueError.
    """
    centres = _fit_centres(vectors, settings)

    @arrow_udf("int")
    def own_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(nearest_lists(unit_rows(embeddings), centres, 1)[:, 0])

    with ScratchSpace(vectors.sparkSession) as scratch:
        members = scratch.table(
            _clean_vectors(vectors).withColumn("list", own_list("embedding"))
        )
        counted = members.groupBy("list").count().toArrow()
        size = centres.shape[1]
        bounds = lengths_to_bounds(
            np.bincount(counted["list"], counted["count"], len(centres)).astype(
                np.int64
            )
        )
        shard_rows = max(1, settings.shard_values // size)
        layout = IndexLayout(
            centres,
            random_rotation(size, settings.seed),
            bounds,
            shard_rows,
            settings.block_width,
        )

        starts = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
        start = starts[col("list")]
        end = starts[col("list") + 1]
        sharded = members.withColumn(
            "shard", floor((start + pmod(xxhash64("vec_id"), end - start)) / shard_rows)
        )
        schema = _LISTS_SCHEMA.format_map(dict(members.dtypes))
        lists = sharded.groupBy("shard", "list").applyInArrow(
            lambda rows: _to_column_blocks(rows, layout), schema
        )
        return VectorIndex(materialize_result(lists), layout)


def probes_for_recall(
    index: VectorIndex, count: int = 5, recall: float = 0.98, n_trials: int = 256
) -> int:
    """The fewest lists to probe so that they hold this share of the true neighbours.

    That is measured by brute force for ``n_trials`` of the indexed vectors, each against all the others.
    """
    layout = index.layout
    n_rows = int(index.layout.list_bounds[-1])
    trials = _sample(index.members, n_rows, n_trials, seed=-1).toArrow()
    if n_rows < 2:
        return 1
    ids = trials["vec_id"].to_numpy()
    units = unit_rows(trials["embedding"].combine_chunks())
    turns = np.argsort(nearest_lists(units, layout.centres, len(layout.centres)))

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.where(
                ids[:, None] == batch["vec_id"].to_numpy(),
                -2,
                units @ unit_rows(batch["embedding"]).T,
            )
            best = np.argpartition(-scores, min(count, len(batch)) - 1)[:, :count]
            trial = np.repeat(np.arange(len(ids)), best.shape[1])
            member = best.ravel()
            turn = turns[trial, batch["list"].to_numpy()[member]]
            yield pa.record_batch(
                {"trial": trial, "score": scores[trial, member], "turn": turn}
            )

    found = index.members.mapInArrow(
        nearest, "trial long, score double, turn long"
    ).filter("score > -2")
    needed = top_n_per_group(
        found, ["trial"], [desc("score"), "turn"], count
    ).toArrow()["turn"]
    return 1 + int(np.quantile(needed, recall, method="higher"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    n_probes: int | None = None,
    epsilon: float = 2.1,
) -> DataFrame:
    """Each query's nearest vectors other than its own id: query_id, rank, vec_id and score, the exact cosine.

    Ties go to the smaller vec_id. A query whose lists hold too few vectors scans all others too, so it only gets
    fewer than ``count`` if there are no more. Queries are read as ``build_index`` reads rows, and those of
    another size get nothing. ``n_probes`` defaults to ``probes_for_recall``; a larger ``epsilon`` abandons later.
    """
    n_probes = n_probes or probes_for_recall(index, count)
    n_lists = len(index.layout.centres)
    with ScratchSpace(queries.sparkSession) as scratch:
        asked = scratch.table(
            _clean_vectors(queries).filter(
                F.size("embedding") == len(index.layout.rotation)
            )
        )
        scan = partial(_scan, index, count=count, epsilon=epsilon, scratch=scratch)

        def nearest(found: DataFrame) -> DataFrame:
            return top_n_per_group(
                found, ["query_id"], [desc("score"), "vec_id"], count
            )

        def with_floor(found: DataFrame) -> DataFrame:
            last = found.filter(col("rank") == count).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            return asked.join(last, "vec_id", "left")

        found = scratch.table(
            nearest(scan(asked.withColumn("floor", lit(None)), range(1)))
        )
        found = scratch.table(
            nearest(
                found.drop("rank").union(scan(with_floor(found), range(1, n_probes)))
            )
        )
        short, n_short = scratch.measured(
            with_floor(found).filter("floor IS NULL"), F.count("*")
        )
        if n_short:
            found = nearest(
                found.drop("rank").union(scan(short, range(n_probes, n_lists)))
            )
        return materialize_result(found.select("query_id", "rank", "vec_id", "score"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.filter(is_valid_vector()).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _fit_centres(vectors: DataFrame, settings: IndexSettings) -> np.ndarray:
    """The centres of the lists. Only the ids and the sampled vectors are shuffled."""
    sizes = F.min(F.size("embedding")), F.max(F.size("embedding"))
    n_rows, size, largest = (
        vectors.filter(is_valid_vector()).agg(count_distinct("vec_id"), *sizes).first()
    )
    if size != largest:
        raise ValueError(
            f"One index can't hold vectors of {size} and of {largest} components"
        )
    if not n_rows:
        return np.eye(1)
    n_lists = min(math.isqrt(n_rows), settings.max_lists)
    sample = _sample(
        _clean_vectors(vectors),
        n_rows,
        min(40 * n_lists, settings.sample_values // size),
        settings.seed,
    )
    return spherical_k_means(
        unit_rows(sample.toArrow()["embedding"].combine_chunks()), n_lists
    )


def _sample(rows: DataFrame, n_rows: int, size: int, seed: int) -> DataFrame:
    """The rows with the smallest hashes of their ids. Far larger hashes aren't even sorted."""
    draw = shiftrightunsigned(xxhash64(lit(seed), "vec_id"), 11) / float(1 << 53)
    return rows.filter(draw * n_rows <= 1.2 * size + 100).orderBy(draw).limit(size)


def _to_column_blocks(rows: pa.Table, layout: IndexLayout) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    embeddings = rows["embedding"].combine_chunks()
    stored = {
        "ids": to_list_array(ids, [len(ids)]),
        "embeddings": to_list_array(embeddings, [len(ids)]),
        "columns": [
            [
                columns.tobytes()
                for columns in layout.rotated(ids, unit_rows(embeddings)).columns
            ]
        ],
    }
    return pa.table({"shard": rows["shard"][:1], "list": rows["list"][:1], **stored})


def _scan(
    index: VectorIndex,
    queries: DataFrame,
    turns: range,
    count: int,
    epsilon: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Per shard, the queries' nearest in the lists that are their ``turns``-th nearest, if they reach ``floor``.

    A shard is sent to as many tasks as its own visitors fill, and nowhere if it has none.
    """
    layout = index.layout
    asking = queries.select(
        "vec_id",
        col("embedding").cast("array<double>"),
        coalesce("floor", lit(-math.inf)).alias("floor"),
    )
    probes = asking.mapInArrow(
        partial(_route_queries, layout=layout, turns=turns), _PROBES_SCHEMA
    )
    visited = scratch.table(
        probes.groupBy("shard").agg(
            ceil(F.count("*") / layout.shard_rows).alias("n_blocks")
        )
    )
    probes = lookup_by_integer_key(probes, visited, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "n_blocks")
    )
    every_block = explode(sequence(lit(0), col("n_blocks") - 1))
    lists = index.lists.join(visited, "shard").withColumn("block", every_block)
    visitors, shards = (
        rows.drop("n_blocks").groupBy("shard", "block") for rows in (probes, lists)
    )
    together = visitors.cogroup(shards)
    return together.applyInArrow(
        lambda asked, held: _scan_shard(asked, held, layout, count, epsilon),
        _RESULTS_SCHEMA,
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout, turns: range
) -> Iterator[pa.RecordBatch]:
    """One row for each query and shard, with the lists to scan there."""
    first_shards = layout.list_bounds[:-1] // layout.shard_rows
    step = _PROBES_PER_BATCH // layout.centres.size + 1
    last_shards = (layout.list_bounds[1:] - 1) // layout.shard_rows
    n_shards = (last_shards - first_shards + 1) * (np.diff(layout.list_bounds) > 0)
    for queries in (
        batch[first : first + step]
        for batch in batches
        for first in range(0, len(batch), step)
    ):
        probed = nearest_lists(
            unit_rows(queries["embedding"]), layout.centres, turns.stop
        )[:, turns.start :]
        lists = np.sort(probed).ravel()
        shards = concat_ranges(first_shards[lists], n_shards[lists])
        rows = np.repeat(np.arange(len(queries)), n_shards[probed].sum(axis=1))
        visits = run_bounds(shards * len(queries) + rows)
        routed = queries.take(rows[visits[:-1]]).append_column(
            "shard", pa.array(shards[visits[:-1]])
        )
        yield routed.append_column(
            "lists", to_list_array(np.repeat(lists, n_shards[lists]), np.diff(visits))
        )


def _scan_shard(
    probes: pa.Table, lists: pa.Table, layout: IndexLayout, count: int, epsilon: float
) -> pa.Table:
    ids = probes["vec_id"].to_numpy()
    best = TopNeighbours.empty(probes["floor"].to_numpy(), count)
    if len(probes) and len(lists):
        queries = layout.rotated(ids, unit_rows(probes["embedding"].combine_chunks()))
        wanted = probes["lists"]
        askers = np.repeat(np.arange(len(ids)), pc.list_value_length(wanted))
        by_list = positions_by_label(
            pc.list_flatten(wanted).to_numpy(), len(layout.centres)
        )
        for held in lists.sort_by("list").to_struct_array():
            member_ids, blocks = held["ids"].values.to_numpy(), held["columns"].as_py()
            columns = [
                np.frombuffer(block, np.float32).reshape(len(member_ids), -1)
                for block in blocks
            ]
            members = Vectors(member_ids, unit_rows(held["embeddings"].values), columns)
            scan_list(
                queries, askers[by_list[held["list"].as_py()]], members, best, epsilon
            )
    rows, places = np.nonzero(best.scores > -np.inf)
    return pa.table(
        {
            "query_id": ids[rows],
            "vec_id": best.ids[rows, places],
            "score": best.scores[rows, places],
        }
    )
