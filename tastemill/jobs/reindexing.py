"""Reindex stored recommendation lists after retraining changes the product indexes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tastemill.functions import stored_lists
from tastemill.model import ITEM
from tastemill.operators import serving
from tastemill.operators.frames import union_by_name
from tastemill.operators.skew import join_lookup
from tastemill.sources.tables import SnapshotTable
from tastemill.sources.workspace import create_scratch_table

_VOCABULARY_COLUMNS = [ITEM.id, ITEM.index]


class IndexedLists(NamedTuple):
    """Stored recommendation lists and the vocabulary that their item indexes refer to.

    Both are saved in a single snapshot, so readers always see a consistent pair. Reindexing is idempotent
    because indexes are always remapped from the vocabulary stored with them.
    """

    lists: DataFrame
    vocab: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IndexedLists:
        snapshot = SnapshotTable(spark, path).read()
        is_vocab_row = col(ITEM.id).isNotNull()
        return cls(
            snapshot.filter(~is_vocab_row).drop(*_VOCABULARY_COLUMNS),
            snapshot.filter(is_vocab_row).select(*_VOCABULARY_COLUMNS),
        )

    def save(self, path: str) -> IndexedLists:
        spark = self.lists.sparkSession
        SnapshotTable(spark, path).replace(
            union_by_name([self.lists, self.vocab.select(*_VOCABULARY_COLUMNS)])
        )
        return self.load(spark, path)

    def renumbered(self, new_vocab: DataFrame) -> IndexedLists:
        """Remap every list to ``new_vocab``, dropping entries with no new index and counting them in ``n_dropped``.

        Values that are not valid JSON arrays are left unchanged, with a null ``n_dropped``.
        """
        list_json = col("recommendations")
        new_vocab = new_vocab.select(*_VOCABULARY_COLUMNS)
        temp_columns = {
            "row_id": monotonically_increasing_id(),
            "n_entries": array_size(stored_lists.parse_entries(list_json)),
        }
        lists_with_ids = create_scratch_table(self.lists.withColumns(temp_columns))
        resolved_entries = serving.with_product_ids(
            serving.explode_list_entries(lists_with_ids.select("row_id", list_json)),
            self.vocab,
        )
        entry = struct("rec_rank", ITEM.index, col("rating").alias("score"))
        remapped_by_row = join_lookup(
            resolved_entries.drop(ITEM.index), new_vocab, ITEM.id
        ).groupBy("row_id")
        matched_entries = coalesce("kept", array())
        joined = lists_with_ids.join(
            remapped_by_row.agg(sort_array(collect_list(entry)).alias("kept")),
            "row_id",
            "left",
        )
        output_columns = {
            "recommendations": when(col("n_entries").isNull(), list_json).otherwise(
                stored_lists.serialize_entries(matched_entries)
            ),
            "n_dropped": col("n_entries") - array_size(matched_entries),
        }
        return IndexedLists(
            joined.withColumns(output_columns).drop(*temp_columns, "kept"), new_vocab
        )
