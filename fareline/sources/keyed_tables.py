"""Merge-on-read tables with one row per key, for frequent upserts spread across the key space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareline.operators.dedupe import keep_last
from fareline.sources.tables import VersionedTable
from fareline.workspace import stage


class UpsertTable:
    """Keeps the latest row per `key` across all merged batches, ordered by the `precedence` columns.

    A merge only appends the batch's latest row per key, and reads deduplicate those against older rows, so
    merge cost scales with batch size rather than table size. After `max_pending` merges the table
    is compacted to one row per key.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: str,
        precedence: Sequence[str],
        max_pending: int = 24,
    ):
        self.stored = table
        self.key = key
        self.precedence = precedence
        self.max_pending = max_pending

    def merge(self, rows: DataFrame) -> None:
        """Upsert a batch with one row per key. Idempotent and independent of batch order."""
        self.stored.append(rows)
        self.compact(self.max_pending)

    def merge_batches(
        self, rows: DataFrame, batch_column: str, id_column: str
    ) -> list[str]:
        """Deduplicate each batch by key and upsert it. Returns the batches that added new rows."""
        latest_df = keep_last(rows, [self.key, batch_column], self.precedence)
        merged_batches = self.stored.append_batches(latest_df, batch_column, id_column)
        self.compact(self.max_pending)
        return merged_batches

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self.stored.version()
        rows = self.stored.read(version)
        return self._winners(rows) if len(version.folders) > 1 else rows

    def compact(self, max_pending: int = 0) -> None:
        """Rewrite the table with one row per key if more than `max_pending` merges follow the base write."""
        version = self.stored.version()
        if len(version.folders) <= 1 + max_pending:
            return
        base_df = self.stored.read(version._replace(folders=version.folders[:1]))
        pending_df = self.stored.read(version._replace(folders=version.folders[1:]))
        # As long as the updated keys are few enough to broadcast, all other rows are copied without a shuffle.
        updated_keys = stage(
            pending_df.select(col(self.key).alias("_merged")).distinct()
        )
        join_condition = col(self.key).eqNullSafe(col("_merged"))
        candidates_df = base_df.join(updated_keys, join_condition, "semi").union(
            pending_df
        )
        self.stored.replace(
            base_df.join(updated_keys, join_condition, "anti").union(
                self._winners(candidates_df)
            )
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, [self.key], self.precedence)
