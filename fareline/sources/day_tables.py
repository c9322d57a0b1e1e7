"""Date-partitioned tables, in which late-arriving records only affect their own partitions."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fareline.sources import files
from fareline.sources.tables import VersionedTable

# Spark's partition value for rows with a null date.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A date partition is compacted once appends have spread it over more folders than this.
MAX_FOLDERS_PER_DAY = 48


class DatePartitionedTable(VersionedTable):
    """A table partitioned by `day_column`. Set `small_days` if each day fits in one task, as in an aggregate."""

    def __init__(
        self, spark: SparkSession, path: str, day_column: str, small_days: bool = False
    ):
        super().__init__(spark, path)
        self.day_column = day_column
        self.small_days = small_days

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the current rows for `days`. Unlike a filter, this avoids listing files in other partitions."""
        version = self.version()
        suffixes = self._folder_endings(days)
        return self.read(
            version._replace(
                folders=[
                    folder for folder in version.folders if folder.endswith(suffixes)
                ]
            )
        )

    def replace_days(
        self, rows: DataFrame, days: Iterable[date | None], hidden: Sequence[str] = ()
    ) -> Self:
        """Overwrite only the partitions for `days` with `rows`. A listed day with no rows becomes empty.

        The `hidden` columns are written to the data files but excluded from the table schema.
        """
        visible_df = rows.drop(*hidden)
        version = self._version_accepting(visible_df)
        suffixes = self._folder_endings(days)
        new_folders = self._write(rows)
        if unexpected_folders := [
            folder for folder in new_folders if not folder.endswith(suffixes)
        ]:
            raise ValueError(
                f"rows lie outside the days being replaced: {unexpected_folders}"
            )
        self._commit(
            version,
            visible_df,
            [folder for folder in version.folders if not folder.endswith(suffixes)]
            + new_folders,
        )
        return self

    def compact_days(self, max_folders: int = MAX_FOLDERS_PER_DAY) -> Self:
        """Compact the date partitions that span more than `max_folders` folders."""
        folder_counts = Counter(
            folder.rsplit("=", 1)[1] for folder in self.version().folders
        )
        days = [
            None if day == NULL_PARTITION_VALUE else date.fromisoformat(day)
            for day in folder_counts
            if folder_counts[day] > max_folders
        ]
        return self.replace_days(self.read_days(days), days) if days else self

    def _folder_endings(self, days: Iterable[date | None]) -> tuple[str, ...]:
        return tuple(
            f"/{self.day_column}={day or NULL_PARTITION_VALUE}" for day in days
        )

    def _with_places(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        return rows, [self.day_column]

    def _writer(self, rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
        if self.small_days:
            # Opening files dominates the cost here, and size-based partitioning would assign them all to one task.
            repartitioned_df = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.day_column
            )
        else:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            repartitioned_df = rows.hint("rebalance", self.day_column)
        return repartitioned_df.write.partitionBy(*partition_columns, self.day_column)

    def _folders_of(self, write_folder: str) -> list[str]:
        names = files.list_names(self.spark, files.join(self._data, write_folder))
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{self.day_column}=")
        ]
