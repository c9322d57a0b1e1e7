"""The raw orders table, partitioned so that date and region filters skip unrelated files."""

from collections import Counter
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, concat, lit, to_date

from fareline.functions.places import in_region
from fareline.functions.times import parse_time
from fareline.operators.placement import batch_folders
from fareline.operators.unions import union_all
from fareline.session import temporary_settings
from fareline.sources import files
from fareline.sources.day_tables import NULL_PARTITION_VALUE
from fareline.sources.tables import (
    COPY_OPEN_FILES,
    COPY_SETTINGS,
    COPY_TASK_BYTES,
    VersionedTable,
    TableVersion,
)

PARTITION_COLUMN_TYPES = {"order_date": "date", "in_region": "boolean"}

# Size scan tasks by bytes alone, regardless of how many small files each one reads.
_MERGE_SETTINGS = COPY_SETTINGS | {
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.minPartitionNum": "1",
}

# Limits the query plan size of each write, regardless of how many date partitions the table has.
PACKS_PER_WRITE = 128


class OrderTable(VersionedTable):
    """Raw orders partitioned by creation date and by whether the pickup was in the region."""

    def read_placed(self, version: TableVersion | None = None) -> DataFrame:
        """Read the rows with `order_date` and `in_region`. Filtering on these columns prunes partitions."""
        version = version or self.version()
        scan = self._scan(version)
        columns = [name for name, _ in version.columns]
        if not PARTITION_COLUMN_TYPES.keys() <= set(scan.columns):
            return _with_partition_columns(scan.select(columns))
        return scan.select(
            *columns,
            *(
                col(name).cast(data_type)
                for name, data_type in PARTITION_COLUMN_TYPES.items()
            ),
        )

    def reorganise(self) -> Self:
        """Compact the small files left by appends, preserving all rows and their ingested record ids."""
        version = self.version()
        version_with_ids = version._replace(
            columns=[*version.columns, ["record_id", "bigint"]]
        )
        partition_sizes = self._bytes_by_place(version)
        folders = (
            self._merge(self.read_placed(version_with_ids), partition_sizes)
            if partition_sizes
            else self._write(self.read(version_with_ids))
        )
        self._commit(version, self.read(version), folders)
        return self

    def _bytes_by_place(self, version: TableVersion) -> Counter[str]:
        """The bytes in each folder like `order_date=2026-03-02/in_region=true`, over all writes."""
        partition_sizes = Counter()
        for write_folder in version.folders:
            for path, size in files.get_file_sizes(
                self.spark, files.join(self._data, write_folder), "*/*/*.parquet"
            ).items():
                _, day, region, _ = path.rsplit("/", 3)
                partition_sizes[f"{day}/{region}"] += size
        return partition_sizes

    def _merge(
        self, partitioned_df: DataFrame, partition_sizes: Counter[str]
    ) -> list[str]:
        """Compact files without a shuffle by reading each partition's files in the same task.

        Each group of partitions is scanned separately. Small partitions share a task and produce one file each,
        while a large partition is split across as many tasks as its size requires.
        """
        # Stay below the open file limit, since Spark falls back to sorting as soon as a task reaches it.
        boundaries = [
            group[0]
            for group in batch_folders(
                partition_sizes, COPY_TASK_BYTES, COPY_OPEN_FILES - 1
            )[1:]
        ]
        scans = [
            partitioned_df.filter(_partition_in_range(start, end))
            for start, end in zip([None, *boundaries], [*boundaries, None])
        ]
        folders = []
        with temporary_settings(self.spark, _MERGE_SETTINGS):
            for offset in range(0, len(scans), PACKS_PER_WRITE):
                folders += self._save(
                    union_all(
                        scans[offset : offset + PACKS_PER_WRITE]
                    ).write.partitionBy(*PARTITION_COLUMN_TYPES)
                )
        return folders

    def _with_places(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        return _with_partition_columns(rows), list(PARTITION_COLUMN_TYPES)

    def _writer(self, rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        return (
            _with_partition_columns(rows)
            .hint("rebalance", *partition_columns, *PARTITION_COLUMN_TYPES)
            .write.partitionBy(*partition_columns, *PARTITION_COLUMN_TYPES)
        )

    def _folders_of(self, write_folder: str) -> list[str]:
        names = files.list_names(self.spark, files.join(self._data, write_folder))
        return [write_folder] if any("=" in name for name in names) else []


def _partition_in_range(start: str | None, end: str | None) -> Column:
    """Return whether a row's partition path sorts within [`start`, `end`). None means unbounded."""
    day = coalesce(col("order_date").cast("string"), lit(NULL_PARTITION_VALUE))
    partition_path = concat(
        lit("order_date="), day, lit("/in_region="), col("in_region").cast("string")
    )
    return (partition_path >= start if start else lit(True)) & (
        partition_path < end if end else lit(True)
    )


def _with_partition_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "order_date": to_date(parse_time(col("create_time"))),
            "in_region": coalesce(in_region(col("pickup_city")), lit(False)),
        }
    )
