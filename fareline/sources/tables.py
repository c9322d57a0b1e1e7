"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears the target before writing, so an interrupted job leaves a partial table. Here
each write goes to a new folder and becomes visible once a small commit file references it. Nothing
is overwritten. A table supports one writer at a time and any number of readers.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from fareline.operators.placement import would_write_small_files
from fareline.session import temporary_settings
from fareline.sources import files
from fareline.workspace import COMPRESSION

# A batch name or a streaming micro-batch number.
BatchId = str | int

# Write folders are named like partitions. Per-batch folders end in a dash and the hex-encoded batch name.
WRITE_ID_COLUMN = "write_id"

# Number of micro-batch folders merged into one at each compaction level.
COMPACTION_FAN_IN = 32

# A copy task keeps one file open per output partition and sorts beyond this limit. Tasks stay small to avoid spills.
COPY_OPEN_FILES = 16
COPY_TASK_BYTES = 16 * 2**20
COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(COPY_OPEN_FILES),
    "spark.sql.files.maxPartitionBytes": str(COPY_TASK_BYTES),
}


class SchemaMismatchError(ValueError):
    """Raised when the columns or types of incoming rows do not match the table schema."""


class TableVersion(NamedTuple):
    """A table snapshot: its schema, data folders and committed batches."""

    number: int
    columns: list[list[str]]
    folders: list[str]
    batches: list[BatchId]

    def has_batch(self, batch_id: BatchId | None) -> bool:
        """Return whether a batch is committed. Micro-batches arrive in order, so their id is a high-water mark."""
        if isinstance(batch_id, int):
            return any(
                isinstance(committed_id, int) and committed_id >= batch_id
                for committed_id in self.batches
            )
        return batch_id in self.batches


class VersionedTable:
    """A versioned Parquet table stored at `path`.

    Writes accept an optional `batch_id`. Batches that are already committed are skipped, so retrying
    an interrupted job or micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._data = files.join(path, "data")
        self._versions = files.join(path, "_versions")
        self._own_writes = files.FolderAllocator(
            spark, self._data, f"{WRITE_ID_COLUMN}=w"
        )
        self._seen = TableVersion(0, [], [], [])

    def version(self) -> TableVersion:
        """Return the current version, numbered 0 if nothing has been committed yet.

        The commit log grows over time, so it is only listed again if another writer has added a version.
        """
        cached_version = self._seen
        if cached_version.number and not files.commit_exists(
            self.spark, self._versions, cached_version.number + 1
        ):
            return cached_version
        number, metadata = files.read_latest(self.spark, self._versions)
        return self._saw(TableVersion(number, **metadata)) if number else cached_version

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version().number > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the snapshot at `version` (the current one by default). Later writes do not affect the result."""
        version = version or self.version()
        return self._scan(version).select(*(name for name, _ in version.columns))

    def read_since(self, base_version: TableVersion) -> DataFrame:
        """Read the current rows written after `base_version`, without opening any other files."""
        version = self.version()
        base_folders = set(base_version.folders)
        return self.read(
            version._replace(
                folders=[
                    folder for folder in version.folders if folder not in base_folders
                ]
            )
        )

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> Self:
        """Overwrite the table with `rows`."""
        version = self.version()
        if not version.has_batch(batch_id):
            self._commit(version, rows, self._write(rows), [batch_id])
        return self

    def copy_from(self, rows: DataFrame) -> Self:
        """Like `replace`, for input that is cheap to scan twice, such as another table.

        An initial scan checks whether the rows are already clustered by partition. If so, the shuffle is skipped.
        """
        partitioned_df, partition_columns = self._with_places(rows)
        with temporary_settings(rows.sparkSession, COPY_SETTINGS):
            if partition_columns and not would_write_small_files(
                partitioned_df, partition_columns
            ):
                self._commit(
                    self.version(),
                    rows,
                    self._save(partitioned_df.write.partitionBy(partition_columns)),
                )
                return self
        return self.replace(rows)

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> Self:
        """Append `rows` without rewriting existing data."""
        version = self._version_accepting(rows)
        if not version.has_batch(batch_id):
            self._commit(version, rows, version.folders + self._write(rows), [batch_id])
        return self

    def append_micro_batch(
        self, rows: DataFrame, batch_id: int, fan_in: int = COMPACTION_FAN_IN
    ) -> Self:
        """Append a micro-batch and compact the newest folders whenever `fan_in` accumulate at the same level.

        Compaction cascades like carries in a base-`fan_in` counter, so both the folder count and write
        amplification grow only logarithmically with the number of batches.
        """
        version = self.append(rows, batch_id).version()
        num_retained = _digit_sum(batch_id + 1, fan_in) - 1
        if len(version.folders) > num_retained + 1:
            recent_df = self.read(
                version._replace(folders=version.folders[num_retained:])
            )
            self._commit(
                version,
                recent_df,
                version.folders[:num_retained]
                + self._write(recent_df.hint("rebalance")),
            )
        return self

    def append_batches(
        self, rows: DataFrame, batch_column: str, id_column: str
    ) -> list[str]:
        """Append each batch's rows that have not been ingested yet. Returns the batches that added rows.

        `batch_column` holds a row's batch name and `id_column` uniquely identifies the row, so a batch can be
        replayed in full or with late-arriving rows. An id column outside the table schema is only stored in the files.
        A single job writes all batches, and each is then committed separately.
        """
        version = self.version()
        hidden_columns = (
            [id_column]
            if version.number and id_column not in dict(version.columns)
            else []
        )
        visible_df = rows.drop(batch_column, *hidden_columns)
        self._version_accepting(visible_df)
        incoming_batches = {
            name for (name,) in rows.select(batch_column).distinct().collect()
        }
        if None in incoming_batches:
            raise ValueError(f"some rows have no {batch_column}")
        suffixes = {
            name: f"-{name.encode().hex().upper()}" for name in sorted(incoming_batches)
        }

        if incoming_batches & set(version.batches):
            folders = [
                folder
                for folder in version.folders
                if "-" not in folder or folder.endswith(tuple(suffixes.values()))
            ]
            existing_ids = self.read(
                version._replace(columns=rows.select(id_column).dtypes, folders=folders)
            )
            rows = rows.join(existing_ids, id_column, "anti").select(rows.columns)
        write_prefix = self._own_writes.new_name()
        write_id = concat(
            lit(f"{write_prefix.removeprefix(f'{WRITE_ID_COLUMN}=')}-"),
            F.hex(batch_column),
        )
        writer = self._writer(
            rows.withColumn(WRITE_ID_COLUMN, write_id).drop(batch_column),
            WRITE_ID_COLUMN,
        )
        writer.parquet(self._data, mode="append", compression=COMPRESSION)

        written_folders = set(files.list_names(self.spark, self._data))
        appended_batches = [
            name
            for name, suffix in suffixes.items()
            if write_prefix + suffix in written_folders
        ]
        for name in appended_batches:
            version = self._commit(
                version,
                visible_df,
                [*version.folders, write_prefix + suffixes[name]],
                [name],
            )
        return appended_batches

    def create(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not exist."""
        version = self.version()
        if not version.number:
            self._commit(version, self.spark.read.schema(schema).parquet(), [])
        return self

    def publish(self, view: str) -> None:
        """Point a permanent view of Spark's catalog, such as `marts.daily_mart`, at the current rows.

        That is how other applications and BI tools find the table. They switch over in one step.
        """
        version = self.version()
        if any("/" in folder for folder in version.folders):
            raise ValueError(
                f"the table at {self.path} is stored by day, which a view cannot name"
            )
        locations = (
            files.escape_glob(files.qualify_path(self.spark, files.join(self._data, f)))
            for f in version.folders
        )
        columns = ", ".join(quoted(name) for name, _ in version.columns)
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in version.columns
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{quoted(location)}"
            for location in locations
        )
        name = ".".join(map(quoted, view.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {union_sql or f'SELECT {null_columns} WHERE false'}"
        )

    def unused_folders(self) -> list[str]:
        """List folders from superseded or interrupted writes. They can be deleted once no job reads them."""
        write_folders = [
            name
            for name in files.list_names(self.spark, self._data)
            if name.startswith(WRITE_ID_COLUMN)
        ]
        existing_folders = {
            folder
            for write_folder in write_folders
            for folder in self._folders_of(write_folder) or [write_folder]
        }
        return [
            files.join(self._data, folder)
            for folder in sorted(existing_folders - set(self.version().folders))
        ]

    def remove_replaced(self) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones.

        Only call this once nothing reads an earlier version. Folders written by other runs are never deleted.
        """
        unused_paths = self.unused_folders()
        return [
            path
            for path in unused_paths
            if not self._own_writes.remove(path.removeprefix(f"{self._data}/"))
        ]

    def _scan(self, version: TableVersion) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        paths = [
            files.escape_glob(files.join(self._data, folder))
            for folder in version.folders
        ]
        reader = self.spark.read.schema(
            ", ".join(
                f"{quoted(name)} {data_type}" for name, data_type in version.columns
            )
        )
        return (
            reader.option("basePath", self._data).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _version_accepting(self, rows: DataFrame) -> TableVersion:
        version = self.version()
        incoming_schema = [list(column) for column in rows.dtypes]
        if version.number and incoming_schema != version.columns:
            raise SchemaMismatchError(
                f"the table at {self.path} has {version.columns}, not {incoming_schema}"
            )
        return version

    def _write(self, rows: DataFrame) -> list[str]:
        return self._save(self._writer(rows))

    def _save(self, writer: DataFrameWriter) -> list[str]:
        write_folder = self._own_writes.new_name()
        writer.parquet(files.join(self._data, write_folder), compression=COMPRESSION)
        return self._folders_of(write_folder)

    def _with_places(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows with their partition columns, and the names of those columns."""
        return rows, []

    def _writer(self, rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
        return rows.write.partitionBy(list(partition_columns))

    def _folders_of(self, write_folder: str) -> list[str]:
        return [write_folder]

    def _commit(
        self,
        base_version: TableVersion,
        rows: DataFrame,
        folders: list[str],
        batch_ids: Sequence[BatchId | None] = (),
    ) -> TableVersion:
        batch_names = list(
            dict.fromkeys(
                batch
                for batch in (*base_version.batches, *batch_ids)
                if isinstance(batch, str)
            )
        )
        micro_batch_ids = [
            batch
            for batch in (*base_version.batches, *batch_ids)
            if isinstance(batch, int)
        ]
        metadata = {
            "columns": list(map(list, rows.dtypes)),
            "folders": folders,
            "batches": batch_names + micro_batch_ids[-1:],
        }
        files.publish(self.spark, self._versions, base_version.number + 1, metadata)
        return self._saw(TableVersion(base_version.number + 1, **metadata))

    def _saw(self, version: TableVersion) -> TableVersion:
        self._seen = version
        return version


def _digit_sum(number: int, base: int) -> int:
    return number % base + _digit_sum(number // base, base) if number else 0


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
