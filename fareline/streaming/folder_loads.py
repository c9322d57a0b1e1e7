"""Ingests each CSV export once, as it arrives in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, overlay, regexp_replace, substring_index

from fareline.ingest.conform import conform_to_layout
from fareline.ingest.folders import deduplicate_by_order_id
from fareline.operators.unions import union_all
from fareline.sources import files
from fareline.sources.csv_files import list_csv_files, read_csv_files
from fareline.sources.layouts import ExportLayout
from fareline.sources.warehouse import Warehouse
from fareline.streaming.base import TableStream

FILES_PER_BATCH = 1000
NOTICE_INTERVAL_SECONDS = 30


class FolderIngestStream(TableStream):
    """Appends cleaned records, deduplicated within each file and tagged with their source `file_path`.

    Files must arrive atomically, directly in `folder`. Spark's file source skips names that start with an underscore
    and contain no equals sign, so each such file gets a marker file in the `notices` folder, which is also streamed.
    """

    def __init__(self, warehouse: Warehouse, layout: ExportLayout, folder: str):
        self.name = f"{layout.folder}_load"
        super().__init__(warehouse)
        self.layout = layout
        self.folder = files.qualify_path(self.spark, folder)
        self.notices = files.qualify_path(self.spark, self.home.path("notices"))
        self.loaded = self.home.table("records")

    def run(self, interval: str | None = None) -> None:
        """Load new files every `interval` until stopped. If it is omitted, load the available files and return."""
        self._give_notice()
        query = self.start(
            self._names_in(self.folder),
            self._names_in(self.notices, "_"),
            interval=interval,
        )
        while not query.awaitTermination(NOTICE_INTERVAL_SECONDS):
            self._give_notice()

    def transform(self, *sources: DataFrame) -> DataFrame:
        return union_all(sources)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        # Safe to collect: the batch holds only file names, at most `FILES_PER_BATCH` from each of the two folders.
        paths = [files.join(self.folder, name) for (name,) in batch.collect()]
        records = deduplicate_by_order_id(
            read_csv_files(self.spark, paths, self.layout)
        )
        records = records.withColumn(
            "file_path", concat(lit(f"{self.layout.folder}/"), "file_name")
        )
        self.loaded.append_micro_batch(
            conform_to_layout(records, self.layout, keep=["file_path"]), batch_no
        )

    def read(self) -> DataFrame:
        return self.loaded.create(
            f"file_path string, {self.layout.schema.toDDL()}"
        ).read()

    def _give_notice(self) -> None:
        """Create a marker for each file Spark skips, named after it with a dash replacing the leading underscore."""
        existing_markers = set(files.list_names(self.spark, self.notices))
        for name in (
            path.rsplit("/", 1)[-1] for path in list_csv_files(self.spark, self.folder)
        ):
            if (
                name.startswith("_")
                and "=" not in name
                and f"-{name[1:]}" not in existing_markers
            ):
                files.write_new_file(
                    self.spark, files.join(self.notices, f"-{name[1:]}"), b"\n"
                )

    def _names_in(self, folder: str, first_char: str = "") -> DataFrame:
        files.make_folder(self.spark, folder)
        file_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            # A copied file may keep an old modification time, and by default Spark ignores files over a week old.
            .options(maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d")
            .options(
                pathGlobFilter="*.csv",
                recursiveFileLookup=True,
                **files.NO_CHECKSUM_OPTIONS,
            )
            .load(files.escape_glob(folder))
        )
        file_name = overlay(substring_index("path", "/", -1), lit(first_char), 1)
        return file_stream.filter(
            regexp_replace("path", "/[^/]*$", "") == folder
        ).select(file_name.alias("name"))
