"""Load a landing folder of CSV exports into a raw table with an atomic overwrite."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from fareline.concurrency import run_concurrently
from fareline.functions.cleaning import null_if_missing
from fareline.functions.money import zero_if_null
from fareline.ingest.conform import conform_to_layout
from fareline.operators.dedupe import keep_first
from fareline.operators.unions import union_all
from fareline.sources import files
from fareline.sources.csv_files import (
    MALFORMED_RECORD_MESSAGE,
    list_csv_files,
    read_csv_files,
)
from fareline.sources.layouts import LAYOUTS, get_layout
from fareline.sources.tables import VersionedTable
from fareline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MalformedExportError(ValueError):
    """A file holds a record with surplus fields or an unclosed quote. Nothing was loaded."""


class LoadResult(NamedTuple):
    """The target table and input counts of a load. If `files` is 0, the table was not modified."""

    table: VersionedTable
    files: int
    records_read: int


def deduplicate_by_order_id(
    records_df: DataFrame, across_files: bool = False
) -> DataFrame:
    """Keep the first `read_csv_files` record per order id, with the group's record count in `copies`.

    Ids are compared by raw value, and all missing ids are treated as equal. Deduplication is per file,
    or across all files in file name order if `across_files` is set. For a file without order ids, only
    exact duplicates within that file are dropped.
    """
    is_file_scoped = col("all_fields").isNotNull() if across_files else lit(True)
    keyed_df = records_df.withColumns(
        {
            "scope": when(is_file_scoped, col("file_name")),
            "order_id": null_if_missing(col("order_id")),
        }
    )
    return keep_first(
        keyed_df,
        ["order_id", "scope", "all_fields"],
        ["file_name", "position"],
        "copies",
    )


def load_folder(
    folder: str,
    target: str,
    table: VersionedTable,
    across_files: bool = False,
    with_file_names: bool = False,
) -> LoadResult:
    """Overwrite `table` with the cleaned records from the CSV files in `folder`.

    `target` is the raw table name, which determines the headers and schema. The table is unchanged if the
    folder has no CSV files or the load fails or is interrupted, so a retry needs no cleanup.
    `with_file_names` adds a `file_name` column before the declared columns.
    """
    layout = get_layout(target)
    csv_files = list_csv_files(table.spark, folder)
    if not csv_files:
        log.warning("no CSV files in %s; %s is left as it is", folder, target)
        return LoadResult(table, files=0, records_read=0)

    observation = Observation()
    deduplicated_df = deduplicate_by_order_id(
        read_csv_files(table.spark, csv_files, layout), across_files
    )
    try:
        observed_df = deduplicated_df.observe(
            observation, zero_if_null(F.sum("copies")).alias("records")
        )
        table.replace(
            conform_to_layout(
                observed_df, layout, keep=["file_name"] if with_file_names else []
            )
        )
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(MALFORMED_RECORD_MESSAGE):
            raise MalformedExportError(message) from error
        raise
    return LoadResult(table, len(csv_files), observation.get["records"])


def load_exports(
    exports_dir: str,
    warehouse: Warehouse,
    targets: Sequence[str] = tuple(LAYOUTS),
    across_files: bool = False,
) -> dict[str, LoadResult]:
    """Load each target's folder in `exports_dir` into the warehouse table named after the target.

    Unknown targets are rejected before any write. Loads run concurrently; if one fails,
    the others finish before the error is raised.
    """
    folders = {
        target: files.join(exports_dir, get_layout(target).folder) for target in targets
    }
    load_tasks = {
        target: partial(
            load_folder, folder, target, warehouse.table(target), across_files
        )
        for target, folder in folders.items()
    }
    return run_concurrently(warehouse.spark, load_tasks)


def build_load_report(results: Mapping[str, LoadResult]) -> DataFrame:
    """Return one row per target with files and records read, rows written, and the sum of its first amount column."""
    return union_all(
        _summarise_load(target, result) for target, result in results.items()
    )


def _summarise_load(target: str, result: LoadResult) -> DataFrame:
    layout = get_layout(target)
    loaded_df = (
        result.table.read()
        if result.files
        else result.table.spark.createDataFrame([], layout.schema)
    )
    records_read = lit(result.records_read).cast("bigint")
    return loaded_df.agg(
        lit(target).alias("target"),
        lit(result.files).cast("bigint").alias("files"),
        records_read.alias("records_read"),
        count("*").alias("rows_loaded"),
        count_if(col("order_id") == "").alias("blank_id_rows"),
        (records_read - count("*")).alias("repeats_dropped"),
        zero_if_null(F.sum(layout.amounts[0])).alias("amount_total"),
    )
