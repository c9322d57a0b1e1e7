"""Helpers for avoiding a shuffle before partitioned writes where possible."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

# A write may produce FILES_PER_FOLDER files per partition folder, plus one for every ROWS_PER_FILE rows.
FILES_PER_FOLDER = 2
ROWS_PER_FILE = 25_000


def would_write_small_files(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether writing `df` by `partition_cols` without a shuffle would produce too many small files."""
    output_files = df.groupBy(
        spark_partition_id().alias("task"), struct(*partition_cols).alias("folder")
    ).count()
    max_files = (
        FILES_PER_FOLDER * count_distinct("folder") + F.sum("count") / ROWS_PER_FILE
    )
    return bool(output_files.agg(count("*") > max_files).first()[0])


def batch_folders(
    folder_sizes: Mapping[str, int], max_size: int, max_folders: int
) -> list[list[str]]:
    """Group folders, in name order, into batches within both limits. An oversized folder gets its own batch."""
    batches, remaining_capacity = [], 0
    for folder, size in sorted(folder_sizes.items()):
        if not batches or size > remaining_capacity or len(batches[-1]) == max_folders:
            batches.append([])
            remaining_capacity = max_size
        batches[-1].append(folder)
        remaining_capacity -= size
    return batches
