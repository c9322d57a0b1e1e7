"""Detects hot keys in a single scan, without shuffling the key column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline

# A sketch of this size overcounts by less than 0.025% of the rows and captures every value with twice that frequency.
TRACKED_VALUES = 10_000

# More tasks lower the hot key threshold, so the sketch size scales with the task count, up to Spark's limit.
TRACKED_PER_TASK = 5
MAX_TRACKED_VALUES = 1_000_000

# Limits the number of partial sketches that the final task has to merge.
MAX_SKETCHES = 2048

# A key is hot if its row count exceeds both MIN_HOT_ROWS and the average per task, assuming at least MIN_TASKS tasks.
MIN_TASKS = 32
MIN_HOT_ROWS = 2000
MIN_HOT_ROWS_SETTING = "spark.fareline.minHotRows"


def frequent_values(
    rows: DataFrame, column: str, tracked: int = TRACKED_VALUES
) -> DataFrame:
    """Return up to `tracked` most frequent values, with `estimated_rows` and the exact non-null `total_rows`."""
    sketch = expr(f"approx_top_k(`{column}`, {tracked}, {tracked}) AS top")
    return (
        rows.select(column)
        .dropna()
        .coalesce(MAX_SKETCHES)
        .agg(sketch, count("*").alias("total_rows"))
        .select(inline("top").alias(column, "estimated_rows"), "total_rows")
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Map each key that is too large for one shuffle task to the number of tasks it needs."""
    conf = rows.sparkSession.conf
    shuffle_tasks = max(int(conf.get("spark.sql.shuffle.partitions")), MIN_TASKS)
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    rows_per_task = f"greatest(total_rows / {shuffle_tasks}, {min_rows})"
    tracked = min(
        max(TRACKED_PER_TASK * shuffle_tasks, TRACKED_VALUES), MAX_TRACKED_VALUES
    )
    task_counts = frequent_values(rows, key, tracked).select(
        key, expr(f"ceil(estimated_rows / {rows_per_task}) AS tasks")
    )
    return dict(task_counts.filter("tasks > 1").collect())


def find_hot_keys_after_append(
    rows: DataFrame, key: str, new_rows: DataFrame, previous_hot_keys: Mapping
) -> dict:
    """Return the hot keys of `rows`, given its `previous_hot_keys` from before `new_rows` was appended.

    A key's overall frequency cannot exceed its frequency in both the old and the new rows. If neither has a
    hot key, only `new_rows` is scanned.
    """
    return (
        find_hot_keys(rows, key)
        if previous_hot_keys or find_hot_keys(new_rows, key)
        else {}
    )
