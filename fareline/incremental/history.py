"""Build slowly changing dimension (SCD Type 2) history from entity snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, struct, when

from fareline.ingest.feeds import EXPORT_ORDER, clean_records_with_order_id
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.sequences import Sequences
from fareline.sources.layouts import ORDERS


def build_scd2_history(
    snapshots: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with identical `tracked_cols` values into one row per version.

    `order_by` must start with the snapshot timestamp and be unique within a key. A version is valid from its
    first snapshot to the first snapshot of the next version; the current version has a null `valid_to`.
    """
    snapshots = snapshots.select(key, *order_by, struct(*tracked_cols).alias("state"))
    build_sequences = Sequences.split if find_hot_keys(snapshots, key) else Sequences
    is_new_version = ~col("state").eqNullSafe(col("previous"))
    versioned = (
        build_sequences(snapshots, [key], order_by)
        .with_previous("previous", col("state"))
        .with_running_sum("own_version", is_new_version.cast("int"))
        .rows
    )

    # A snapshot that starts a new version also emits an event that sets the previous version's `valid_to`.
    snapshot_event = struct(
        col("own_version").alias("version_no"), "state", lit(False).alias("ends")
    )
    end_event = struct(
        (col("own_version") - 1).alias("version_no"),
        col("previous").alias("state"),
        lit(True).alias("ends"),
    )
    events = when(
        is_new_version & isnotnull("previous"), array(snapshot_event, end_event)
    ).otherwise(array(snapshot_event))
    return (
        versioned.select(key, col(order_by[0]).alias("time"), inline(events))
        .groupBy(key, "version_no", *(f"state.{column}" for column in tracked_cols))
        .agg(
            expr("min(time) AS valid_from"),
            expr("max(if(ends, time, NULL)) AS valid_to"),
            expr("count_if(NOT ends) AS n_records"),
        )
    )


def build_order_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order's status, driver and fee from an uncleaned feed."""
    tracked_cols = ("status", "sap_id", "total_fee_display")
    return build_scd2_history(
        clean_records_with_order_id(feed, ORDERS),
        "order_id",
        EXPORT_ORDER,
        tracked_cols,
    )
