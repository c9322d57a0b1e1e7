"""Imputes fares that were zeroed during ingestion, using similar completed trips."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log,
    log10,
    rint,
    to_date,
    xxhash64,
)

from fareline.functions.places import ward
from fareline.functions.statuses import is_completed
from fareline.functions.times import seconds_between
from fareline.operators.joins import lookup_join
from fareline.operators.ranking import compute_exact_percentiles
from fareline.plans.staging import staged_orders
from fareline.reports.common import filter_dated_orders
from fareline.workspace import stage

# Columns that define each peer group, in fallback order from the most specific to all trips.
SIMILARITY_KEYS = (
    ("steps", "hour_of_day", "service_name"),
    ("steps", "service_name"),
    ("duration_band", "service_name"),
    ("service_name",),
    (),
)
MIN_SIMILAR_TRIPS = 5

# Ratio between the boundaries of consecutive duration bands.
DURATION_BAND_RATIO = 1.2


def estimate_fares(
    orders: DataFrame, cells: DataFrame, train_before: date, default_fee: float = 12_000
) -> DataFrame:
    """Estimate the fee of each 'lost' trip (fee 0) and each 'holdout' trip on or after `train_before`.

    The estimate is the median fee of the most similar training trips, so it is robust to outliers.
    Holdout trips are used to evaluate accuracy. Falls back to `default_fee` if there are no training trips.
    """
    trips = stage(_extract_trip_features(orders, cells))
    is_training = (col("recorded_fee") > 0) & (col("order_date") < train_before)
    peer_keys = [_build_peer_group_key(key_cols) for key_cols in SIMILARITY_KEYS]
    training_fees = (
        trips.filter(is_training)
        .withColumn(
            "fee",
            _round_to_three_significant_digits(col("recorded_fee").cast("double")),
        )
        .select(explode(array(*peer_keys)).alias("peers"), "fee")
        .filter("peers IS NOT NULL")
    )
    medians = stage(
        compute_exact_percentiles(training_fees, ["peers"], "fee", {"median": 50})
        .filter(
            (col("n_values") >= MIN_SIMILAR_TRIPS) | (col("peers") == peer_keys[-1])
        )
        .select("peers", "median")
    )

    scored = trips.filter(~is_training)
    median_cols = [f"median_{level}" for level in range(len(peer_keys))]
    for median_col, peer_key in zip(median_cols, peer_keys):
        scored = scored.withColumn("peers", peer_key).join(
            medians.toDF("peers", median_col), "peers", "left"
        )
    return scored.select(
        "order_id",
        expr("if(recorded_fee = 0, 'lost', 'holdout') AS kind"),
        "recorded_fee",
        coalesce(*median_cols, lit(float(default_fee))).alias("estimated_fee"),
    )


def _extract_trip_features(orders: DataFrame, cells: DataFrame) -> DataFrame:
    """Return similarity features for completed, dated orders without conflicting rows or a negative fee."""
    # Compare rows by a 64-bit hash to avoid shuffling the address columns.
    row_hash = xxhash64(*orders.columns, isnull("pickup_city"))
    conflict_flags = orders.groupBy("order_id").agg(
        (F.min(row_hash) != F.max(row_hash)).alias("rows_differ")
    )
    valid_orders = orders.filter(is_completed()).filter(
        "order_id != '' AND total_fee_display >= 0"
    )
    trips = filter_dated_orders(
        staged_orders(
            lookup_join(
                valid_orders, conflict_flags.filter("rows_differ"), "order_id", "anti"
            )
        )
    )
    for endpoint in ("pickup", "dropoff"):
        ward_cells = cells.selectExpr(
            f"ward AS {endpoint}_ward",
            f"hex_q AS {endpoint}_q",
            f"hex_r AS {endpoint}_r",
        )
        trips = trips.join(
            ward_cells, ward(f"{endpoint}_address") == col(f"{endpoint}_ward"), "left"
        )
    dq = expr("pickup_q - dropoff_q")
    dr = expr("pickup_r - dropoff_r")
    return trips.select(
        "order_id",
        col("total_fee_display").alias("recorded_fee"),
        to_date("created_at").alias("order_date"),
        hour("created_at").alias("hour_of_day"),
        "service_name",
        greatest(F.abs(dq), F.abs(dr), F.abs(dq + dr)).alias("steps"),
        floor(
            log(DURATION_BAND_RATIO, seconds_between("ordered_at", "completed_at"))
        ).alias("duration_band"),
    ).distinct()


def _round_to_three_significant_digits(fee: Column) -> Column:
    """Round a positive fee to limit the number of distinct values to sort, regardless of trip count."""
    unit = F.pow(10, floor(log10(fee)) - 2)
    return rint(fee / unit) * unit


def _build_peer_group_key(key_cols: tuple[str, ...]) -> Column:
    """Build a string key for a trip's peer group; null if any of `key_cols` is null."""
    parts = (part for column in key_cols for part in (lit(f" {column}="), col(column)))
    return concat(lit("trips"), *parts)
