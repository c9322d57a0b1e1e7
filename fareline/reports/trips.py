"""Completed trip reports: durations, pickup wait times, top routes and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    expr,
    hour,
    struct,
    to_date,
    unix_seconds,
)

from fareline.functions.places import province
from fareline.functions.statuses import is_completed
from fareline.functions.times import seconds_between
from fareline.operators.ranking import compute_exact_percentiles, top_k_per_group
from fareline.plans.staging import filter_region_orders, staged_orders
from fareline.reports.cells import with_cell
from fareline.reports.common import filter_trips_with_valid_times
from fareline.workspace import checkpoint

PERCENTILES = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}


def trip_duration_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of trip duration per service and start hour, ignoring duplicate rows."""
    durations = (
        filter_trips_with_valid_times(staged_orders(orders))
        .select("order_id", "service_name", "ordered_at", "completed_at")
        .distinct()
        .withColumns(
            {
                "hour_of_day": hour("ordered_at"),
                "seconds": seconds_between("ordered_at", "completed_at"),
            }
        )
    )
    summary = compute_exact_percentiles(
        durations, ["service_name", "hour_of_day"], "seconds", PERCENTILES
    )
    return summary.withColumnsRenamed({"n_values": "trips", "mean": "mean_seconds"})


def pickup_wait_times(orders: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of the wait from request to trip start, per pickup cell and service.

    Services are reported separately because scheduled rides are booked long before they start.
    """
    wait_times = (
        with_cell(staged_orders(orders.filter(is_completed())), cells, "pickup_address")
        .filter("created_at <= ordered_at")
        .select(
            "order_id",
            "hex_id",
            "service_name",
            seconds_between("created_at", "ordered_at").alias("seconds"),
        )
        .distinct()
    )
    summary = compute_exact_percentiles(
        wait_times, ["hex_id", "service_name"], "seconds", PERCENTILES
    )
    return summary.withColumnsRenamed({"n_values": "trips", "mean": "mean_seconds"})


def top_routes(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` pickup and drop-off address pairs by trip count per province. Routes are directional."""
    route_keys = ["pickup_address", "dropoff_address"]
    counts = (
        orders.filter(is_completed())
        .filter("pickup_address != '' AND dropoff_address != ''")
        .groupBy(province(col("pickup_city")).alias("province"), *route_keys)
        .agg(count_distinct("order_id").alias("trips"))
    )
    ranked = top_k_per_group(
        counts,
        ["province"],
        [desc("trips"), *map(asc, route_keys)],
        top_n,
        "route_rank",
    )
    return ranked.select("province", "route_rank", *route_keys, "trips")


def peak_concurrent_trips(orders: DataFrame) -> DataFrame:
    """Compute the region's daily peak of concurrent trips, measured at trip starts, and when it was first reached.

    Start and end events are aggregated into a net delta per second, so each day has at most 86,400 rows to sort.
    Trips that span midnight carry over through a running total of all earlier days, with one row per day.
    """
    trips = (
        filter_trips_with_valid_times(filter_region_orders(orders))
        .select("order_id", "ordered_at", "completed_at")
        .distinct()
    )
    deltas = checkpoint(
        trips.selectExpr(
            "stack(2, ordered_at, 1, completed_at, -1) AS (instant, change)"
        )
        .groupBy("instant")
        .agg(expr("count_if(change > 0) AS started"), F.sum("change").alias("change"))
        .withColumn("trip_date", to_date("instant"))
    )
    daily_carryover = (
        deltas.groupBy("trip_date")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "at_midnight",
            F.sum("change").over(Window.orderBy("trip_date")) - col("change"),
        )
    )
    running_total = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("instant")
    )
    peak = F.max(struct("since_midnight", -unix_seconds("instant"), "instant"))
    return (
        deltas.withColumn("since_midnight", running_total)
        .filter("started > 0")
        .groupBy("trip_date")
        .agg(F.sum("started").alias("trips_started"), peak.alias("peak"))
        .join(daily_carryover, "trip_date")
        .selectExpr(
            "trip_date",
            "trips_started",
            "at_midnight + peak.since_midnight AS peak_trips",
            "peak.instant AS peak_at",
        )
    )
