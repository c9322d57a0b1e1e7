"""Operational KPIs that supplement the daily mart: extra dimensions, rolling weeks and cancellation reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour, to_date, unix_date, when

from fareline.functions.money import zero_if_null, safe_divide
from fareline.functions.places import province
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.functions.times import week_start
from fareline.operators.measures import (
    CountDistinct,
    Sum,
    aggregate_measures,
    count_rolling_distinct,
)
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import (
    build_customer_links,
    filter_region_orders,
    staged_orders,
    join_distinct_mapping,
)
from fareline.reports.common import (
    build_customer_measures,
    filter_dated_orders,
    build_outcome_measures,
)

FILTER_LEVELS = {
    "province_hour": ("province", "hour_of_day"),
    "province": ("province",),
    "hour": ("hour_of_day",),
    "all": (),
}


def kpi_by_hour_and_province(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of province and hour filters, with exact distinct counts at each level."""
    keys = ["province", "hour_of_day"]
    enriched_orders = staged_orders(orders).withColumns(
        {"province": province(col("pickup_city")), "hour_of_day": hour("created_at")}
    )
    totals = aggregate_measures(
        enriched_orders,
        keys,
        FILTER_LEVELS,
        **build_outcome_measures(),
        drivers=CountDistinct("sap_id", is_completed()),
        gmv=Sum("total_fee_display"),
    )
    trips = enriched_orders.filter(is_completed()).select(
        "order_id", "province", "hour_of_day"
    )
    links = build_customer_links(mapping)
    trip_customers = links.attach(trips.distinct(), "inner")
    customer_counts = aggregate_measures(
        trip_customers,
        keys,
        FILTER_LEVELS,
        customers_served=CountDistinct("customer_phone_number"),
    )
    count_adjustments = links.left_out(trips, keys, "customers_served", FILTER_LEVELS)
    metrics = union_and_sum(
        ["level", *keys], totals, customer_counts, *count_adjustments
    )
    return metrics.select(
        "level", *keys, *build_outcome_measures(), "drivers", "customers_served", "gmv"
    )


def kpi_rolling_week(orders: DataFrame) -> DataFrame:
    """Compute rolling 7-day KPIs and the week-over-week GMV change for each service and day with orders."""
    keys = ["order_date", "service_name"]
    dated_orders = filter_dated_orders(filter_region_orders(orders)).withColumn(
        "order_date", to_date("created_at")
    )
    counts = count_rolling_distinct(
        dated_orders,
        ["service_name"],
        "order_date",
        days=7,
        requests_7d=col("order_id"),
        drivers_7d=when(is_completed(), col("sap_id")),
    )
    window = Window.partitionBy("service_name").orderBy(unix_date("order_date"))
    daily_gmv = dated_orders.groupBy(*keys).agg(F.sum("total_fee_display").alias("gmv"))
    rolling_gmv = daily_gmv.select(
        *keys,
        F.sum("gmv").over(window.rangeBetween(-6, 0)).alias("gmv_7d"),
        zero_if_null(F.sum("gmv").over(window.rangeBetween(-13, -7))).alias(
            "gmv_prior_7d"
        ),
    )
    return counts.join(rolling_gmv, keys).withColumn(
        "gmv_change", safe_divide(col("gmv_7d"), col("gmv_prior_7d")) - 1
    )


def unique_completed_rate(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the daily share of the region's requesting customers with at least one completed trip."""
    requests = filter_region_orders(orders).select(
        "order_id",
        to_date("created_at").alias("order_date"),
        is_completed().alias("completed"),
    )
    links = build_customer_links(mapping)
    counts = union_and_sum(
        ["order_date"],
        aggregate_measures(
            links.attach(requests.distinct(), "left"),
            ["order_date"],
            **build_customer_measures(),
        ),
        *links.left_out(requests, ["order_date"], "requesters"),
        *links.left_out(requests.filter("completed"), ["order_date"], "served"),
    )
    return counts.selectExpr(
        "*", "requesters - served AS unserved", "try_divide(served, requesters) AS ucr"
    )


def cancellations_by_party(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate the region's weekly cancellations and lost GMV by cancelling party, reason and driver match status."""
    cancelled = (
        filter_region_orders(orders)
        .filter(is_cancelled())
        .groupBy(
            "order_id",
            week_start("created_at").alias("week_start"),
            expr("sap_id != '' AS driver_found"),
        )
        .agg(F.max("total_fee_display").alias("fee"))
    )
    return (
        join_distinct_mapping(cancelled, mapping, ["cancel_by", "cancel_key"], "left")
        .groupBy("week_start", "cancel_by", "cancel_key", "driver_found")
        .agg(count("*").alias("cancelled_orders"), F.sum("fee").alias("lost_gmv"))
    )
