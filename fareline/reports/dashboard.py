"""Headline metrics and chart extracts for the regional operations dashboard.

They are computed from the region's staged orders (`region`), the output of `get_order_details` (`details`), or both.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, hour, try_divide

from fareline.concurrency import run_concurrently
from fareline.functions.money import subtract_amounts, safe_divide
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.operators.measures import CountDistinct, Sum, aggregate_measures
from fareline.operators.ranking import with_rank, with_share
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import join_distinct_mapping
from fareline.reports.common import build_customer_measures, build_outcome_measures
from fareline.sources.warehouse import Warehouse
from fareline.workspace import checkpoint, stage

EXTRACTS = (
    "headline",
    "gmv_by_hour",
    "requests_by_cancel_reason",
    "payment_method_share",
    "platform_share",
)


def get_order_details(
    region: DataFrame, mapping: DataFrame, *columns: str
) -> DataFrame:
    """Flag whether any row of each order is `completed` or `cancelled`, once per distinct value of `columns`."""
    outcomes = region.groupBy("order_id").agg(
        bool_or(is_completed()).alias("completed"),
        bool_or(is_cancelled()).alias("cancelled"),
    )
    return join_distinct_mapping(outcomes, mapping, columns, "left")


def headline(region: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row of region-wide KPIs. `ucr` is the share of requesting customers who completed a trip."""
    totals = aggregate_measures(
        region,
        [],
        **build_outcome_measures(),
        gmv=Sum("total_fee_display"),
        paid=Sum("total_pay_display"),
        completed_gmv=Sum("total_fee_display", is_completed()),
        net_revenue=Sum("total_pay_display", is_completed()),
    )
    return union_and_sum(
        [], totals, aggregate_measures(details, [], **build_customer_measures())
    ).select(
        *build_outcome_measures(),
        "gmv",
        subtract_amounts(col("gmv"), col("paid")).alias("discount_amount"),
        "net_revenue",
        safe_divide(col("completed_gmv"), col("completed_trips")).alias("aov"),
        try_divide("served", "requesters").alias("ucr"),
    )


def gmv_by_hour(region: DataFrame) -> DataFrame:
    """Aggregate requests and GMV by hour of day. Unparseable create times are grouped under a null hour."""
    hourly = region.withColumn("hour_of_day", hour("created_at"))
    totals = aggregate_measures(
        hourly,
        ["hour_of_day"],
        requests=CountDistinct("order_id"),
        gmv=Sum("total_fee_display"),
    )
    return with_share(checkpoint(totals), "gmv", "gmv_share")


def requests_by_cancel_reason(details: DataFrame) -> DataFrame:
    """Rank cancel reasons by cancelled order count. An order counts under each of its reasons, or under null."""
    counts = checkpoint(
        aggregate_measures(
            details.filter("cancelled"),
            ["cancel_reason"],
            requests=CountDistinct("order_id"),
        )
    )
    return with_rank(
        with_share(counts, "requests", "share"), [], "requests", "reason_rank"
    )


def payment_method_share(region: DataFrame) -> DataFrame:
    """Count requests and cancellations per payment method. An order counts under each of its methods."""
    counts = aggregate_measures(
        region,
        ["payment_method"],
        requests=CountDistinct("order_id"),
        cancelled_orders=CountDistinct("order_id", is_cancelled()),
    )
    return with_share(checkpoint(counts), "requests", "share").selectExpr(
        "payment_method",
        "requests",
        "share",
        "cancelled_orders",
        "cancelled_orders / requests AS cancel_rate",
    )


def platform_share(details: DataFrame) -> DataFrame:
    """Count requests and customers per booking platform. Orders without mapping rows have a null platform."""
    counts = aggregate_measures(
        details,
        ["platform"],
        requests=CountDistinct("order_id"),
        customers=CountDistinct("customer_phone_number"),
    )
    return with_share(checkpoint(counts), "requests", "share").select(
        "platform", "requests", "share", "customers"
    )


def refresh(warehouse: Warehouse, region: DataFrame, mapping: DataFrame) -> None:
    """Publish all extracts atomically as one release, so that readers never see a mix of two refreshes.

    The extracts are also mutually consistent, because they share one scan of the orders and one join.
    """
    amount_columns = ("total_fee_display", "total_pay_display")
    region = stage(
        region.select(
            "order_id", "status", "payment_method", "created_at", *amount_columns
        )
    )
    details = stage(
        get_order_details(
            region, mapping, "platform", "customer_phone_number", "cancel_reason"
        )
    )
    extract_builders = {
        "headline": partial(headline, region, details),
        "gmv_by_hour": partial(gmv_by_hour, region),
        "requests_by_cancel_reason": partial(requests_by_cancel_reason, details),
        "payment_method_share": partial(payment_method_share, region),
        "platform_share": partial(platform_share, details),
    }
    with warehouse.release("dashboard") as release:

        def write_extract(name: str) -> None:
            release.table(name).replace(extract_builders[name]())

        run_concurrently(
            warehouse.spark, {name: partial(write_extract, name) for name in EXTRACTS}
        )


def read_extracts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the extracts from the latest complete refresh, keyed by name."""
    release = warehouse.latest_release("dashboard")
    return {name: release.table(name).read() for name in EXTRACTS}
