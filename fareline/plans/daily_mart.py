"""The daily mart: the region's operating metrics per day and service."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    to_date,
    try_divide,
    when,
)

from fareline.functions.money import multiply_amount
from fareline.functions.places import REGION_NAME
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.operators.measures import CountDistinct, Sum, aggregate_measures
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import (
    build_customer_links,
    deduplicate_mapping,
    filter_region_orders,
)

GRAIN = ("order_date", "service_name")
CUSTOMER_COLUMNS = ("order_id", "customer_phone_number")


def prepare_mart_orders(orders: DataFrame) -> DataFrame:
    """Select the mart's input columns from the region's raw orders. Unparseable create times yield a null date."""
    return filter_region_orders(orders).select(
        to_date("created_at").alias("order_date"),
        "service_name",
        "order_id",
        "sap_id",
        "status",
        "total_fee_display",
    )


def daily_mart(
    orders: DataFrame, mapping: DataFrame, hot: Mapping | None = None
) -> DataFrame:
    """Build the mart with `order_fact` semantics: an order's fee counts once per matching mapping row."""
    return aggregate_daily_metrics(prepare_mart_orders(orders), mapping, hot)


def build_deduped_daily_mart(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build the mart with `deduped_order_fact` semantics: duplicate mapping rows do not inflate GMV."""
    customers = deduplicate_mapping(mapping).selectExpr(
        *CUSTOMER_COLUMNS, "1 AS copies", "true AS is_total"
    )
    return _aggregate_metrics(
        _build_order_and_driver_rows(prepare_mart_orders(orders)).join(
            customers, "order_id", "left"
        )
    )


def aggregate_daily_metrics(
    mart_orders: DataFrame, mapping: DataFrame, hot: Mapping | None = None
) -> DataFrame:
    """Build the mart for the days in `mart_orders`, which must hold all `prepare_mart_orders` rows for those days.

    To avoid join fan-out, both sides are pre-aggregated and fees are multiplied by `copies`.
    Pass the mapping's hot keys as `hot` if they are already known.
    """
    customer_links = build_customer_links(mapping, hot)
    joined_df = customer_links.attach(
        _build_order_and_driver_rows(mart_orders), "left", totals=True
    )
    return _aggregate_metrics(
        joined_df,
        *customer_links.left_out(mart_orders.filter(is_completed()), GRAIN, "customers")
    )


def _build_order_and_driver_rows(mart_orders: DataFrame) -> DataFrame:
    """Return, per day and service, one row per order with its fee and one row per driver with a completed order.

    Driver rows store the driver id in `order_id`. A separate grouping key would give a hot order id one row per driver.
    """
    stacked_ids = expr(
        "stack(2, true, order_id, false, sap_id) AS (is_order, order_id)"
    )
    fee = when(col("is_order"), col("total_fee_display"))
    return (
        mart_orders.select(*GRAIN, "status", "total_fee_display", stacked_ids)
        .filter(col("is_order") | is_completed())
        .groupBy("order_id", "is_order", *GRAIN)
        .agg(
            bool_or(is_completed()).alias("completed"),
            bool_or(is_cancelled()).alias("cancelled"),
            F.sum(fee).alias("fee"),
            F.sum(when(is_completed(), fee)).alias("completed_fee"),
        )
    )


def _aggregate_metrics(
    joined_df: DataFrame, *extra_customer_counts: DataFrame
) -> DataFrame:
    """Aggregate the joined rows into the mart's metrics.

    Orders and drivers are counted on their single total or unmatched row, so only customers need another shuffle.
    """
    is_order = col("is_order")
    is_total = coalesce("is_total", lit(True))
    is_trip = is_order & col("completed")
    copies = when(is_order & is_total, coalesce("copies", lit(1)))
    metric_inputs = joined_df.withColumns(
        {
            "one": when(is_total & isnotnull("order_id"), 1),
            "fee": multiply_amount(col("fee"), copies),
            "completed_fee": multiply_amount(col("completed_fee"), copies),
            "customer": when(is_trip, col("customer_phone_number")),
        }
    )
    metrics = aggregate_measures(
        metric_inputs,
        GRAIN,
        requests=Sum("one", is_order),
        trips=Sum("one", is_trip),
        cancellations=Sum("one", is_order & col("cancelled")),
        drivers=Sum("one", ~is_order),
        customers=CountDistinct("customer"),
        gmv=Sum("fee"),
        completed_gmv=Sum("completed_fee"),
    )
    return union_and_sum(GRAIN, metrics, *extra_customer_counts).select(
        "order_date",
        lit(REGION_NAME).alias("pickup_city"),
        "service_name",
        col("requests").alias("total_requests"),
        col("trips").alias("total_completed_trips"),
        try_divide("trips", "requests").alias("pct_orders_completed"),
        try_divide("cancellations", "requests").alias("pct_orders_canceled"),
        col("customers").alias("unique_completed_requests"),
        col("gmv").alias("total_gmv"),
        try_divide("trips", "drivers").alias("tpd_chuan_orders"),
        try_divide("completed_gmv", "trips").alias("aov_completed"),
    )
