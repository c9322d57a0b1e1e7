"""Revenue reports: GMV, discounts, net revenue, store performance and driver settlement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from fareline.functions.money import amount_label, subtract_amounts, zero_if_null
from fareline.functions.statuses import is_cancelled, is_cash, is_completed
from fareline.functions.times import week_start
from fareline.operators.ranking import with_rank
from fareline.plans.staging import filter_region_orders, staged_orders
from fareline.workspace import checkpoint

ROLLUP_COLUMNS = ("order_month", "order_date", "service_name")

# Level names, indexed by the number of rolled-up columns.
ROLLUP_LEVELS = ["service_day", "day", "month", "total"]

LABEL_SCOPES = {"order": "order_id", "driver": "sap_id", "city": "pickup_city"}


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate the region's revenue by service and day, with daily, monthly and grand totals.

    GMV and discounts include all order statuses. Net revenue is the amount paid for completed trips.
    """
    daily_totals = (
        filter_region_orders(orders)
        .groupBy(to_date("created_at").alias("order_date"), "service_name")
        .agg(
            F.sum("total_fee_display").alias("fees"),
            F.sum("total_pay_display").alias("paid"),
            F.sum(when(is_completed(), col("total_pay_display"))).alias("earned"),
        )
    )
    return (
        daily_totals.withColumn("order_month", trunc("order_date", "month"))
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            lit(ROLLUP_LEVELS)[bit_count(grouping_id())].alias("level"),
            F.sum("fees").alias("gmv"),
            subtract_amounts(F.sum("fees"), F.sum("paid")).alias("discount_amount"),
            zero_if_null(F.sum("earned")).alias("net_revenue"),
        )
        .select("level", *ROLLUP_COLUMNS, "gmv", "discount_amount", "net_revenue")
    )


def gmv_totals_with_labels(orders: DataFrame) -> DataFrame:
    """Compute GMV per order, driver and city, with an abbreviated label for charts."""
    scope_columns = (col(column).alias(scope) for scope, column in LABEL_SCOPES.items())
    return (
        orders.select("total_fee_display", *scope_columns)
        .unpivot("total_fee_display", None, "scope", "name")
        .groupBy("scope", "name")
        .agg(F.sum("total_fee_display").alias("amount"))
        .withColumn("label", amount_label(col("amount")))
    )


def store_performance(orders: DataFrame) -> DataFrame:
    """Compute order counts, cancellation rate and net revenue per food store, ranked by completed orders.

    Orders are deduplicated per store, using the minimum payment across each order's completed rows.
    """
    store_totals = (
        orders.filter("store_name != ''")
        .groupBy("store_name", "order_id")
        .agg(
            bool_or(is_completed()).alias("completed"),
            bool_or(is_cancelled()).alias("cancelled"),
            F.min(when(is_completed(), col("total_pay_display"))).alias("paid"),
        )
        .groupBy("store_name")
        .agg(
            count("*").alias("requests"),
            count_if("completed").alias("completed_trips"),
            count_if("cancelled").alias("cancelled_orders"),
            zero_if_null(F.sum("paid")).alias("net_revenue"),
        )
    )
    store_metrics = checkpoint(store_totals).withColumn(
        "cancel_rate", expr("cancelled_orders / requests")
    )
    return with_rank(store_metrics, [], "completed_trips", "store_rank")


def driver_cash_settlement(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute each driver's weekly fares, cash collected and the balance the company owes them.

    Each completed order with a driver counts once, in the week of its latest `created_at`, or under a null week if
    it has none. The raw data does not identify which row is a correction, so an order is excluded from payout and
    counted in `disputed_trips` if it is also cancelled, has no ID, or has rows that conflict on driver, amounts or
    the cash flag. Tips are reported separately, using the maximum recorded per order.
    """
    terms = struct(
        "sap_id", "total_fee_display", "total_pay_display", is_cash().alias("cash")
    )
    claim = when(
        is_completed() & (col("sap_id") != ""),
        struct("created_at", terms.alias("terms")),
    )
    trips = (
        staged_orders(orders.filter(is_completed() | is_cancelled()))
        .groupBy("order_id")
        .agg(
            F.max(claim).alias("claim"),
            (bool_and(is_completed()) & (F.min(terms) == F.max(terms))).alias("agreed"),
        )
        .filter("claim IS NOT NULL")
        .selectExpr(
            "order_id",
            "claim.created_at",
            "claim.terms.*",
            "agreed AND order_id != '' AS settled",
        )
    )
    tips = (
        mapping.filter("tip_amount > 0")
        .groupBy("order_id")
        .agg(F.max("tip_amount").alias("tip"))
    )

    def sum_settled(column: str, condition: str = "true") -> Column:
        return zero_if_null(
            expr(f"sum({column}) FILTER (WHERE settled AND {condition})")
        )

    fares = sum_settled("total_fee_display")
    cash_collected = sum_settled("total_pay_display", "cash")
    return (
        trips.join(tips, "order_id", "left")
        .groupBy(week_start("created_at").alias("week_start"), "sap_id")
        .agg(
            count_if("settled").alias("trips"),
            fares.alias("fares"),
            sum_settled("tip").alias("tips"),
            cash_collected.alias("cash_taken"),
            subtract_amounts(fares, cash_collected).alias("owed_to_driver"),
            expr("count_if(NOT settled) AS disputed_trips"),
        )
    )
