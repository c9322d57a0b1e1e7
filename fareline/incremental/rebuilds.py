"""Rebuild individual date partitions of the mart and fact tables without rewriting the others."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from fareline.functions.times import is_in_dates, parse_time
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.days import collect_distinct_dates
from fareline.plans.daily_mart import CUSTOMER_COLUMNS, aggregate_daily_metrics
from fareline.plans.fact import order_fact
from fareline.sources.day_tables import DatePartitionedTable
from fareline.sources.layouts import ORDERS
from fareline.workspace import stage


def refresh_mart(
    mart: DatePartitionedTable,
    orders: DataFrame,
    mapping: DataFrame,
    new_orders: DataFrame,
    new_mapping: DataFrame,
) -> set[date | None]:
    """Recompute the partitions affected by new order or mapping rows, and return their dates.

    `orders` (from `prepare_mart_orders`) and `mapping` must contain all rows, including the new ones.
    Partitions are recomputed in full, so distinct counts stay exact and the refresh is idempotent.
    """
    remapped_orders = orders.join(
        with_pushdown_barrier(new_mapping, "order_id"), "order_id", "semi"
    )
    affected_dates = collect_distinct_dates(
        remapped_orders.unionByName(new_orders), "order_date"
    )
    if affected_dates or not mart.exists():
        affected_orders = stage(
            orders.filter(is_in_dates(col("order_date"), affected_dates))
        )
        # The mapping has no date for partition pruning, so scan it once and stage only the affected orders' rows.
        customers = stage(
            mapping.select(*CUSTOMER_COLUMNS).join(affected_orders, "order_id", "semi")
        )
        mart.replace_days(
            aggregate_daily_metrics(affected_orders, customers), affected_dates
        )
    return affected_dates


def build_dated_order_fact(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build the order fact with its `order_date` partition column."""
    return order_fact(orders, mapping).withColumn("order_date", to_date("created_at"))


def filter_by_create_date(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter raw orders to an inclusive date range, using `order_date` for partition pruning if present."""
    order_date = (
        col("order_date")
        if "order_date" in orders.columns
        else to_date(parse_time(col("create_time")))
    )
    return orders.filter(order_date.between(start_date, end_date)).select(
        ORDERS.columns
    )


def backfill_fact(
    fact: DatePartitionedTable,
    orders: DataFrame,
    mapping: DataFrame,
    start_date: date,
    end_date: date,
) -> None:
    """Rebuild the fact table's `order_date` partitions from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    fact.replace_days(
        build_dated_order_fact(
            filter_by_create_date(orders, start_date, end_date), mapping
        ),
        dates,
    )
