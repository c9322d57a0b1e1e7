"""Staging: typed orders, deduplicated mapping rows, and the base filters and joins used by most reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fareline.functions.places import in_region
from fareline.functions.times import parse_time, parse_time_sql
from fareline.operators.dedupe import keep_last
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import repartition_for_join, salted_join
from fareline.operators.links import KeyMembership

# Maps each raw time string column to its parsed timestamp column.
TIME_COLUMNS = {
    "create_time": "created_at",
    "order_time": "ordered_at",
    "completed_time": "completed_at",
}

# A non-blank cancel reason takes precedence. The other columns are only deterministic tie-breakers.
MAPPING_PRECEDENCE = (
    "cancel_reason",
    "platform",
    "customer_phone_number",
    "discount",
    "tip_amount",
    "cancel_key",
    "cancel_by",
)

TEXT_COLUMNS = (
    "order_id",
    "sap_contract_type",
    "sap_id",
    "status",
    "service_type",
    "service_name",
    "payment_method",
    "pickup_city",
    "store_name",
    "pickup_address",
    "dropoff_address",
)

# Spark SQL equivalents of `staged_orders` and `staged_mapping`, for stored views. `$name` is a raw table placeholder.
STAGED_ORDERS_VIEW = f"""
    SELECT {", ".join(TEXT_COLUMNS)},
        {", ".join(f"{parse_time_sql(source)} AS {target}" for source, target in TIME_COLUMNS.items())},
        total_fee_display, total_pay_display
    FROM $raw_orders_all"""
STAGED_MAPPING_VIEW = f"""
    SELECT order_id, best.platform, best.customer_phone_number, best.discount AS discount_amount, best.tip_amount,
        best.cancel_reason, best.cancel_key, best.cancel_by, 1L AS rn
    FROM (
        SELECT order_id, max(struct({", ".join(MAPPING_PRECEDENCE)})) AS best FROM $raw_mapping_all GROUP BY order_id
    )"""


def staged_orders(orders: DataFrame) -> DataFrame:
    """Return all raw order rows with the three time columns parsed. Unparseable values become null."""
    timestamps = (
        parse_time(col(source)).alias(target) for source, target in TIME_COLUMNS.items()
    )
    return orders.select(
        *TEXT_COLUMNS, *timestamps, "total_fee_display", "total_pay_display"
    )


def filter_region_orders(orders: DataFrame) -> DataFrame:
    """Return staged orders picked up in the region. A stored `in_region` column avoids scanning the rest."""
    is_in_region = (
        col("in_region")
        if "in_region" in orders.columns
        else in_region(col("pickup_city"))
    )
    return staged_orders(orders.filter(is_in_region))


def deduplicate_mapping(mapping: DataFrame) -> DataFrame:
    """Keep one raw mapping row per order: the first when sorted by `MAPPING_PRECEDENCE` descending."""
    return keep_last(mapping, ["order_id"], MAPPING_PRECEDENCE)


def staged_mapping(mapping: DataFrame) -> DataFrame:
    """Return the deduplicated mapping as published to analysts. `rn` is the row's rank within its order."""
    renamed = deduplicate_mapping(mapping).withColumnRenamed(
        "discount", "discount_amount"
    )
    return renamed.withColumn("rn", lit(1).cast("bigint"))


def join_distinct_mapping(
    orders: DataFrame,
    mapping: DataFrame,
    columns: Sequence[str],
    how: str,
    order_hot_keys: Mapping | None = None,
) -> DataFrame:
    """Join the distinct rows of `orders` to the distinct values of the mapping `columns` on `order_id`.

    Use this for metrics that duplicate rows must not affect. Both sides are deduplicated first, so an id
    duplicated in both tables does not cause a join explosion. That leaves few rows per id in `orders` if its
    columns have low cardinality, like a day and a status. Otherwise its hot keys must be passed in `order_hot_keys`.
    """
    mapping_hot_keys = find_hot_keys(mapping, "order_id")
    details = repartition_for_join(
        mapping.select("order_id", *columns), "order_id", mapping_hot_keys
    ).distinct()
    if order_hot_keys is not None:
        orders = repartition_for_join(orders, "order_id", order_hot_keys)
    return salted_join(
        orders.distinct(),
        details,
        "order_id",
        how,
        left_hot=order_hot_keys,
        right_hot=mapping_hot_keys,
    )


def build_customer_links(
    mapping: DataFrame, hot_keys: Mapping | None = None
) -> KeyMembership:
    """Link orders to their phone numbers, for counting distinct customers per group of orders."""
    return KeyMembership(mapping, "order_id", "customer_phone_number", hot=hot_keys)


def filter_known_customers(mapping: DataFrame) -> DataFrame:
    """Return the mapping rows that have both an order id and a customer phone number."""
    return mapping.filter("order_id != '' AND customer_phone_number != ''")
