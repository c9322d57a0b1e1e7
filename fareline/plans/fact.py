"""The order fact: the region's orders with their customer and cancellation details."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fareline.functions.places import REGION_NAME
from fareline.operators.copies import compress_duplicates, expand_duplicates
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import salted_join
from fareline.plans.staging import (
    TIME_COLUMNS,
    deduplicate_mapping,
    filter_region_orders,
)

DETAIL_COLUMNS = (
    "platform",
    "discount",
    "tip_amount",
    "cancel_key",
    "cancel_by",
    "cancel_reason",
    "customer_phone_number",
)


def order_fact(
    orders: DataFrame, mapping: DataFrame, hot: Mapping | None = None
) -> DataFrame:
    """Left join the region's orders to the mapping on `order_id`; unmatched orders get null details.

    Duplicate keys on either side fan out, so sums over this fact are inflated where an order has several
    mapping rows. `deduped_order_fact` avoids that. Pass the mapping's hot keys as `hot` if they are already known.
    """
    hot = find_hot_keys(mapping, "order_id") if hot is None else hot
    details = compress_duplicates(
        mapping.select("order_id", *DETAIL_COLUMNS), "order_id", hot
    )
    return expand_duplicates(
        salted_join(
            _select_order_columns(orders), details, "order_id", "left", right_hot=hot
        )
    )


def deduped_order_fact(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join the region's orders to the deduplicated mapping, returning one row per order row."""
    hot_keys = find_hot_keys(orders, "order_id")
    compressed_orders = compress_duplicates(
        _select_order_columns(orders), "order_id", hot_keys
    )
    details = deduplicate_mapping(mapping).select("order_id", *DETAIL_COLUMNS)
    return expand_duplicates(
        salted_join(compressed_orders, details, "order_id", "left", left_hot=hot_keys)
    )


def _select_order_columns(orders: DataFrame) -> DataFrame:
    return filter_region_orders(orders).select(
        "order_id",
        "sap_contract_type",
        "sap_id",
        "status",
        "service_type",
        "service_name",
        "payment_method",
        lit(REGION_NAME).alias("pickup_city"),
        "pickup_address",
        "dropoff_address",
        *TIME_COLUMNS.values(),
        col("total_fee_display").alias("gmv_raw"),
        col("total_pay_display").alias("real_pay_raw"),
    )
