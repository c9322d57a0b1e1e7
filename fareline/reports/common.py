"""Filters and measures shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareline.functions.statuses import is_cancelled, is_completed
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.measures import CountDistinct


def build_outcome_measures() -> dict[str, CountDistinct]:
    """Return distinct-count measures for all, completed and cancelled orders."""
    return {
        "requests": CountDistinct("order_id"),
        "completed_trips": CountDistinct("order_id", is_completed()),
        "cancelled_orders": CountDistinct("order_id", is_cancelled()),
    }


def build_customer_measures() -> dict[str, CountDistinct]:
    """Return distinct-count measures for all requesting phone numbers and for those on `completed` rows."""
    return {
        "requesters": CountDistinct("customer_phone_number"),
        "served": CountDistinct("customer_phone_number", col("completed")),
    }


def filter_dated_orders(staged_df: DataFrame) -> DataFrame:
    """Return staged orders with a valid create time."""
    return with_pushdown_barrier(staged_df, "created_at").filter(
        "created_at IS NOT NULL"
    )


def filter_trips_with_driver(staged_df: DataFrame) -> DataFrame:
    """Return completed staged orders that have a driver and a valid create time."""
    return filter_dated_orders(staged_df.filter(is_completed()).filter("sap_id != ''"))


def filter_trips_with_valid_times(staged_df: DataFrame) -> DataFrame:
    """Return completed staged orders with non-null start and end times, where the start precedes the end."""
    return with_pushdown_barrier(
        staged_df.filter(is_completed()), "ordered_at", "completed_at"
    ).filter("ordered_at < completed_at")
