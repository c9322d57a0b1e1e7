"""Customer behaviour over time. Each phone number is one customer, even shared numbers such as the hotline's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from fareline.functions.statuses import is_cancelled, is_completed
from fareline.functions.times import week_start
from fareline.operators.dedupe import keep_first
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.sequences import Sequences
from fareline.operators.sessions import with_sessions
from fareline.plans.staging import (
    filter_known_customers,
    staged_orders,
    join_distinct_mapping,
)
from fareline.reports.common import filter_dated_orders
from fareline.workspace import checkpoint, stage

PHONE_COLUMN = "customer_phone_number"


def customer_retention(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each customer's first completed trip."""
    trips = filter_dated_orders(staged_orders(orders)).filter(is_completed())
    customer_weeks = _with_phone(
        trips.select("order_id", week_start("created_at").alias("week")), mapping
    )
    return (
        customer_weeks.select(PHONE_COLUMN, "week")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(PHONE_COLUMN)))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def booking_attempts(
    orders: DataFrame, mapping: DataFrame, gap_seconds: int = 900
) -> DataFrame:
    """Sessionize requests by customer and pickup address into booking attempts, and classify each outcome.

    A cancellation rebooked within `gap_seconds` counts as a retry; otherwise it is lost demand.
    """
    partition_keys = [PHONE_COLUMN, "pickup_address"]
    requests = filter_dated_orders(staged_orders(orders)).select(
        "order_id", "pickup_address", "created_at", "status"
    )
    requests = stage(_with_phone(requests, mapping, find_hot_keys(orders, "order_id")))
    attempt_keys = [*partition_keys, "first_request_at"]
    outcome = (
        when(~bool_or("completed"), "lost")
        .when(bool_or("completed_first"), "served_first_try")
        .otherwise("served_after_retry")
    )
    return (
        with_sessions(requests, partition_keys, "created_at", gap_seconds)
        .withColumnRenamed("session_start", "first_request_at")
        .groupBy(*attempt_keys, "order_id")
        .agg(
            F.max("created_at").alias("created_at"),
            bool_or(is_completed()).alias("completed"),
            bool_or(is_cancelled()).alias("cancelled"),
            bool_or(is_completed() & expr("created_at = first_request_at")).alias(
                "completed_first"
            ),
        )
        .groupBy(*attempt_keys)
        .agg(
            F.max("created_at").alias("last_request_at"),
            count("*").alias("requests"),
            count_if("cancelled").alias("cancelled_orders"),
            outcome.alias("outcome"),
        )
    )


def payment_switching(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count payment method transitions between each customer's consecutive completed trips."""
    completed = filter_dated_orders(staged_orders(orders)).filter(is_completed())
    deduped = keep_first(
        completed.select("order_id", "created_at", "payment_method"),
        ["order_id"],
        ["created_at"],
    )
    trips = Sequences.split(
        _with_phone(deduped, mapping), [PHONE_COLUMN], ["created_at", "order_id"]
    )
    transitions = checkpoint(
        trips.with_previous("from_method", col("payment_method"))
        .rows.filter("from_method IS NOT NULL")
        .groupBy("from_method", col("payment_method").alias("to_method"))
        .agg(count("*").alias("moves"), count_distinct(PHONE_COLUMN).alias("customers"))
    )
    totals = transitions.groupBy("from_method").agg(F.sum("moves").alias("departures"))
    return transitions.join(totals, "from_method").select(
        *transitions.columns, expr("moves / departures AS share")
    )


def _with_phone(
    orders: DataFrame, mapping: DataFrame, order_hot_keys: dict | None = None
) -> DataFrame:
    return join_distinct_mapping(
        orders, filter_known_customers(mapping), [PHONE_COLUMN], "inner", order_hot_keys
    )
