"""Shift reports: driver registrations, attendance, and supply versus demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, expr, hour, lit, to_date, try_divide

from fareline.functions.statuses import is_completed
from fareline.operators.measures import CountDistinct, Sum, aggregate_measures
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import staged_orders
from fareline.reports.common import filter_dated_orders

SHIFT_KEYS = ("shift_date", "shift_code")


def join_shifts(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Join each staged order to every shift covering its `created_at`; `shift_date` is the shift's start date.

    Shifts are exploded into one row per hour, which turns a range join into an equi-join on hour of day.
    """
    shift_hours = shifts.selectExpr(
        "shift_code",
        "explode(sequence(start_hour, end_hour - 1 + if(end_hour > start_hour, 0, 24))) AS shift_hour",
    ).selectExpr(
        "shift_code",
        "shift_hour % 24 AS hour_of_day",
        "int(shift_hour div 24) AS days_in",
    )
    return (
        filter_dated_orders(orders)
        .withColumn("hour_of_day", hour("created_at"))
        .join(shift_hours, "hour_of_day")
        .withColumn("shift_date", date_sub(to_date("created_at"), "days_in"))
        .drop("hour_of_day", "days_in")
    )


def sign_ups(registrations: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return the registrations with a known shift code and a non-null driver and date."""
    return (
        registrations.join(shifts, "shift_code", "semi")
        .select("sap_id", *SHIFT_KEYS)
        .dropna()
    )


def shift_supply_demand(
    orders: DataFrame, registrations: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Compare requests and GMV with the number of registered and working drivers per shift."""
    demand = aggregate_measures(
        join_shifts(staged_orders(orders), shifts),
        SHIFT_KEYS,
        requests=CountDistinct("order_id"),
        completed_trips=CountDistinct("order_id", is_completed()),
        gmv=Sum("total_fee_display"),
        working_drivers=CountDistinct("sap_id", is_completed() & (col("sap_id") != "")),
    )
    supply = aggregate_measures(
        sign_ups(registrations, shifts),
        SHIFT_KEYS,
        registered_drivers=CountDistinct("sap_id"),
    )
    requests_per_driver = try_divide("requests", "registered_drivers")
    return union_and_sum(SHIFT_KEYS, demand, supply).withColumn(
        "requests_per_driver", requests_per_driver
    )


def shift_attendance(
    orders: DataFrame, registrations: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Count each driver's registered, attended and missed shifts, and shifts worked without registering."""
    worked = join_shifts(staged_orders(orders), shifts).select(
        "sap_id", *SHIFT_KEYS, lit(1).alias("orders")
    )
    registered = sign_ups(registrations, shifts).withColumn("sign_ups", lit(1))
    return (
        union_and_sum(["sap_id", *SHIFT_KEYS], worked, registered)
        .filter("sap_id != ''")
        .groupBy("sap_id")
        .agg(
            expr("count_if(sign_ups > 0) AS registered"),
            expr("count_if(sign_ups > 0 AND orders > 0) AS attended"),
            expr("count_if(orders = 0) AS missed"),
            expr("count_if(sign_ups = 0) AS unregistered"),
        )
        .withColumn("attendance_rate", try_divide("attended", "registered"))
    )
