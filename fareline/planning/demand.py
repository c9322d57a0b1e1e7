"""Forecasts a week of the region's hourly requests per service."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_add,
    unix_seconds,
    when,
)

from fareline.operators.unions import union_and_sum
from fareline.plans.staging import filter_region_orders
from fareline.workspace import checkpoint

HOURS_PER_WEEK = 168

# Exponential decay for the weekly level: each week's weight relative to the following week.
WEEKLY_DECAY = 0.6

# Number of historical requests at which a service's observed hour-of-week seasonality gets half of the weight.
SEASONALITY_PRIOR_WEIGHT = 20_000


def forecast_week(
    orders: DataFrame, first_day: date, history_weeks: int = 8
) -> DataFrame:
    """Return the `forecast` and the `actual` requests so far, per service and hour of the week starting `first_day`.

    The forecast is a recency-weighted weekly level times the hour's share of the week. The observed share
    is shrunk toward the product of the day-of-week and hour-of-day shares, which is far less noisy
    for a low-volume service. The forecast uses only the `history_weeks` before `first_day`.
    """
    start = lit(first_day).cast("timestamp")
    demand = checkpoint(
        filter_region_orders(orders)
        .withColumn(
            "hour_no", floor((unix_seconds("created_at") - unix_seconds(start)) / 3600)
        )
        .filter(
            col("hour_no").between(-history_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
        )
        .groupBy("service_name", "hour_no")
        .agg(count_distinct("order_id").alias("requests"))
    )
    is_past = col("hour_no") < 0
    requests = col("requests")
    weight = F.pow(lit(WEEKLY_DECAY), floor((-1 - col("hour_no")) / HOURS_PER_WEEK))
    total_weight = sum(WEEKLY_DECAY**age for age in range(history_weeks))
    observed = demand.select(
        "service_name",
        pmod("hour_no", lit(HOURS_PER_WEEK)).alias("hour"),
        when(is_past, requests).alias("past"),
        when(is_past, requests * weight / total_weight).alias("recent"),
        when(~is_past, requests).alias("actual"),
    )
    hour_of_week = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("hour")
    grid = demand.select("service_name").distinct().select("service_name", hour_of_week)

    total = col("total")
    prior_share = (col("on_weekday") / total) * (col("at_hour") / total)
    share = (col("past") + SEASONALITY_PRIOR_WEIGHT * prior_share) / (
        total + SEASONALITY_PRIOR_WEIGHT
    )
    return (
        union_and_sum(["service_name", "hour"], observed, grid)
        .selectExpr(
            "*",
            "sum(recent) OVER (PARTITION BY service_name) AS level",
            "sum(past) OVER (PARTITION BY service_name) AS total",
            "sum(past) OVER (PARTITION BY service_name, hour div 24) AS on_weekday",
            "sum(past) OVER (PARTITION BY service_name, hour % 24) AS at_hour",
        )
        .filter("total > 0")
        .select(
            "service_name",
            timestamp_add("HOUR", "hour", start).alias("hour_start"),
            "actual",
            (col("level") * share).alias("forecast"),
        )
    )
