"""Estimates how peak-hour prices and discounts correlate with demand and cancellations.

The data is observational. Each estimate controls for fixed effects, but peak hours also bring traffic and
driver shortages, so the peak effect on cancellations is an upper bound on the effect of the peak price.
`trial` measures the same levers with randomised holdouts.
"""

import statistics
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hour,
    isnull,
    lit,
    ln,
    to_date,
    try_divide,
    weekday,
    when,
)

from fareline.functions.money import safe_divide
from fareline.functions.places import ward
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.operators.dedupe import keep_first
from fareline.operators.joins import lookup_join
from fareline.operators.regression import estimate_fixed_effects_slope
from fareline.operators.unions import union_all
from fareline.plans.staging import staged_orders
from fareline.reports.common import filter_dated_orders
from fareline.workspace import checkpoint, stage

# An hour is a peak hour if the same routes cost this much more in it than in the median hour.
MIN_SURCHARGE = 0.05

# A fare more than this factor above or below its service's median is treated as an export error.
FARE_OUTLIER_FACTOR = 20

Z_95 = 1.96
ROUTE_KEYS = ("pickup_ward", "dropoff_ward")


class EffectSpec(NamedTuple):
    """A regression of `outcome` on `lever`, with fixed effects for the `compared_within` groups."""

    lever: str
    outcome: str
    compared_within: tuple[str, ...]


ORDER_EFFECTS = (
    EffectSpec("peak", "log_fare", ROUTE_KEYS),
    EffectSpec("peak", "cancelled", ("order_date", "payment_method")),
    EffectSpec("peak", "lost_fare", ("order_date", "payment_method")),
    EffectSpec("log_fare", "cancelled", (*ROUTE_KEYS, "peak")),
    EffectSpec("discount_rate", "cancelled", ("hour_of_day", "payment_method")),
)
HOUR_OF_WEEK_KEYS = ("weekday", "hour_of_day")
HOURLY_EFFECTS = (
    EffectSpec("log_fare", "relative_requests", HOUR_OF_WEEK_KEYS),
    EffectSpec("discount_rate", "relative_requests", HOUR_OF_WEEK_KEYS),
)


def estimate_pricing_effects(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate the regression slope and its 95% confidence interval per service, lever and outcome.

    The effect of peak on log_fare is the current surcharge, and that of log_fare on relative_requests is the
    price elasticity of demand. The effect of peak on lost_fare is the extra fare lost to cancellation per peak
    request, which caps what a per-request incentive could recover. The effect of peak pricing on demand is
    confounded with the rush hour itself and is not estimated.

    `finding` is 'not_identified' if the lever has no within-group variation, 'no_signal' if the interval
    includes 0, and 'effect' otherwise. `excluded_fares` counts the service's orders with an implausible fare.
    """
    priced_orders = stage(
        _with_route_premium(stage(_prepare_priced_orders(orders, mapping)))
    )
    peak_hours = detect_surcharge_hours(priced_orders)
    peak_flag = col("hour_of_day").isin(peak_hours).cast("double")
    priced_orders = priced_orders.withColumn("peak", peak_flag)
    hourly_demand = checkpoint(_aggregate_hourly_demand(priced_orders, peak_flag))
    effects = union_all(
        estimate_fixed_effects_slope(
            df, ["service_name"], spec.compared_within, spec.lever, spec.outcome
        ).withColumns({"lever": lit(spec.lever), "outcome": lit(spec.outcome)})
        for df, specs in (
            (priced_orders, ORDER_EFFECTS),
            (hourly_demand, HOURLY_EFFECTS),
        )
        for spec in specs
    )
    excluded_counts = priced_orders.groupBy("service_name").agg(
        expr("count_if(log_fare IS NULL) AS excluded_fares")
    )
    margin = Z_95 * col("std_error")
    finding = when(margin.isNull(), "not_identified").when(
        F.abs("estimate") <= margin, "no_signal"
    )
    return effects.join(excluded_counts, "service_name").select(
        "service_name",
        "lever",
        "outcome",
        "observations",
        "estimate",
        "std_error",
        (col("estimate") - margin).alias("low_95"),
        (col("estimate") + margin).alias("high_95"),
        finding.otherwise("effect").alias("finding"),
        lit(",".join(map(str, peak_hours))).alias("peak_hours"),
        "excluded_fares",
    )


def _aggregate_hourly_demand(priced_orders: DataFrame, peak_flag: Column) -> DataFrame:
    """Count requests per service and hour, including empty hours, relative to the mean for that hour of the week.

    An hour without requests has no observed price, so every hour uses the mean of its day's peak or off-peak orders.
    """
    day_keys = ["service_name", "order_date"]
    request_counts = priced_orders.groupBy(*day_keys, "hour_of_day").agg(
        count("*").alias("requests")
    )
    avg_prices = priced_orders.groupBy(*day_keys, "peak").agg(
        avg("premium").alias("log_fare"), avg("discount_rate").alias("discount_rate")
    )
    avg_requests = avg("requests").over(
        Window.partitionBy("service_name", *HOUR_OF_WEEK_KEYS)
    )
    return (
        avg_prices.withColumn("hour_of_day", expr("explode(sequence(0, 23))"))
        .filter(col("peak") == peak_flag)
        .join(request_counts, [*day_keys, "hour_of_day"], "left")
        .fillna(0, "requests")
        .withColumn("weekday", weekday("order_date"))
        .withColumn("relative_requests", try_divide("requests", avg_requests))
    )


def detect_surcharge_hours(priced_orders: DataFrame) -> list[int]:
    """Return the hours of day whose route-adjusted prices are significantly above those of the median hour."""
    hourly_stats = (
        priced_orders.groupBy("hour_of_day")
        .agg(
            expr("avg(premium) AS premium"),
            expr("stddev(premium) / sqrt(count(premium)) AS error"),
        )
        .dropna()
        .collect()
    )
    if not hourly_stats:
        return []
    baseline = statistics.median(row.premium for row in hourly_stats)
    return sorted(
        row.hour_of_day
        for row in hourly_stats
        if row.premium - baseline > max(MIN_SURCHARGE, Z_95 * row.error)
    )


def _prepare_priced_orders(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Deduplicate orders, preferring completed or cancelled rows, and add price features. Outlier fares become null."""
    dated_orders = filter_dated_orders(
        staged_orders(orders.filter("order_id != ''"))
    ).select(
        "order_id",
        when(is_completed(), 0.0).when(is_cancelled(), 1.0).alias("cancelled"),
        to_date("created_at").alias("order_date"),
        hour("created_at").alias("hour_of_day"),
        "service_name",
        "payment_method",
        ward("pickup_address").alias("pickup_ward"),
        ward("dropoff_address").alias("dropoff_ward"),
        col("total_fee_display").cast("double").alias("fare"),
    )
    median_fares = stage(
        orders.filter("total_fee_display > 0")
        .groupBy("service_name")
        .agg(
            expr("percentile_approx(double(total_fee_display), 0.5, 100) AS usual_fare")
        )
    )
    discounts = mapping.groupBy("order_id").agg(F.max("discount").alias("discount"))
    median, fare = col("usual_fare"), col("fare")
    discount_rate = safe_divide(col("discount"), fare)
    return (
        keep_first(
            dated_orders.withColumn("undecided", isnull("cancelled")),
            ["order_id"],
            ["undecided"],
        )
        .join(discounts, "order_id", "left")
        .join(median_fares, "service_name", "left")
        .withColumn(
            "fare",
            when(
                fare.between(
                    median / FARE_OUTLIER_FACTOR, median * FARE_OUTLIER_FACTOR
                ),
                fare,
            ),
        )
        .withColumns(
            {
                "log_fare": ln(fare),
                "lost_fare": fare * col("cancelled"),
                "discount_rate": when(discount_rate.between(0, 1), discount_rate),
            }
        )
        .drop("order_id", "undecided", "discount", "usual_fare", "fare")
    )


def _with_route_premium(priced_orders: DataFrame) -> DataFrame:
    """Add `premium`: the log fare minus the route's leave-one-out mean, which controls for distance."""
    route_totals = priced_orders.groupBy("service_name", *ROUTE_KEYS).agg(
        F.sum("log_fare").alias("route_total"), count("log_fare").alias("route_orders")
    )
    premium = expr(
        "log_fare - try_divide(route_total - log_fare, route_orders - 1) AS premium"
    )
    return lookup_join(
        priced_orders, route_totals, ["service_name", *ROUTE_KEYS]
    ).select(*priced_orders.columns, premium)
