"""Approximate metrics from bounded-size sketches, for when an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from fareline.functions.money import AMOUNT_TYPE
from fareline.functions.places import province
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.functions.times import week_start
from fareline.operators.hot_keys import frequent_values
from fareline.operators.unions import union_and_sum, union_all
from fareline.plans.staging import (
    build_customer_links,
    filter_region_orders,
    staged_orders,
)
from fareline.reports.common import filter_dated_orders
from fareline.workspace import stage

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

FARE_QUANTILES = {"fee_p25": 0.25, "fee_p50": 0.5, "fee_p75": 0.75, "fee_p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With a decimal scale of 9, amounts below this have at most 15 digits and round-trip through a double losslessly.
EXACT_DOUBLE_LIMIT = 1e6


def approx_daily_counts(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate the mart's distinct counts per province and day using HyperLogLog (HLL) sketches."""
    keys = ["province", "order_date"]
    enriched_orders = staged_orders(orders).withColumns(
        {"province": province(col("pickup_city")), "order_date": to_date("created_at")}
    )
    counts = enriched_orders.groupBy(*keys).agg(
        hll_sketch_estimate(_build_hll_sketch("order_id")).alias("requests"),
        hll_sketch_estimate(_build_hll_sketch("order_id", is_completed())).alias(
            "completed_trips"
        ),
        hll_sketch_estimate(_build_hll_sketch("order_id", is_cancelled())).alias(
            "cancelled_orders"
        ),
        lit(0).alias("customers_served"),
        hll_sketch_estimate(_build_hll_sketch("sap_id", is_completed())).alias(
            "drivers"
        ),
    )
    customer_counts = _build_customer_sketches(enriched_orders, mapping, keys).select(
        *keys, hll_sketch_estimate("sketch").alias("customers_served")
    )
    return union_and_sum(keys, counts, customer_counts)


def daily_customer_sketches(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one mergeable HLL sketch per day of the customers who completed a trip in the region."""
    dated_orders = filter_dated_orders(filter_region_orders(orders)).withColumn(
        "order_date", to_date("created_at")
    )
    return _build_customer_sketches(dated_orders, mapping, ["order_date"])


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate active customers per trailing window, for each day that has a sketch."""
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"customers_{days}d"
        )
        for days in window_days
    )
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .withColumn("order_date", date_add("order_date", age))
        .join(sketches.select("order_date"), "order_date", "semi")
        .groupBy("order_date")
        .agg(*estimates)
    )


def approx_fare_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate fare quantiles of completed orders per service and week. Each is an actual fee from its group."""
    fees = staged_orders(orders.filter(is_completed())).select(
        struct("service_name", week_start("created_at").alias("week_start")).alias(
            "service_week"
        ),
        col("total_fee_display").alias("fee"),
        col("total_fee_display").cast("double").alias("rough_fee"),
    )
    approx_quantiles = percentile_approx(
        "rough_fee", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = stage(
        fees.groupBy("service_week")
        .agg(count("*").alias("n_rows"), approx_quantiles.alias("rough_fees"))
        .select(
            "service_week",
            "n_rows",
            posexplode("rough_fees").alias("place", "rough_fee"),
        )
    )

    # The sketch stores doubles. Rescan for the exact decimal only if a quantile is large enough to lose precision.
    fee, is_ambiguous = (
        col("rough_fee").try_cast(AMOUNT_TYPE),
        F.abs("rough_fee") >= EXACT_DOUBLE_LIMIT,
    )
    if not quantiles.filter(is_ambiguous).isEmpty():
        exact_fees = (
            fees.filter(is_ambiguous)
            .groupBy("service_week", "rough_fee")
            .agg(F.min("fee").alias("fee"))
        )
        quantiles, fee = quantiles.join(
            exact_fees, ["service_week", "rough_fee"], "left"
        ), coalesce("fee", fee)
    return quantiles.groupBy(
        "service_week.service_name", "service_week.week_start", "n_rows"
    ).agg(
        *(
            F.min(when(col("place") == index, fee)).alias(name)
            for index, name in enumerate(FARE_QUANTILES)
        )
    )


def frequent_pickup_addresses(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all pickup addresses found in at least `min_share` of rows; may include some just below the threshold."""
    estimates = frequent_values(orders.filter("pickup_address != ''"), "pickup_address")
    return estimates.filter(col("estimated_rows") / col("total_rows") >= min_share)


def _build_hll_sketch(column: str, condition: Column | None = None) -> Column:
    # Hash the column first: HLL sketches ignore empty strings, which must count as a distinct value here.
    hashed = xxhash64(column)
    return hll_sketch_agg(
        hashed if condition is None else when(condition, hashed), HLL_LG_CONFIG_K
    )


def _build_customer_sketches(
    orders: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    trips = orders.filter(is_completed()).select("order_id", *keys).distinct()
    links = build_customer_links(mapping)
    sketch = _build_hll_sketch(links.member, isnotnull(links.member)).alias("sketch")
    sketches = links.attach(trips, "inner").groupBy(*keys).agg(sketch)
    if not links.placeholders:
        return sketches
    # Sketch each placeholder ID's phone numbers once, then merge that sketch into every group containing the ID.
    placeholder_sketches = trips.join(
        links.rows.filter(links.is_placeholder).groupBy("order_id").agg(sketch),
        "order_id",
    )
    return (
        union_all([sketches, placeholder_sketches])
        .groupBy(*keys)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
