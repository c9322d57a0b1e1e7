"""Modelling and planning jobs over the tables in a data directory. Train/test split dates are configurable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from fareline.planning import (
    cancel_risk,
    demand,
    fares,
    pricing,
    roster,
    segments,
    trial,
)
from fareline.sources.declared import raw_mapping, raw_orders, read_source
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage

TRAIN_BEFORE = date(2026, 2, 23)
FORECAST_FROM = date(2026, 3, 2)


def cancel_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train and save a cancellation risk model, then score the holdout orders."""
    labelled_orders = stage(
        cancel_risk.get_labelled_orders(raw_orders(spark, data_dir))
    )
    is_training = to_date("created_at") < train_before
    warehouse = Warehouse(spark, output_dir)
    cancel_risk.train(labelled_orders.filter(is_training), warehouse)
    scored = cancel_risk.score(
        cancel_risk.load(warehouse), labelled_orders.filter(~is_training)
    )
    return scored.select("order_id", "cancelled", "risk")


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast a week of the region's hourly requests per service, alongside the actuals."""
    return demand.forecast_week(raw_orders(spark, data_dir), first_day)


def lost_fare_imputation(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Impute fares that were zeroed during ingestion, and estimate holdout fares for validation."""
    return fares.estimate_fares(
        raw_orders(spark, data_dir),
        read_source(spark, data_dir, "hex_code"),
        train_before,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five behavioural segments for targeting cashless promotions."""
    return segments.with_segments(
        segments.build_customer_features(
            raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
        )
    )


def shift_allocation_plan(
    spark: SparkSession, data_dir: str, first_day: date | None = None
) -> DataFrame:
    """Assign drivers to next week's shifts and map cells by expected demand, with reasons for unassigned drivers."""
    orders = raw_orders(spark, data_dir)
    return roster.plan_shifts(
        orders,
        read_source(spark, data_dir, "shift_registration"),
        read_source(spark, data_dir, "shift_data"),
        read_source(spark, data_dir, "driver_info"),
        read_source(spark, data_dir, "hex_code"),
        first_day or roster.get_next_week_start(orders),
    )


def peak_pricing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how peak-hour prices and discounts are associated with demand and cancellations, per service."""
    return pricing.estimate_pricing_effects(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def price_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effects of surcharges, discounts and driver bonuses, using holdout hours as the control."""
    rules = read_source(spark, data_dir, "price_rules")
    return trial.estimate_trial_effects(
        rules, read_source(spark, data_dir, "trial_requests")
    )
