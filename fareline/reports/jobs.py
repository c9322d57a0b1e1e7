"""Entry points for reporting jobs that read their source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.statuses import is_cancelled
from fareline.plans.staging import filter_region_orders
from fareline.reports import (
    cells,
    customers,
    dashboard,
    drivers,
    estimates,
    kpis,
    revenue,
    rings,
    shifts,
    trips,
    waiting,
)
from fareline.sources.declared import (
    read_prunable_orders,
    raw_mapping,
    raw_orders,
    read_source,
)
from fareline.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's headline metrics and chart extracts together, and return the headline metrics."""
    warehouse = Warehouse(spark, output_dir)
    dashboard.refresh(
        warehouse,
        filter_region_orders(read_prunable_orders(spark, data_dir)),
        raw_mapping(spark, data_dir),
    )
    return dashboard.read_extracts(warehouse)["headline"]


def gmv_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the region's GMV and requests by hour of day to identify peak hours."""
    return dashboard.gmv_by_hour(
        filter_region_orders(read_prunable_orders(spark, data_dir))
    )


def requests_by_cancel_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cancellation reasons for the region's orders."""
    cancelled = filter_region_orders(read_prunable_orders(spark, data_dir)).filter(
        is_cancelled()
    )
    details = dashboard.get_order_details(
        cancelled, raw_mapping(spark, data_dir), "cancel_reason"
    )
    return dashboard.requests_by_cancel_reason(details)


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, share and cancellation rate per payment method in the region."""
    return dashboard.payment_method_share(
        filter_region_orders(read_prunable_orders(spark, data_dir))
    )


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, share and customer count per booking platform in the region."""
    orders = filter_region_orders(read_prunable_orders(spark, data_dir))
    mapping = raw_mapping(spark, data_dir)
    return dashboard.platform_share(
        dashboard.get_order_details(
            orders, mapping, "platform", "customer_phone_number"
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the region's GMV, discounts and net revenue by service and day, with rollup totals."""
    return revenue.revenue_rollup(read_prunable_orders(spark, data_dir))


def format_amount_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GMV per order, driver and city, with chart labels such as 24K, 1.3M and 3B."""
    return revenue.gmv_totals_with_labels(raw_orders(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the food stores by completed orders, with their cancellation rates and net revenue."""
    return revenue.store_performance(raw_orders(spark, data_dir))


def driver_cash_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each driver's weekly fares with the cash collected to compute the balance owed to the driver."""
    return revenue.driver_cash_settlement(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def unique_completed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of the region's requesting customers with a completed trip."""
    return kpis.unique_completed_rate(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def cancellations_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly cancellations by cancelling party, reason and whether a driver was matched."""
    return kpis.cancellations_by_party(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def kpi_by_hour_and_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for every combination of the dashboard's province and hour filters."""
    return kpis.kpi_by_hour_and_province(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def kpi_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day requests, drivers and GMV per service, with the week-over-week GMV change."""
    return kpis.kpi_rolling_week(raw_orders(spark, data_dir))


def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles per service and hour of day."""
    return trips.trip_duration_percentiles(raw_orders(spark, data_dir))


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup wait times per hex cell to identify where dispatch is slow."""
    return trips.pickup_wait_times(
        raw_orders(spark, data_dir), read_source(spark, data_dir, "hex_code")
    )


def cancellation_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer cancellation hazard per minute of waiting, for the match and pickup stages."""
    return waiting.cancellation_by_wait(read_source(spark, data_dir, "trial_requests"))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by completed trips in each province."""
    return trips.top_routes(raw_orders(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region's peak concurrent trips per day, a proxy for the required fleet size."""
    return trips.peak_concurrent_trips(raw_orders(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first completed trip."""
    return customers.customer_retention(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def booking_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated requests into booking attempts to distinguish rebooked cancellations from lost demand."""
    return customers.booking_attempts(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def payment_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between cash, wallet and card payments across each customer's consecutive trips."""
    return customers.payment_switching(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def discount_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of drivers and customers connected by repeated discounted trips."""
    return rings.discount_rings(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def trips_per_driver_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region's completed trips per driver per working day, by week and contract type."""
    return drivers.trips_per_driver_day(raw_orders(spark, data_dir))


def peak_hour_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the region's drivers each week by their peak-hour trips, as a basis for incentives."""
    return drivers.peak_hour_driver_ranking(raw_orders(spark, data_dir))


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy time, the longest idle gap and the number of overlapping trips per driver and day."""
    return drivers.driver_utilisation(raw_orders(spark, data_dir))


def depot_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute completed trips to the driver's depot and contract type as of order creation."""
    return drivers.depot_weekly_kpis(
        raw_orders(spark, data_dir), read_source(spark, data_dir, "driver_info")
    )


def shift_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered and working drivers with requests and GMV for every shift."""
    return shifts.shift_supply_demand(
        raw_orders(spark, data_dir),
        read_source(spark, data_dir, "shift_registration"),
        read_source(spark, data_dir, "shift_data"),
    )


def shift_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's attended, missed and unregistered shifts."""
    return shifts.shift_attendance(
        raw_orders(spark, data_dir),
        read_source(spark, data_dir, "shift_registration"),
        read_source(spark, data_dir, "shift_data"),
    )


def hex_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, cancellations, arrivals and nearby demand per hex cell and hour of day."""
    return cells.hex_demand(
        raw_orders(spark, data_dir), read_source(spark, data_dir, "hex_code")
    )


def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-cancellation cells into hotspots where dispatch needs attention."""
    return cells.cancellation_hotspots(
        raw_orders(spark, data_dir), read_source(spark, data_dir, "hex_code")
    )


def vehicle_drift_by_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle surplus or shortage per hex cell if the observed trip patterns continue."""
    return cells.vehicle_drift_by_hex(
        raw_orders(spark, data_dir), read_source(spark, data_dir, "hex_code")
    )


def approx_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost estimates of the mart's distinct counts per province and day."""
    return estimates.approx_daily_counts(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate 1-, 7- and 28-day active customers."""
    sketches = estimates.daily_customer_sketches(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )
    sketch_table = (
        Warehouse(spark, output_dir).table("daily_customer_sketches").replace(sketches)
    )
    return estimates.active_customers(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per service and week to monitor prices without sorting all orders."""
    return estimates.approx_fare_quantiles(raw_orders(spark, data_dir))


def frequent_pickup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup addresses that account for at least 0.2% of orders, with approximate counts."""
    return estimates.frequent_pickup_addresses(raw_orders(spark, data_dir))
