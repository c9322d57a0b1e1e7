"""Test report and audit edge cases on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fareline.plans.daily_mart import daily_mart
from fareline.quality.anomalies import detect_mart_anomalies
from fareline.reports import cells, customers, drivers, revenue, rings, shifts, trips
from fareline.sources.declared import SCHEMAS, read_source
from tests.comparing import assert_rows, collect_tuples
from tests.rows import make_mapping_df, make_orders_df


def make_trip(order_id: str, start: str, end: str) -> dict:
    return {
        "order_id": order_id,
        "order_time": f"2026-03-{start}:00",
        "completed_time": f"2026-03-{end}:00",
    }


def test_requests_within_15_minutes_share_a_booking_attempt(spark):
    requests = {
        "08:00:00": "CANCELLED",
        "08:15:00": "COMPLETED",
        "08:30:01": "CANCELLED",
        "10:00:00": "COMPLETED",
    }
    orders_df = make_orders_df(
        spark,
        *(
            {"order_id": time, "create_time": f"2026-03-02 {time}", "status": s}
            for time, s in requests.items()
        ),
    )
    attempts_df = customers.booking_attempts(
        orders_df, make_mapping_df(spark, *({"order_id": time} for time in requests))
    )
    assert_rows(
        attempts_df.select("requests", "cancelled_orders", "outcome"),
        [(2, 1, "served_after_retry"), (1, 1, "lost"), (1, 0, "served_first_try")],
    )


def test_nested_trips_overlap_but_adjacent_trips_do_not(spark):
    intervals = (
        ("02 08:00", "02 09:00"),
        ("02 08:10", "02 08:20"),
        ("02 09:00", "02 09:30"),
        ("02 11:00", "02 12:00"),
    )
    orders_df = make_orders_df(
        spark, *(make_trip(f"A{i}", *interval) for i, interval in enumerate(intervals))
    )
    assert_rows(
        drivers.driver_utilisation(orders_df),
        [("D1", date(2026, 3, 2), 4, 14_400, 9000, 5400, 2, 0.625)],
    )


def test_overnight_trip_counts_towards_peak_concurrency_on_end_date(spark):
    intervals = (
        ("02 23:00", "04 01:00"),
        ("04 00:30", "04 00:40"),
        ("04 00:40", "04 00:50"),
    )
    orders_df = make_orders_df(
        spark, *(make_trip(f"A{i}", *interval) for i, interval in enumerate(intervals))
    )
    assert_rows(
        trips.peak_concurrent_trips(orders_df),
        [
            (date(2026, 3, 2), 1, 1, datetime(2026, 3, 2, 23)),
            (date(2026, 3, 4), 2, 2, datetime(2026, 3, 4, 0, 30)),
        ],
    )


def test_night_shift_is_attributed_to_start_date(spark):
    times = ("02 21:59:59", "02 22:00:00", "03 04:59:59", "03 05:00:00")
    orders_df = make_orders_df(
        spark, *({"order_id": time, "create_time": f"2026-03-{time}"} for time in times)
    )
    night_shift_df = spark.createDataFrame(
        [("NIGHT", "Night", 22, 5)], SCHEMAS["shift_data"]
    )
    empty_registrations_df = spark.createDataFrame([], SCHEMAS["shift_registration"])
    assert_rows(
        shifts.shift_supply_demand(orders_df, empty_registrations_df, night_shift_df),
        [(date(2026, 3, 2), "NIGHT", 2, 2, 200, 1, 0, None)],
    )


def test_discount_rings_connect_pairs_with_at_least_three_shared_orders(spark):
    pair_counts = {("D2", "1"): 3, ("D1", "1"): 3, ("D1", "D1"): 4, ("D3", "1"): 2}
    rides = [
        (f"{pair} {i}", *pair)
        for pair, count in pair_counts.items()
        for i in range(count)
    ] * 2
    orders_df = make_orders_df(
        spark,
        *({"order_id": order_id, "sap_id": driver} for order_id, driver, _ in rides),
    )
    mapping_df = make_mapping_df(
        spark,
        *(
            {"order_id": order_id, "customer_phone_number": phone}
            for order_id, _, phone in rides
        ),
    )
    members = [
        ("driver", "D1"),
        ("driver", "D2"),
        ("customer", "1"),
        ("customer", "D1"),
    ]
    assert_rows(
        rings.discount_rings(orders_df, mapping_df),
        [(*member, "D1", 2, 2) for member in members],
    )


def test_settlement_deduplicates_orders_and_withholds_disputed_ones(spark):
    orders_df = make_orders_df(
        spark,
        {},
        {},
        {"status": "FINDING_DRIVER", "sap_id": ""},
        {"order_id": "by card", "payment_method": "Card"},
        {"order_id": "undated", "create_time": "30/02/2026"},
        {"order_id": "never driven", "status": "CANCELLED"},
        *(
            {"order_id": "corrected", "status": status}
            for status in ("COMPLETED", "CANCELLED")
        ),
        *({"order_id": "two fees", "total_fee_display": fee} for fee in (100, 100_000)),
        {"order_id": "two drivers"},
        {
            "order_id": "two drivers",
            "sap_id": "D2",
            "create_time": "2026-03-01 08:00:00",
        },
    )
    settlement_df = revenue.driver_cash_settlement(
        orders_df, make_mapping_df(spark, {"tip_amount": "5"}, {"tip_amount": "5"})
    )
    assert_rows(
        settlement_df,
        [
            (date(2026, 3, 2), "D1", 2, 200, 5, 90, 110, 3),
            (None, "D1", 1, 100, 0, 90, 10, 0),
        ],
    )


def test_store_revenue_counts_duplicate_orders_once(spark):
    rows = [
        {},
        {},
        {"total_pay_display": 9000},
        {"order_id": "A2", "status": "CANCELLED"},
    ]
    stores_df = revenue.store_performance(
        make_orders_df(spark, *(row | {"store_name": "Noodles"} for row in rows), {})
    )
    assert_rows(stores_df, [("Noodles", 2, 1, 1, 90, 0.5, 1)])


def test_anomaly_detection_flags_missing_day_but_ignores_mistyped_year(spark):
    days = ("2026-02-02", "2026-02-09", "2026-02-23", "2062-02-23")
    rows = (
        {"order_id": f"{day} {i}", "create_time": f"{day} 08:00:00"}
        for day in days
        for i in range(30)
    )
    anomalies_df = detect_mart_anomalies(
        daily_mart(make_orders_df(spark, *rows), make_mapping_df(spark))
    ).filter("unusual")
    assert_rows(
        anomalies_df,
        [(date(2026, 2, 16), "Bike", "total_requests", 0.0, 30.0, -1.0, True)],
    )


def test_anomaly_detection_flags_zeroed_amounts_but_not_following_week(spark):
    mondays = [date(2026, 2, 2) + timedelta(weeks=week) for week in range(5)]
    rows = (
        {
            "order_id": f"{day} {i}",
            "create_time": f"{day} 08:00:00",
            "total_fee_display": fee,
        }
        for day, fee in zip(mondays, (100, 110, 90, 0, 100))
        for i in range(30)
    )
    anomalies_df = detect_mart_anomalies(
        daily_mart(make_orders_df(spark, *rows), make_mapping_df(spark))
    ).filter("unusual")
    assert_rows(
        anomalies_df, [(mondays[3], "Bike", "aov_completed", 0.0, 100.0, -1.0, True)]
    )


def test_vehicle_drift_is_zero_without_trips(spark, awkward_dir):
    drift_df = cells.vehicle_drift_by_hex(
        make_orders_df(spark), read_source(spark, awkward_dir, "hex_code")
    )
    assert_rows(drift_df.drop("hex_id"), [(0.0, 0.0)] * 8)
