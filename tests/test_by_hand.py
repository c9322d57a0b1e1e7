"""End-to-end job tests on small inputs. Expected results are hand-computed from the business rules, not from SQL."""

from datetime import date, datetime, timedelta

import pytest

from fareline.catalog import get_all_jobs
from fareline.functions.places import REGION_NAME
from tests.comparing import assert_rows
from tests.rows import DEFAULT_MAPPING, DEFAULT_ORDER, make_feed_records, write_tables

# Wards 0, 1 and 2 form a row of adjacent cells; the others have no neighbours.
CELLS = [
    {"hex_id": f"h{i}", "ward": f"Ward {i}", "province": "P", "hex_q": q, "hex_r": 0}
    for i, q in enumerate((0, 1, 2, 10, 20, 30))
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, orders=(), mapping=(), **tables):
        raw_tables = {
            "raw_orders_all": [DEFAULT_ORDER | row for row in orders],
            "raw_mapping_all": [DEFAULT_MAPPING | row for row in mapping],
        }
        return get_all_jobs()[name](
            spark, write_tables(tmp_path, hex_code=CELLS, **raw_tables, **tables)
        )

    return run_job


def order(order_id: str, created: str = "03-02 08", **overrides) -> dict:
    return {"order_id": order_id, "create_time": f"2026-{created}:00:00", **overrides}


def make_phone_mapping(**phones_by_order: str) -> list[dict]:
    return [
        {"order_id": order_id, "customer_phone_number": phone}
        for order_id, phones in phones_by_order.items()
        for phone in phones
    ]


def test_export_delays_use_whole_minutes_and_skip_invalid_timestamps(run):
    create_times = (
        "2026-03-08 23:58:01",
        "2026-03-08 23:00:00",
        "2026-03-08 22:01:00",
        "yesterday",
    )
    audit = run(
        "export_delay_audit",
        order_feed=make_feed_records(
            DEFAULT_ORDER, *({"create_time": time} for time in create_times)
        ),
    )
    assert_rows(audit, [(date(2026, 3, 9), 3, 60.0, 60, 119, 119, 119)])


def test_wait_times_exclude_duplicates_cancellations_and_negative_waits(run):
    start_times = {
        "A": "08:00:00",
        "B": "08:01:00",
        "C": "08:05:00",
        "early": "07:59:59",
    }
    orders = [
        order(order_id, order_time=f"2026-03-02 {start}")
        for order_id, start in start_times.items()
    ]
    wait_times = run(
        "pickup_wait_times", [*orders, orders[2], order("lost", status="CANCELLED")]
    )
    assert_rows(wait_times, [("h0", "Bike", 3, 120.0, 60, 300, 300)])


def test_reverting_to_earlier_values_creates_new_version(run):
    noon = datetime(2026, 3, 9, 12)
    evening = datetime(2026, 3, 9, 18)
    records = [("OPEN", noon), (" OPEN ", noon), ("DONE", noon), ("OPEN", evening)]
    feed = make_feed_records(
        DEFAULT_ORDER,
        *({"status": status, "exported_at": time} for status, time in records),
        {"order_id": "NA"},
    )
    assert_rows(
        run("order_status_history", order_feed=feed).drop(
            "order_id", "sap_id", "total_fee_display"
        ),
        [
            (1, "OPEN", noon, noon, 2),
            (2, "DONE", noon, evening, 1),
            (3, "OPEN", evening, None, 1),
        ],
    )


def test_rolling_week_spans_seven_days_and_counts_distinct_orders(run):
    orders = [
        order("A", "03-01 08"),
        order("A", "03-07 08", sap_id="D2"),
        order("B", "03-08 08", status="CANCELLED"),
    ]
    assert_rows(
        run("kpi_rolling_week", orders).drop("service_name"),
        [
            (date(2026, 3, 1), 1, 1, 100, 0, None),
            (date(2026, 3, 7), 1, 2, 200, 0, None),
            (date(2026, 3, 8), 2, 1, 200, 100, 1.0),
        ],
    )


def test_distinct_counts_are_not_additive_across_grouping_levels(run):
    orders = [
        order("A"),
        order("A", "03-02 09"),
        order("B", pickup_city=None, status="CANCELLED"),
    ]
    assert_rows(
        run("kpi_by_hour_and_province", orders, make_phone_mapping(A="12", B="3")),
        [
            ("province_hour", REGION_NAME, 8, 1, 1, 0, 1, 2, 100),
            ("province_hour", REGION_NAME, 9, 1, 1, 0, 1, 2, 100),
            ("province_hour", None, 8, 1, 0, 1, 0, 0, 100),
            ("province", REGION_NAME, None, 1, 1, 0, 1, 2, 200),
            ("province", None, None, 1, 0, 1, 0, 0, 100),
            ("hour", None, 8, 2, 1, 1, 1, 2, 200),
            ("hour", None, 9, 1, 1, 0, 1, 2, 100),
            ("all", None, None, 2, 1, 1, 1, 2, 300),
        ],
    )


def test_cohorts_start_on_monday_and_orders_count_for_each_mapped_phone(run):
    orders = [
        order("A", "03-01 23"),
        order("B", "03-09 00"),
        order("C", "03-02 08", status="CANCELLED"),
    ]
    retention = run(
        "customer_retention", orders, make_phone_mapping(A="12", B="113", C="2")
    )
    assert_rows(
        retention,
        [
            (date(2026, 2, 23), 0, 2, 2, 1.0),
            (date(2026, 2, 23), 2, 1, 2, 0.5),
            (date(2026, 3, 9), 0, 1, 1, 1.0),
        ],
    )


def test_payment_switching_breaks_timestamp_ties_by_order_id(run):
    orders = [
        order("B", payment_method="Card"),
        order("A"),
        order("A"),
        order("C", "03-03 08"),
    ]
    transitions = run(
        "payment_switching", orders, make_phone_mapping(A="12", B="1", C="12")
    )
    assert_rows(
        transitions,
        [
            ("Cash", "Card", 1, 1, 0.5),
            ("Cash", "Cash", 1, 1, 0.5),
            ("Card", "Cash", 1, 1, 1.0),
        ],
    )


def test_hex_demand_includes_adjacent_cells_and_every_cell_hour(run):
    demand = run("hex_demand", [order("A"), order("A"), order("B", status="CANCELLED")])
    assert demand.count() == 24 * len(CELLS)
    assert_rows(
        demand.filter("nearby_requests + arrivals > 0"),
        [("h0", 8, 2, 1, 0, 2), ("h1", 8, 0, 0, 1, 2)],
    )


def test_hotspot_threshold_is_inclusive_and_adjacent_hotspots_form_one_area(run):
    # Overall, 16 of 40 requests are cancelled, which puts the hotspot threshold at a 50% cancellation rate.
    counts_by_ward = [(6, 3)] * 4 + [(4, 4), (12, 0)]
    orders = [
        order(
            f"{ward} {n}",
            pickup_address=f"Ward {ward}",
            status="CANCELLED" if n < cancelled else "COMPLETED",
        )
        for ward, (requests, cancelled) in enumerate(counts_by_ward)
        for n in range(requests)
    ]
    expected = [
        ("h0", 6, 3, "h0", 3),
        ("h1", 6, 3, "h0", 3),
        ("h2", 6, 3, "h0", 3),
        ("h3", 6, 3, "h3", 1),
    ]
    assert_rows(run("cancellation_hotspots", orders), expected)


def test_attendance_counts_distinct_shifts_with_known_codes(run):
    registrations = [
        ("D1", 1, "NIGHT"),
        ("D1", 1, "NIGHT"),
        ("D1", 2, "NIGHT"),
        ("D1", 3, "night"),
        ("", 1, "NIGHT"),
    ]
    attendance = run(
        "shift_attendance",
        [
            order("A", "03-02 04"),
            order("B", "03-03 05"),
            order("C", "03-03 22"),
            order("D", "03-03 22", sap_id="D2"),
        ],
        shift_data=[
            {"shift_code": "NIGHT", "shift_name": "", "start_hour": 22, "end_hour": 5}
        ],
        shift_registration=[
            {
                "registration_id": registration_id,
                "sap_id": driver,
                "shift_date": date(2026, 3, day),
                "shift_code": code,
            }
            for registration_id, (driver, day, code) in enumerate(registrations)
        ],
    )
    assert_rows(attendance, [("D1", 2, 1, 1, 1, 0.5), ("D2", 0, 0, 0, 1, None)])


def test_survival_decays_by_per_minute_hazard_and_ties_count_as_matched(run):
    def offset_timestamp(seconds: int | None) -> datetime | None:
        return (
            None
            if seconds is None
            else datetime(2026, 4, 1) + timedelta(seconds=seconds)
        )

    outcomes = [
        (None, 59, "CUSTOMER"),
        (60, 60, "CUSTOMER"),
        (None, 119, "CUSTOMER"),
        (None, 300, None),
        (-1, None, None),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": offset_timestamp(0),
            "matched_at": offset_timestamp(match_seconds),
            "cancelled_at": offset_timestamp(cancel_seconds),
        }
        | {"cancel_by": cancel_by}
        for request_id, (match_seconds, cancel_seconds, cancel_by) in enumerate(
            outcomes
        )
    ]
    assert_rows(
        run("cancellation_by_wait", trial_requests=[*requests, requests[0]]),
        [
            (None, "match", 0, 4, 0, 1, 0, 0.25, 0.75),
            (None, "match", 1, 3, 1, 1, 0, 1 / 3, 0.5),
            (None, "match", 5, 1, 0, 0, 1, 0.0, 0.5),
            (None, "pickup", 0, 1, 0, 1, 0, 1.0, 0.0),
        ],
    )
