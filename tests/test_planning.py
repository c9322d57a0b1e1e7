"""Evaluate the models on holdout data or simulated effects, and check the roster's constraints."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fareline.functions.times import parse_time
from fareline.planning import (
    cancel_risk,
    demand,
    fares,
    jobs,
    pricing,
    roster,
    segments,
    trial,
)
from fareline.plans.staging import staged_orders
from fareline.sources.declared import SCHEMAS, raw_orders, read_source
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import at, make_mapping_df, make_orders_df, source_table


def area_under_curve(scored) -> float:
    positives = scored.cancelled.sum()
    u_statistic = (
        scored.risk.rank()[scored.cancelled].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(scored) - positives)


@pytest.mark.parametrize(
    "job",
    [
        jobs.cancel_risk_model,
        jobs.hourly_demand_forecast,
        jobs.lost_fare_imputation,
        jobs.customer_segments,
        jobs.shift_allocation_plan,
        jobs.peak_pricing_effect,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_cancel_risk_is_accurate_on_holdout_and_saved_model_handles_unseen_values(
    spark, warehouse, medium_dir
):
    scored = jobs.cancel_risk_model(spark, medium_dir, warehouse.folder).toPandas()
    assert area_under_curve(scored) >= 0.60
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.04)

    unseen_df = make_orders_df(
        spark, {"service_name": "Ferry", "pickup_city": None, "pickup_address": ""}
    )
    assert (
        0
        < cancel_risk.score(cancel_risk.load(warehouse), staged_orders(unseen_df))
        .first()
        .risk
        < 1
    )


def test_holdout_labels_do_not_leak_into_cancel_risk(spark, warehouse, small_dir):
    is_holdout = parse_time(col("create_time")) >= str(jobs.TRAIN_BEFORE)
    flipped_status = expr(
        "CASE status WHEN 'COMPLETED' THEN 'CANCELLED' WHEN 'CANCELLED' THEN 'COMPLETED' ELSE status END"
    )
    flipped_df = raw_orders(spark, small_dir).withColumn(
        "status", when(is_holdout, flipped_status).otherwise(col("status"))
    )
    warehouse.table("raw_orders_all").replace(flipped_df)
    assert_same_rows(
        *(
            jobs.cancel_risk_model(spark, path).drop("cancelled")
            for path in (small_dir, warehouse.folder)
        )
    )


def test_most_holdout_fare_estimates_are_within_tolerance(spark, medium_dir):
    holdout_df = jobs.lost_fare_imputation(spark, medium_dir).where("kind = 'holdout'")
    assert (
        holdout_df.selectExpr(
            "avg(int(abs(estimated_fee / recorded_fee - 1) <= 0.15))"
        ).first()[0]
        >= 0.5
    )


def test_fare_estimates_use_only_earlier_trips(spark):
    training_rows = (
        {
            "order_id": f"E{fee}",
            "create_time": "2026-02-01 08:00:00",
            "total_fee_display": fee,
        }
        for fee in (1, 19, 20, 21, 9000)
    )
    unseen_order = {
        "order_id": "A2",
        "service_name": "Ferry",
        "order_time": "",
        "total_fee_display": 0,
    }
    empty_cells_df = spark.createDataFrame([], SCHEMAS["hex_code"])
    estimates_df = fares.estimate_fares(
        make_orders_df(spark, *training_rows, {}, unseen_order),
        empty_cells_df,
        date(2026, 2, 23),
    )
    assert_rows(estimates_df, [("A1", "holdout", 100, 20.0), ("A2", "lost", 0, 20.0)])


def test_segments_explain_customer_feature_variance(spark, medium_dir):
    customers = jobs.customer_segments(spark, medium_dir).toPandas()
    features = customers[list(segments.SHARE_FEATURES)].assign(
        requests=np.log(customers.requests)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert customers.groupby(list(features)).segment.nunique().max() == 1
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.6 * np.square(scaled.to_numpy()).sum()
    )


def test_single_customer_is_assigned_a_segment(spark):
    features_df = segments.build_customer_features(
        make_orders_df(spark, {}), make_mapping_df(spark, {})
    )
    assert_rows(segments.with_segments(features_df), [("0001", 1, 0.0, 1.0, 1.0, 0)])


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_roster_respects_contract_limits_and_minimum_rest(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    monday = date(2026, 3, 9)
    shift_hours = {
        code: (start, end)
        for code, _, start, end in collect_tuples(
            read_source(spark, data_dir, "shift_data")
        )
    }
    provinces = dict(
        collect_tuples(
            read_source(spark, data_dir, "hex_code").select("hex_id", "province")
        )
    )
    shifts_by_driver = defaultdict(list)
    for shift in (
        jobs.shift_allocation_plan(spark, data_dir, monday)
        .where("unplanned_reason IS NULL")
        .collect()
    ):
        assert provinces[shift.hex_id] == provinces[shift.home_hex_id] == shift.province
        day, (start, end) = (shift.shift_date - monday).days, shift_hours[
            shift.shift_code
        ]
        shifts_by_driver[shift.sap_id, shift.contract_type].append(
            (day, 24 * day + start, 24 * (day + (end <= start)) + end)
        )

    assert shifts_by_driver
    for (_, contract), shifts in shifts_by_driver.items():
        assert len(shifts) <= roster.WEEKLY_SHIFT_LIMITS.get(
            contract, roster.DEFAULT_WEEKLY_SHIFT_LIMIT
        )
        assert len(shifts) == len({day for day, _, _ in shifts} & set(range(7)))
        assert all(
            curr[1] - prev[2] >= roster.MIN_REST_HOURS
            for prev, curr in pairwise(sorted(shifts))
        )


def test_roster_allocates_by_demand_rather_than_driver_history(spark):
    requests = (
        [("08", "Ward 0")] * 60 + [("14", "Ward 0")] * 60 + [("14", "Ward 1")] * 120
    )
    rows = (
        {
            "order_id": str(i),
            "sap_id": f"D{i % 40}",
            "create_time": f"2026-03-03 {hour}:00:00",
            "pickup_address": ward,
        }
        for i, (hour, ward) in enumerate(requests)
    )
    supply_data = {
        "shift_registration": [],
        "shift_data": [("EARLY", "", 6, 12), ("LATE", "", 12, 18)],
        "driver_info": [],
        "hex_code": [("h0", "Ward 0", "P", 0, 0), ("h1", "Ward 1", "P", 1, 0)],
    }
    orders_df = make_orders_df(spark, *rows)
    supply_dfs = (
        spark.createDataFrame(data, SCHEMAS[name]) for name, data in supply_data.items()
    )
    roster_df = roster.plan_shifts(
        orders_df, *supply_dfs, roster.get_next_week_start(orders_df)
    )
    assert_rows(
        roster_df.groupBy(F.day("shift_date"), "shift_code", "hex_id").count(),
        [(10, "EARLY", "h0", 10), (10, "LATE", "h0", 10), (10, "LATE", "h1", 20)],
    )
    assert_rows(
        roster_df.select("expected_requests", "planned_drivers").distinct(),
        [(60.0, 10), (180.0, 30)],
    )


def test_recovers_pricing_effects_confounded_by_trip_distance(spark):
    rng, orders, mapping = Random(5), [], []
    for i in range(12_000):
        hour = rng.randrange(24)
        discount_rate = rng.choice((0, 0.5))
        is_peak = hour in (8, 17)
        distance = rng.choice((3, 4) if is_peak else (1, 2, 3, 4))
        fare = round(
            10_000 * distance * (1.25 if is_peak else 1) * rng.uniform(0.97, 1.03)
        )
        orders.append(
            {
                "order_id": str(i),
                "create_time": f"{date(2026, 2, 2) + timedelta(rng.randrange(14))} {hour}:00:00",
                "dropoff_address": f"Ward {distance}",
                "status": (
                    "CANCELLED"
                    if rng.random() < 0.3 + 0.2 * is_peak - 0.4 * discount_rate
                    else "COMPLETED"
                ),
                "total_fee_display": fare,
            }
        )
        mapping.append({"order_id": str(i), "discount": int(fare * discount_rate)})

    results = pricing.estimate_pricing_effects(
        make_orders_df(spark, *orders), make_mapping_df(spark, *mapping)
    ).collect()
    effects = {(effect.lever, effect.outcome): effect for effect in results}
    assert {effect.peak_hours for effect in results} == {"8,17"}
    true_effects = {
        ("peak", "log_fare"): math.log(1.25),
        ("peak", "cancelled"): 0.2,
        ("discount_rate", "cancelled"): -0.4,
    }
    for key, expected in true_effects.items():
        assert (
            abs(effects[key].estimate - expected)
            < 3 * effects[key].std_error
            < abs(expected) / 3
        )


def test_recovers_elasticity_from_sparse_hourly_demand(spark):
    rng, orders = np.random.default_rng(1), []
    for day in (date(2025, 6, 2) + timedelta(offset) for offset in range(210)):
        price = rng.choice((0.8, 1, 1.25))
        for hour in np.repeat(range(24), rng.poisson(0.7 * price**-1.2, 24)):
            orders.append(
                {
                    "create_time": f"{day} {hour}:00:00",
                    "total_fee_display": round(10_000 * price),
                }
            )
    orders[0]["total_fee_display"], orders[1]["total_fee_display"] = 0, 10**9
    rows = (order | {"order_id": str(i)} for i, order in enumerate(orders))
    mapping_df = make_mapping_df(
        spark, *({"order_id": str(i), "discount": 0} for i in range(len(orders)))
    )

    effects_df = pricing.estimate_pricing_effects(
        make_orders_df(spark, *rows), mapping_df
    ).where("outcome = 'relative_requests'")
    effects = {effect.lever: effect for effect in effects_df.collect()}
    elasticity = effects["log_fare"]
    assert (elasticity.observations, elasticity.finding, elasticity.excluded_fares) == (
        210 * 24,
        "effect",
        2,
    )
    assert abs(elasticity.estimate + 1.2) < 3 * elasticity.std_error < 0.35
    assert effects["discount_rate"].finding == "not_identified"


def test_trial_recovers_effect_despite_busy_hour_selection_bias(spark):
    rng, rules, requests = np.random.default_rng(2), [], []
    for i in range(28 * 24 * 4):
        ward_hour = {
            "ward": f"Ward {i % 4}",
            "hour_start": at("2026-03-30") + timedelta(hours=i // 4),
        }
        is_busy = ward_hour["hour_start"].hour >= 12
        is_holdout = bool(rng.random() < 0.4)
        if is_busy:
            rules.append(
                ward_hour
                | {"rule_id": -i, "lever": "DISCOUNT", "percent": 50, "holdout": False}
            )
            rules.append(
                ward_hour
                | {
                    "rule_id": i,
                    "lever": "SURCHARGE",
                    "percent": 50,
                    "holdout": is_holdout,
                }
            )
        request_rate = (1 + i % 4) * (
            2 * (1 if is_holdout else 1.5**-0.8) if is_busy else 0.2
        )
        requests += [
            {"ward": ward_hour["ward"], "requested_at": ward_hour["hour_start"]}
        ] * rng.poisson(request_rate)
    requests = [request | {"request_id": i} for i, request in enumerate(requests)]
    tables = source_table("price_rules", rules), source_table(
        "trial_requests", requests + requests[:900]
    )

    (effect,) = (
        trial.estimate_trial_effects(*map(spark.createDataFrame, tables))
        .where("outcome = 'demand'")
        .collect()
    )
    assert (effect.lever, effect.hours_applied + effect.hours_withheld) == (
        "SURCHARGE",
        28 * 12 * 4,
    )
    assert abs(effect.change - (1.5**-0.8 - 1)) < 3 * effect.std_error < 0.08
    assert effect.elasticity == pytest.approx(-0.8, abs=0.2)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_trial_returns_one_row_per_rule_and_outcome(spark, request, tables):
    keys = [
        row[:3]
        for row in collect_tuples(
            jobs.price_trial_effects(spark, request.getfixturevalue(tables))
        )
    ]
    assert len(keys) == len(trial.OUTCOME_METRICS) * len({key[:2] for key in keys})


def test_next_week_start_handles_long_history_and_ignores_mistyped_year(spark):
    days = [date(2026, 3, 8) - timedelta(offset) for offset in range(3 * 365)] + [
        date(2062, 3, 8)
    ]
    assert roster.get_next_week_start(
        make_orders_df(spark, *({"create_time": f"{day} 08:00:00"} for day in days))
    ) == date(2026, 3, 9)
    assert (
        roster.get_next_week_start(make_orders_df(spark, {"create_time": ""})) is None
    )


def test_roster_reassigns_shift_on_rest_violation_and_lists_unplanned_drivers(spark):
    trips = [
        *[("D1", "03-02 20", "Ward 0")] * 3,
        ("D1", "03-03 04", "Ward 0"),
        ("", "03-03 04", "Ward 0"),
        (roster.SHARED_PROFILE_IDS[0], "03-03 20", "Ward 0"),
        ("D2", "01-05 20", "Elsewhere"),
        ("D3", "03-02 20", "Elsewhere"),
    ]
    rows = (
        {
            "order_id": str(i),
            "sap_id": driver,
            "create_time": f"2026-{hour}:00:00",
            "pickup_address": ward,
        }
        for i, (driver, hour, ward) in enumerate(trips)
    )
    supply_data = {
        "shift_registration": [],
        "shift_data": [("EARLY", "", 3, 11), ("LATE", "", 15, 23)],
        "driver_info": [],
        "hex_code": [("h0", "Ward 0", "P", 0, 0)],
    }
    supply_dfs = (
        spark.createDataFrame(data, SCHEMAS[name]) for name, data in supply_data.items()
    )
    roster_df = roster.plan_shifts(
        make_orders_df(spark, *rows), *supply_dfs, date(2026, 3, 9), active_weeks=1
    )
    unplanned = {
        roster.SHARED_PROFILE_IDS[0]: "shared_profile",
        "D2": "idle",
        "D3": "no_home_cell",
    }
    assert_rows(
        roster_df.select(
            "sap_id", "unplanned_reason", F.day("shift_date"), "shift_code"
        ),
        [
            ("D1", None, 9, "LATE"),
            ("D1", None, 10, "LATE"),
            *((*entry, None, None) for entry in unplanned.items()),
        ],
    )


def test_roster_is_empty_without_orders(spark, empty_dir):
    assert jobs.shift_allocation_plan(spark, empty_dir).isEmpty()
