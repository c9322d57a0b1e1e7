"""Tests for the staging, fact, mart and star schema models against manually computed results."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, lit, pmod, right, sequence, xxhash64

from fareline.functions.places import REGION_NAME
from fareline.operators import hot_keys
from fareline.operators.checks import run_tests
from fareline.plans.daily_mart import daily_mart, build_deduped_daily_mart
from fareline.plans.fact import deduped_order_fact, order_fact
from fareline.plans.project import MODEL_TESTS, build_models, describe_models
from fareline.plans.staging import staged_mapping
from fareline.plans.star_schema import ReferentialIntegrityError, validate_foreign_keys
from fareline.sources.layouts import MAPPING, ORDERS
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import make_mapping_df, make_orders_df


def test_staged_mapping_keeps_row_with_max_cancel_reason(spark):
    mapping = make_mapping_df(
        spark, {}, {"cancel_reason": "B", "platform": "Android"}, {"cancel_reason": "A"}
    )
    assert_rows(
        staged_mapping(mapping), [("A1", "Android", "0001", 10, 0, "B", "", "", 1)]
    )


def test_order_fact_keeps_unmatched_orders_and_fans_out_unless_deduped(spark):
    out_of_region = [
        {"order_id": "A3", "pickup_city": city} for city in ("Huế", "Da Nang", "", None)
    ]
    orders = make_orders_df(
        spark,
        {},
        {},
        {"order_id": ""},
        {"order_id": "A2", "pickup_city": "QUẢNG NAM"},
        *out_of_region,
    )
    mapping = make_mapping_df(
        spark,
        {},
        {"platform": "Web"},
        {"order_id": "", "platform": "Hotline"},
        {"order_id": "A3"},
    )
    expected_deduped = [("A1", "iOS"), ("A1", "iOS"), ("", "Hotline"), ("A2", None)]
    fact_df = order_fact(orders, mapping)
    assert_rows(
        fact_df.select("order_id", "platform"), expected_deduped + [("A1", "Web")] * 2
    )
    assert_rows(fact_df.select("pickup_city").distinct(), [(REGION_NAME,)])
    assert_rows(
        deduped_order_fact(orders, mapping).select("order_id", "platform"),
        expected_deduped,
    )


def test_daily_mart_matches_expected_metrics(spark):
    orders = make_orders_df(
        spark,
        {},
        {"order_id": "A2"},
        {"order_id": "A3", "sap_id": ""},
        {
            "order_id": "A4",
            "status": "CANCELLED",
            "sap_id": "D2",
            "total_fee_display": "7",
        },
        {"order_id": "A5", "status": "completed", "create_time": "2026-02-30 08:00:00"},
    )
    mapping = make_mapping_df(
        spark,
        {},
        {},
        {"customer_phone_number": ""},
        {"order_id": "A4", "customer_phone_number": "9"},
    )
    dated_row_prefix = (date(2026, 3, 2), REGION_NAME, "Bike", 4, 3, 0.75, 0.25)
    null_date_row = (None, REGION_NAME, "Bike", 1, 0, 0.0, 0.0, 0, 100, None, None)
    assert_rows(
        daily_mart(orders, mapping),
        [(*dated_row_prefix, 2, 507, 1.5, Decimal("166.666666667")), null_date_row],
    )
    assert_rows(
        build_deduped_daily_mart(orders, mapping),
        [(*dated_row_prefix, 1, 307, 1.5, 100), null_date_row],
    )


def test_daily_mart_counts_order_with_multiple_statuses_and_customers_once(spark):
    orders = make_orders_df(
        spark,
        {},
        {"status": "CANCELLED", "total_fee_display": "7"},
        {"order_id": None, "sap_id": "A1"},
    )
    mart_df = daily_mart(
        orders, make_mapping_df(spark, {}, {"customer_phone_number": "0002"})
    )
    assert_rows(
        mart_df,
        [(date(2026, 3, 2), REGION_NAME, "Bike", 1, 1, 1.0, 1.0, 2, 314, 0.5, 300)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_daily_mart_avoids_join_explosion_when_key_is_hot_in_both_tables(spark):
    ids = explode(sequence(lit(100_000), lit(199_999)).cast("array<string>"))
    orders = (
        make_orders_df(spark, {})
        .withColumn("sap_id", ids)
        .withColumn("service_name", right("sap_id", lit(4)))
    )
    mapping = make_mapping_df(spark, {}).withColumn("customer_phone_number", ids)
    metrics_df = (
        daily_mart(orders, mapping)
        .groupBy("total_requests", "unique_completed_requests", "total_gmv")
        .count()
    )
    assert_rows(metrics_df, [(1, 100_000, 100 * 10 * 100_000, 10_000)])


def test_rebuild_overwrites_all_models(spark, warehouse):
    build_models(
        warehouse,
        {
            ORDERS.table: make_orders_df(spark, *[{}] * 5),
            MAPPING.table: make_mapping_df(spark),
        },
    )
    models = build_models(
        warehouse,
        {
            ORDERS.table: make_orders_df(spark, {}),
            MAPPING.table: make_mapping_df(spark, {}, {}),
        },
    )
    assert_rows(
        describe_models(spark),
        [
            ("stg_orders", "view", 1, 16),
            ("stg_mapping", "view", 1, 9),
            ("fact_orders", "table", 2, 22),
            ("daily_mart", "table", 1, 11),
            ("starter_first", "table", 2, 1),
            ("starter_second", "view", 1, 1),
        ],
    )
    failures_df = run_tests(models, MODEL_TESTS).filter("NOT passed").drop("passed")
    assert_rows(
        failures_df,
        [
            ("starter_first", "id", "not_null", 1),
            ("fact_orders", "order_id", "unique", 1),
        ],
    )


@pytest.fixture
def rows_sketched(monkeypatch):
    monkeypatch.setattr(
        hot_keys, "frequent_values", sketch_spy := Mock(wraps=hot_keys.frequent_values)
    )
    return lambda: [call.args[0].count() for call in sketch_spy.call_args_list]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("blank_ids", [0, 40])
def test_build_models_computes_hot_key_sketch_once(
    spark, warehouse, rows_sketched, blank_ids
):
    orders = make_orders_df(
        spark,
        {},
        {},
        {"order_id": ""},
        {"order_id": None},
        {"order_id": "A2", "create_time": None},
    )
    blank_id_rows = [
        {"order_id": "", "customer_phone_number": str(i % 7)} for i in range(blank_ids)
    ]
    mapping = make_mapping_df(
        spark,
        {},
        {},
        {"order_id": None},
        {"customer_phone_number": None},
        *blank_id_rows,
    )
    models = build_models(warehouse, {ORDERS.table: orders, MAPPING.table: mapping})
    assert rows_sketched() == [4 + blank_ids]
    assert_same_rows(models["fact_orders"], order_fact(orders, mapping))
    assert_same_rows(models["daily_mart"], daily_mart(orders, mapping))


def collision_prone_hash(attempt, member):
    return pmod(xxhash64(attempt, member), lit(16))


@pytest.mark.parametrize("members", [[(2, "Web")], [(1, "iOS"), (1, "Web")]])
def test_validate_foreign_keys_rejects_missing_or_duplicate_dimension_keys(
    spark, members
):
    fact_df = spark.sql("SELECT 1L AS platform_key, 5 AS gmv_raw")
    with pytest.raises(ReferentialIntegrityError, match="platform key 1"):
        validate_foreign_keys(
            fact_df,
            {"platform": spark.createDataFrame(members, ["member_key", "member"])},
        )
