"""Check that the scans, shuffles and joins in physical plans scale to large tables."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from fareline.catalog import get_all_jobs
from fareline.incremental.rebuilds import filter_by_create_date
from fareline.operators.checks import (
    ColumnTest,
    not_null_violations,
    run_tests,
    unique_violations,
)
from fareline.operators.hot_keys import find_hot_keys
from fareline.plans.daily_mart import daily_mart
from fareline.plans.fact import deduped_order_fact, order_fact
from fareline.plans.staging import filter_region_orders
from fareline.session import temporary_settings
from fareline.sources.declared import read_prunable_orders, raw_mapping, raw_orders
from fareline.sources.layouts import ORDERS
from tests.comparing import assert_rows
from tests.rows import make_orders_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_order_fields", 0),
        ("stg_orders", 0),
        ("csv_header_audit", 0),
        ("stg_mapping", 1),
        ("dedupe_orders_keep_first", 1),
        ("dedupe_mapping_rows", 1),
        ("unmatched_order_ids", 1),
        ("format_amount_labels", 1),
        ("revenue_rollup", 2),
    ],
)
def test_jobs_avoid_python_udfs_and_aggregate_before_each_shuffle(
    spark, small_dir, plan_of, name, shuffles
):
    operators = parse_operators(plan_of(get_all_jobs()[name](spark, small_dir)))
    shuffle_inputs = [
        operators[i - 1] for i, op in enumerate(operators) if op == "Exchange"
    ]
    assert len(shuffle_inputs) == shuffles and all(
        op.endswith("Aggregate") for op in shuffle_inputs
    )
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


@pytest.mark.parametrize("fact", [order_fact, deduped_order_fact])
def test_fact_shuffles_each_table_once_without_forced_broadcast(
    spark, small_dir, plan_of, fact
):
    operators = parse_operators(
        plan_of(fact(raw_orders(spark, small_dir), raw_mapping(spark, small_dir)))
    )
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("BroadcastExchange"),
    ) == (2, 2, 0)


def test_mart_prunes_columns_and_avoids_expand(spark, small_dir, plan_of):
    plan = plan_of(
        daily_mart(raw_orders(spark, small_dir), raw_mapping(spark, small_dir))
    )
    required_columns = "order_id sap_id status service_name create_time pickup_city total_fee_display customer_phone_number"
    assert get_scanned_columns(plan) == set(required_columns.split())
    assert not {"Expand", "BroadcastExchange"} & set(parse_operators(plan))


def test_mart_shuffles_mapping_once_for_count_and_join(spark, small_dir, plan_of):
    plan = plan_of(
        daily_mart(raw_orders(spark, small_dir), raw_mapping(spark, small_dir))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert sum("customer_phone_number" in columns for columns in shuffle_inputs) == 1


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_kpis_aggregate_before_expanding_to_rollup_levels(
    spark, request, plan_of, tables
):
    plan = plan_of(
        get_all_jobs()["kpi_by_hour_and_province"](
            spark, request.getfixturevalue(tables)
        )
    )
    level_shuffles = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "level#" in columns
    ]
    assert level_shuffles and not [
        columns
        for columns in level_shuffles
        if re.search("_member|customer_phone_number", columns)
    ]


def test_top_routes_pushes_down_filter_and_window_limit(spark, small_dir, plan_of):
    plan = plan_of(get_all_jobs()["top_routes"](spark, small_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(status,COMPLETED\)", plan)
    assert parse_operators(plan).count("WindowGroupLimit") == 2


def test_timestamp_filter_does_not_repeat_parsing(spark, small_dir, plan_of):
    plan = plan_of(get_all_jobs()["driver_utilisation"](spark, small_dir))
    assert plan.count("RLIKE(order_time") == plan.count("RLIKE(completed_time") == 1
    assert re.search(r"PushedFilters: .*EqualTo\(status,COMPLETED\)", plan)


def test_date_filter_prunes_partitions(spark, warehouse, plan_of):
    table = warehouse.day_table("days", "day").replace(
        spark.sql("SELECT DATE '2026-03-02' AS day, 1 AS id")
    )
    assert re.search(
        r"PartitionFilters: .*= 2026-03-02",
        plan_of(table.read().where("day = '2026-03-02'")),
    )


def test_mart_scans_each_table_once(spark, small_dir, plan_of):
    operators = parse_operators(
        plan_of(daily_mart(raw_orders(spark, small_dir), raw_mapping(spark, small_dir)))
    )
    assert operators.count("Scan") == 2 and operators.count("Exchange") <= 5


def test_column_tests_scan_model_once_and_match_individual_violation_counts(
    spark, awkward_dir, plan_of
):
    orders_df = raw_orders(spark, awkward_dir)
    checks = {"unique": unique_violations, "not_null": not_null_violations}
    columns = ("order_id", "pickup_city")
    results_df = run_tests(
        {"orders": orders_df},
        [ColumnTest("orders", column, tuple(checks)) for column in columns],
    )
    assert parse_operators(plan_of(results_df)).count("Scan") == 1
    expected = [
        (column, test, checks[test](orders_df, column).count())
        for column in columns
        for test in checks
    ]
    assert_rows(results_df.select("column_name", "test", "failures"), expected)


def test_order_reads_prune_region_and_date_partitions(spark, warehouse, plan_of):
    orders_df = make_orders_df(
        spark,
        {},
        {"pickup_city": None},
        {"create_time": "2026-03-05 08:00:00", "pickup_city": "Huế"},
    )
    warehouse.table(ORDERS.table).replace(orders_df)
    stored_df = read_prunable_orders(spark, warehouse.folder)
    date_filtered_df = filter_by_create_date(
        stored_df, date(2026, 3, 3), date(2026, 3, 9)
    )
    for df, column in (
        (filter_region_orders(stored_df), "in_region"),
        (date_filtered_df, "order_date"),
    ):
        assert (
            re.search(rf"PartitionFilters: .*{column}", plan_of(df)) and df.count() == 1
        )


def test_reorganise_compacts_small_files_without_shuffle(
    spark, warehouse, plan_of, monkeypatch
):
    orders_df = make_orders_df(spark, {}, {"create_time": "", "pickup_city": None})
    table = warehouse.table(ORDERS.table).append(orders_df).append(orders_df)
    monkeypatch.setattr(table, "_save", save_spy := Mock(wraps=table._save))
    assert len(table.reorganise().read().inputFiles()) == 2
    assert "Exchange" not in parse_operators(plan_of(save_spy.call_args.args[0]._df))


def test_upserted_orders_are_flagged_without_join(spark, small_dir, plan_of):
    operators = parse_operators(
        plan_of(get_all_jobs()["upsert_orders"](spark, small_dir))
    )
    assert operators.count("Scan") == 1 and not [
        op for op in operators if re.search("Exchange|Join", op)
    ]


def test_detects_hot_key_at_20x_mean_partition_size_with_many_partitions(spark):
    keys_df = spark.range(3_000_000, numPartitions=2).selectExpr(
        "if(id % 10000 = 0, -1, id) AS key"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200000"}):
        assert list(find_hot_keys(keys_df, "key")) == [-1]
