"""Tests for ingestion and incremental jobs: written output, untouched partitions, and idempotency."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from fareline.incremental import jobs as incremental
from fareline.incremental import rebuilds
from fareline.incremental.merges import MergedMapping, MergedOrders
from fareline.ingest import jobs as ingest
from fareline.ingest.feeds import append_by_export_date
from fareline.plans.daily_mart import daily_mart, prepare_mart_orders
from fareline.sources.declared import read_source
from fareline.sources.json_lines import read_json_lines, write_json_lines
from fareline.sources.layouts import MAPPING, ORDERS
from fareline.sources.tables import VersionedTable
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import (
    DEFAULT_MAPPING,
    DEFAULT_ORDER,
    make_feed_records,
    make_mapping_df,
    make_orders_df,
    write_tables,
)


def make_orders_created_on(*days: int) -> list[dict]:
    return [
        {"order_id": f"A{day}", "create_time": f"2026-03-{day} 08:00:00"}
        for day in days
    ]


def get_rewritten_partitions(
    table: VersionedTable, files_before: list[str]
) -> set[str]:
    changed_files = set(table.read().inputFiles()) ^ set(files_before)
    return {
        Path(path).parent.name.removeprefix("order_date=") for path in changed_files
    }


@pytest.mark.parametrize(
    "job",
    [
        ingest.append_order_feed,
        ingest.mapping_json_lines_load,
        incremental.upsert_orders,
        incremental.merge_staged_mapping,
        incremental.daily_mart_incremental,
        incremental.fact_date_backfill,
    ],
)
def test_job_is_idempotent(spark, warehouse, awkward_dir, job):
    first_run_df, second_run_df = (
        job(spark, awkward_dir, warehouse.folder).drop("change_type") for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)


def test_validation_cleans_valid_records_and_quarantines_invalid_records_unchanged(
    spark, warehouse, awkward_dir
):
    invalid_ids = list(
        {
            row[0]
            for row in collect_tuples(
                ingest.validate_order_feed(spark, awkward_dir, warehouse.folder)
            )
        }
    )
    feed_df = read_source(spark, awkward_dir, "order_feed")
    cleaned_df = ingest.clean_order_fields(spark, awkward_dir)
    release = warehouse.latest_release("validated_orders")
    quarantined_df = release.table("quarantined").read()
    assert_same_rows(
        quarantined_df.select(feed_df.columns),
        feed_df.filter(feed_df.record_id.isin(invalid_ids)),
    )
    expected_valid_df = cleaned_df.filter(
        ~cleaned_df.record_id.isin(invalid_ids)
    ).select(ORDERS.columns)
    assert_same_rows(release.table("sound").read(), expected_valid_df)


def test_json_lines_round_trip_preserves_values_and_rejects_malformed_records(
    spark, tmp_path
):
    mapping_df = make_mapping_df(
        spark,
        {"cancel_reason": '"a"\\\n\r\u2028🛵', "discount": "9" * 29 + ".000000001"},
        {},
    )
    output_dir = tmp_path / "shipment"
    write_json_lines(mapping_df, str(output_dir))
    assert_same_rows(
        read_json_lines(spark, str(output_dir), MAPPING.schema), mapping_df
    )

    # Add a deliberately malformed record.
    (output_dir / "damaged.json").write_text('{"discount": "ten"}\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json_lines(spark, str(output_dir), MAPPING.schema).collect()


def test_merge_moves_corrected_order_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    orders = MergedOrders(warehouse)
    orders.start_from(make_orders_df(spark, *make_orders_created_on(10, 10, 11, 11)))
    files_before = orders.table.read().inputFiles()
    corrected_order = {
        "order_id": " A10",
        "create_time": "2026-03-12 08:00:00",
        "exported_at": datetime(2026, 3, 13),
    }
    feed_records = make_feed_records(
        DEFAULT_ORDER,
        corrected_order,
        *make_orders_created_on(10, 14),
        {"order_id": "NA"},
    )
    changes_df = orders.merge(
        read_source(
            spark, write_tables(tmp_path, order_feed=feed_records), "order_feed"
        )
    )

    assert_rows(changes_df, [("A10", "updated"), ("A14", "inserted")])
    stored_df = orders.table.read().selectExpr("order_id", "day(order_date)")
    assert_rows(stored_df, [("A10", 12), ("A11", 11), ("A11", 11), ("A14", 14)])
    assert get_rewritten_partitions(orders.table, files_before) == {
        "2026-03-10",
        "2026-03-12",
        "2026-03-14",
    }


def test_change_type_reflects_only_latest_merge(spark, warehouse, tmp_path):
    orders = MergedOrders(warehouse)
    orders.start_from(make_orders_df(spark, *make_orders_created_on(10, 10, 11)))
    feed_df = read_source(
        spark,
        write_tables(
            tmp_path,
            order_feed=make_feed_records(
                DEFAULT_ORDER, *make_orders_created_on(10, 12)
            ),
        ),
        "order_feed",
    )
    for predicate, expected_change_types in (
        ("true", ["updated", "kept", "inserted"]),
        ("record_id = 2", ["kept", "kept", "updated"]),
        ("false", ["kept", "kept", "kept"]),
    ):
        orders.merge(feed_df.filter(predicate))
        result_df = MergedOrders(warehouse).read_marked()
        assert_rows(
            result_df.select("order_id", "change_type"),
            list(zip(["A10", "A11", "A12"], expected_change_types)),
        )
    assert orders.table.read().columns == [*ORDERS.columns, "order_date"]


def test_mapping_merge_handles_out_of_order_batches_and_preserves_non_blank_reason(
    spark, warehouse, tmp_path
):
    feed_records = make_feed_records(
        DEFAULT_MAPPING,
        {
            "cancel_reason": "late",
            "platform": "earlier",
            "exported_at": datetime(2026, 3, 10),
        },
        {
            "cancel_reason": "late",
            "platform": "Web",
            "exported_at": datetime(2026, 3, 11),
        },
        {"exported_at": datetime(2026, 3, 12)},
    )
    feed_df = read_source(
        spark, write_tables(tmp_path, mapping_feed=feed_records), "mapping_feed"
    )
    mapping = MergedMapping(warehouse)
    mapping.start_from(
        make_mapping_df(spark, {"cancel_reason": "late"}, {"order_id": "A2"})
    )
    merged_dates = [
        mapping.merge(feed_df.filter(feed_df.record_id == record_id))
        for record_id in (3, 2, 1, 2)
    ]
    assert merged_dates == [["2026-03-12"], ["2026-03-11"], ["2026-03-10"], []]
    assert_rows(
        mapping.read().select("order_id", "platform", "record_id"),
        [("A1", "Web", 2), ("A2", "iOS", None)],
    )


def test_refresh_recomputes_only_partitions_affected_by_new_orders_or_mapping(
    spark, warehouse
):
    orders_df = make_orders_df(spark, *make_orders_created_on(10, 11, 12))
    mapping_df = make_mapping_df(spark, {"order_id": "A10"})
    mart_table = warehouse.day_table("mart", "order_date").replace(
        daily_mart(orders_df, mapping_df)
    )
    files_before = mart_table.read().inputFiles()
    new_orders_df = make_orders_df(spark, *make_orders_created_on(12))
    new_mapping_df = make_mapping_df(spark, {"order_id": "A10"}, {})
    orders_df = orders_df.union(new_orders_df)
    mapping_df = mapping_df.union(new_mapping_df)

    refreshed_dates = rebuilds.refresh_mart(
        mart_table,
        prepare_mart_orders(orders_df),
        mapping_df,
        prepare_mart_orders(new_orders_df),
        new_mapping_df,
    )
    assert (
        set(map(str, refreshed_dates))
        == get_rewritten_partitions(mart_table, files_before)
        == {"2026-03-10", "2026-03-12"}
    )
    assert_same_rows(mart_table.read(), daily_mart(orders_df, mapping_df))


def test_backfill_rewrites_only_partitions_in_date_range(spark, warehouse):
    mapping_df = make_mapping_df(spark)
    fact_table = warehouse.day_table("fact", "order_date")
    fact_table.replace(
        rebuilds.build_dated_order_fact(
            make_orders_df(
                spark, *make_orders_created_on(10, 11, 12, 14), {"create_time": ""}
            ),
            mapping_df,
        )
    )
    files_before = fact_table.read().inputFiles()
    corrected_df = make_orders_df(
        spark,
        *(
            row | {"total_fee_display": "0.5"}
            for row in make_orders_created_on(10, 11, 13, 14)
        ),
    )

    rebuilds.backfill_fact(
        fact_table, corrected_df, mapping_df, date(2026, 3, 11), date(2026, 3, 13)
    )
    assert get_rewritten_partitions(fact_table, files_before) == {
        "2026-03-11",
        "2026-03-12",
        "2026-03-13",
    }
    assert_rows(
        fact_table.read().selectExpr("day(order_date)", "gmv_raw"),
        [(10, 100), (11, Decimal("0.5")), (13, Decimal("0.5")), (14, 100), (None, 100)],
    )
    with pytest.raises(ValueError, match="before it starts"):
        rebuilds.backfill_fact(
            fact_table, corrected_df, mapping_df, date(2026, 3, 13), date(2026, 3, 11)
        )


def test_compaction_returns_no_rows_for_empty_input(spark, empty_dir):
    assert incremental.compact_raw_orders(spark, empty_dir).isEmpty()
