"""End-to-end CLI tests, from synthetic exports in landing directories to a published mart."""

import pytest

from fareline.catalog import get_all_jobs
from fareline.cli import main
from fareline.plans.publishing import open_published
from fareline.sources import files
from fareline.sources.declared import read_source
from tests.comparing import assert_rows, assert_same_rows
from tests.rows import DEFAULT_ORDER, make_feed_records, write_exports, write_tables

EXPORTS = {
    "raw_orders/week.csv": [
        "Order ID,Status,Pickup City,Create Time,Total Fee Display",
        'A1,COMPLETED,Đà Nẵng,2026-03-02 08:00:00,"24,000"',
        "A2,CANCELLED,Quảng Nam,2026-03-02 09:00:00",
    ],
    "raw_mapping/week.csv": ["Order ID,Platform", "A1,iOS"],
}


@pytest.fixture
def folders(warehouse, tmp_path) -> list[str]:
    return [
        "--exports",
        write_exports(tmp_path / "exports", EXPORTS),
        "--warehouse",
        warehouse.folder,
    ]


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == get_all_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_models_are_published_only_if_required_tests_pass(spark, warehouse, folders):
    spark.sql("CREATE DATABASE marts")
    build_args = [
        "build",
        "--warehouse",
        warehouse.folder,
        "--publish",
        "marts",
        "--require",
    ]
    assert main(["load", *folders]) == 0
    assert main([*build_args, "fact_orders"]) == 1
    assert not spark.catalog.tableExists("marts.daily_mart")
    assert main([*build_args, "daily_mart"]) == 0
    assert_rows(
        spark.sql("SELECT total_requests, total_gmv FROM marts.daily_mart"),
        [(2, 24_000)],
    )

    dashboard_session = spark.newSession()
    open_published(dashboard_session, warehouse.folder)
    for view in ("stg_orders", "stg_mapping"):
        assert_same_rows(dashboard_session.table(view), spark.table(view))
        assert_same_rows(dashboard_session.table(f"marts.{view}"), spark.table(view))


def test_compaction_leaves_replaced_folder_for_cleanup(warehouse, folders, capsys):
    assert (
        main(["load", *folders])
        == main(["compact", "--warehouse", warehouse.folder])
        == 0
    )
    capsys.readouterr()
    main(["unused", "--warehouse", warehouse.folder])
    assert (
        capsys.readouterr().out.split()
        == warehouse.table("raw_orders_all").unused_folders()
        != []
    )


def test_compacted_micro_batch_folders_are_listed_as_unused(spark, warehouse, capsys):
    files.make_folder(spark, warehouse.path("stream", "checkpoint"))
    table = warehouse.table("stream/records")
    for batch_id in range(2):
        table.append_micro_batch(spark.range(1), batch_id, fan_in=2)
    main(["unused", "--warehouse", warehouse.folder])
    assert capsys.readouterr().out.split() == table.unused_folders() != []


def test_job_runs_on_refreshed_warehouse_with_job_specific_options(
    spark, warehouse, folders, tmp_path
):
    output_path = str(tmp_path / "result")
    assert main(["refresh", *folders]) == 0
    main(
        [
            "run",
            "hourly_demand_forecast",
            "--data",
            warehouse.folder,
            "--first-day",
            "2026-03-09",
            "--save",
            output_path,
        ]
    )
    assert_rows(
        spark.read.parquet(output_path)
        .filter("forecast > 0")
        .selectExpr("hour(hour_start)"),
        [(8,), (9,)],
    )


def test_load_fails_and_reports_malformed_file(folders, tmp_path, capsys):
    write_exports(
        tmp_path / "exports", {"raw_orders/damaged.csv": ["Order ID", "A3,surplus"]}
    )
    assert main(["load", *folders, "--target", "raw_orders_all"]) == 1
    assert "damaged.csv (surplus fields): A3,surplus" in capsys.readouterr().err


def test_archived_exports_can_be_audited(warehouse, folders, capsys):
    assert main(["archive", *folders]) == 0
    assert main(["run", "csv_record_quarantine", "--data", warehouse.folder]) == 0
    assert "short" in capsys.readouterr().out


def test_watch_loads_available_files_and_exits(warehouse, folders):
    assert main(["watch", *folders, "--target", "raw_mapping_all"]) == 0
    loaded_df = warehouse.table("raw_mapping_load/records").read()
    assert_rows(
        loaded_df.select("file_path", "order_id"), [("raw_mapping/week.csv", "A1")]
    )


def test_follow_streams_inbox_into_table(spark, warehouse, tmp_path):
    records = read_source(
        spark,
        write_tables(tmp_path, order_feed=make_feed_records(DEFAULT_ORDER, {}, {})),
        "order_feed",
    )
    records.write.parquet(str(tmp_path / "inbox" / "order_feed"))
    assert (
        main(
            [
                "follow",
                "distinct_orders",
                "--inbox",
                str(tmp_path / "inbox"),
                "--warehouse",
                warehouse.folder,
            ]
        )
        == 0
    )
    assert_rows(
        warehouse.table("distinct_orders/records").read().select("order_id"), [("A1",)]
    )
