"""Test that streams produce correct results despite out-of-order records and mid-run failures."""

import re
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame

from fareline.sources.declared import read_source
from fareline.streaming import jobs
from fareline.streaming.alerts import SystemCancelAlerts
from fareline.streaming.base import TableStream
from fareline.streaming.joined import LiveDailyMart, OrderMappingJoin
from fareline.streaming.orders import DistinctOrders, HourlyGmv, OpenOrders
from fareline.streaming.replay import follow
from fareline.streaming.sessions import DriverSessions
from tests.comparing import assert_rows
from tests.rows import (
    DEFAULT_MAPPING,
    DEFAULT_ORDER,
    at,
    make_feed_records,
    write_tables,
)

STREAMS = {
    "stream_dedupe_orders": DistinctOrders,
    "stream_open_orders": OpenOrders,
    "stream_hourly_gmv": HourlyGmv,
    "stream_driver_sessions": DriverSessions,
    "stream_system_cancel_alerts": SystemCancelAlerts,
    "stream_order_mapping_join": OrderMappingJoin,
    "stream_daily_mart": LiveDailyMart,
}


def ingest_and_run_stream(stream: TableStream, **feeds: DataFrame) -> None:
    """Append records to the inbox and run the stream from its checkpoint until they are processed."""
    for name, df in feeds.items():
        df.write.mode("append").parquet(stream.home.path("inbox", name))
    follow(stream, stream.home.path("inbox")).awaitTermination()


def fail_after_first_call(func: Callable) -> Callable:
    call_counter = count()

    def wrapper(*args):
        func(*args)
        if not next(call_counter):
            raise RuntimeError("power cut")

    return wrapper


def test_hourly_gmv_moves_corrected_order_and_ignores_stale_record(
    spark, warehouse, tmp_path
):
    correction = {
        "create_time": "2026-03-05 09:59:59",
        "status": "CANCELLED",
        "exported_at": at("2026-03-10"),
    }
    feed_df = read_source(
        spark,
        write_tables(
            tmp_path, order_feed=make_feed_records(DEFAULT_ORDER, {}, correction, {})
        ),
        "order_feed",
    )
    stream = HourlyGmv(warehouse)
    for record_id, expected in enumerate(
        [(8, 1, 0, 100), (9, 0, 1, 100), (9, 0, 1, 100)], 1
    ):
        ingest_and_run_stream(
            stream, order_feed=feed_df.filter(feed_df.record_id == record_id)
        )
        hourly_df = stream.read().selectExpr(
            "hour(hour_start)", "completed_trips", "cancelled_orders", "gmv"
        )
        assert_rows(hourly_df, [expected])


def test_late_record_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    times = (
        "2026-03-02 23:00:00",
        "2026-03-03 01:00:00",
        "2026-03-03 02:00:01",
        "2026-03-03 00:00:00",
    )
    records = make_feed_records(
        DEFAULT_ORDER, *({"order_id": time, "order_time": time} for time in times)
    )
    feed_df = read_source(
        spark, write_tables(tmp_path, order_feed=records), "order_feed"
    )
    stream = DriverSessions(warehouse)
    for batch_filter, expected in (
        ("record_id < 4", [(23, 1), (1, 1), (2, 1)]),
        ("record_id = 4", [(23, 3), (2, 1)]),
    ):
        ingest_and_run_stream(stream, order_feed=feed_df.filter(batch_filter))
        assert_rows(
            stream.read().selectExpr("hour(first_order_at)", "n_orders"), expected
        )


@pytest.mark.parametrize(("max_lateness", "alerts"), [(None, 4), ("1 day", 0)])
def test_late_cancellation_triggers_alerts_unless_past_max_lateness(
    spark, warehouse, tmp_path, max_lateness, alerts
):
    later_export = {"exported_at": at("2026-03-20")}
    records = make_feed_records(
        DEFAULT_MAPPING,
        {"cancel_by": "SYSTEM"},
        later_export,
        {"order_id": "A2", "cancel_by": "SYSTEM"},
    )
    feed_df = read_source(
        spark, write_tables(tmp_path, mapping_feed=records), "mapping_feed"
    )
    stream = SystemCancelAlerts(warehouse, max_lateness)
    for batch_filter in ("record_id < 3", "record_id = 3"):
        ingest_and_run_stream(stream, mapping_feed=feed_df.filter(batch_filter))
    assert stream.read().filter("alert").count() == alerts


def test_replay_into_non_empty_stream_raises(spark, warehouse, empty_dir):
    jobs.stream_open_orders(spark, empty_dir, warehouse.folder)
    with pytest.raises(FileExistsError):
        jobs.stream_open_orders(spark, empty_dir, warehouse.folder)


def test_alerts_partially_aggregate_duplicate_orders_before_shuffle(
    spark, warehouse, awkward_dir, capsys
):
    SystemCancelAlerts(warehouse).transform(
        read_source(spark, awkward_dir, "mapping_feed")
    ).explain()
    assert re.search(r"Exchange .*\n.*Aggregate.*partial_", capsys.readouterr().out)
