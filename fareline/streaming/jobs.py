"""Jobs that replay the feeds stored in `data_dir` through a stream and write its tables to `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.warehouse import Warehouse
from fareline.streaming.alerts import SystemCancelAlerts
from fareline.streaming.joined import LiveDailyMart, OrderMappingJoin
from fareline.streaming.orders import DistinctOrders, HourlyGmv, OpenOrders
from fareline.streaming.replay import replay
from fareline.streaming.sessions import DriverSessions

FEED_STREAMS = (
    DistinctOrders,
    OpenOrders,
    HourlyGmv,
    OrderMappingJoin,
    LiveDailyMart,
    SystemCancelAlerts,
    DriverSessions,
)


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cleaned order records across all exports."""
    return replay(DistinctOrders(Warehouse(spark, output_dir)), data_dir)


def stream_open_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each order's latest state and list open orders with the time since their last record."""
    return replay(OpenOrders(Warehouse(spark, output_dir)), data_dir)


def stream_hourly_gmv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly metrics per service, with corrections replacing an order's previous contribution."""
    return replay(HourlyGmv(Warehouse(spark, output_dir)), data_dir)


def stream_order_mapping_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich order records with customer and cancellation details as both feeds arrive."""
    return replay(OrderMappingJoin(Warehouse(spark, output_dir)), data_dir)


def stream_daily_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the region's daily mart as order and mapping exports arrive."""
    return replay(LiveDailyMart(Warehouse(spark, output_dir)), data_dir)


def stream_system_cancel_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag one-hour sliding windows in which the system cancels at least two orders and at least 10% of all orders."""
    return replay(SystemCancelAlerts(Warehouse(spark, output_dir)), data_dir)


def stream_driver_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each driver's orders with a one-hour inactivity gap."""
    return replay(DriverSessions(Warehouse(spark, output_dir)), data_dir)
