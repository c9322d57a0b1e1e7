"""Streams that join the order and mapping feeds, where a mapping record may arrive long before or after its order.

Spark's stream-stream outer join requires a watermark, so it drops late records and never emits the final
unmatched ones. These streams log both sides instead and recompute the date partitions affected by each batch.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from fareline.concurrency import run_concurrently
from fareline.functions.times import is_in_dates
from fareline.ingest.feeds import to_raw_orders, clean_feed, clean_records_with_order_id
from fareline.operators.days import collect_distinct_dates
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import band_join
from fareline.operators.unions import union_all
from fareline.plans.daily_mart import (
    CUSTOMER_COLUMNS,
    prepare_mart_orders,
    aggregate_daily_metrics,
)
from fareline.sources.layouts import MAPPING, ORDERS
from fareline.sources.tables import VersionedTable
from fareline.sources.warehouse import Warehouse
from fareline.streaming.base import TableStream, multiplex_streams, demultiplex_batch
from fareline.workspace import stage

ONE_DAY = timedelta(days=1)


class OrderMappingJoin(TableStream):
    """Left-joins each order record to its mapping records exported within one day of it."""

    name = "order_mapping_join"
    feeds = ("order_feed", "mapping_feed")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.orders = self.home.day_table("orders", "export_date")
        self.mapping = self.home.day_table("mapping", "export_date")
        self.joined = self.home.day_table("joined", "export_date")

    def transform(self, order_feed: DataFrame, mapping_feed: DataFrame) -> DataFrame:
        common_columns = ("order_id", "exported_at", "date(exported_at) AS export_date")
        return multiplex_streams(
            orders=clean_records_with_order_id(order_feed, ORDERS).selectExpr(
                "record_id AS order_record_id",
                *common_columns,
                "status",
                "total_fee_display"
            ),
            mapping=clean_records_with_order_id(mapping_feed, MAPPING).selectExpr(
                "record_id AS mapping_record_id",
                *common_columns,
                "platform",
                "customer_phone_number",
                "cancel_reason"
            ),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        new_orders, new_mapping = _append_to_feed_logs(
            batch, batch_no, self.orders, self.mapping
        )
        affected_dates = collect_distinct_dates(
            new_orders, "export_date"
        ) | _expand_to_adjacent_days(collect_distinct_dates(new_mapping, "export_date"))
        orders = self.orders.read_days(affected_dates)
        mapping = self.mapping.read_days(_expand_to_adjacent_days(affected_dates))
        joined = _join_mapping_within_one_day(
            orders, mapping.drop("export_date")
        ).select(
            "order_record_id",
            "mapping_record_id",
            "order_id",
            "status",
            "total_fee_display",
            "platform",
            "customer_phone_number",
            "cancel_reason",
            "export_date",
        )
        self.joined.replace_days(joined, affected_dates)
        self.orders.compact_days()
        self.mapping.compact_days()

    def read(self) -> DataFrame:
        return self.joined.read().drop("export_date")


class LiveDailyMart(TableStream):
    """Maintains the daily mart over all records received, treating each as one raw row.

    The streaming state tracks each order's order dates and mapping export dates, which determine the partitions a
    batch recomputes. The small index table `reach` maps each order date to the mapping partitions with its customers.
    """

    name = "live_daily_mart"
    feeds = ("order_feed", "mapping_feed")
    stateful = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.orders = self.home.day_table("orders", "order_date")
        self.mapping = self.home.day_table("mapping", "export_date")
        self.reach = self.home.table("reach")
        self.mart = self.home.day_table("mart", "order_date", small_days=True)

    def transform(self, order_feed: DataFrame, mapping_feed: DataFrame) -> DataFrame:
        orders = prepare_mart_orders(to_raw_orders(order_feed))
        mapping = clean_feed(mapping_feed, MAPPING).selectExpr(
            *CUSTOMER_COLUMNS, "date(exported_at) AS export_date"
        )
        # Wrap the date in a struct so `collect_set` keeps the null from an unparseable create time.
        records = union_all(
            [orders.selectExpr("order_id", "struct(order_date) AS day"), mapping]
        )
        dates_by_order = records.groupBy("order_id").agg(
            collect_set("day").alias("days"),
            collect_set("export_date").alias("export_dates"),
        )
        return multiplex_streams(
            orders=orders,
            mapping=mapping,
            places=dates_by_order.filter("size(days) > 0").drop("order_id"),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch = stage(batch, self.spark)
        _append_to_feed_logs(batch, batch_no, self.orders, self.mapping)
        date_pairs = (
            demultiplex_batch(batch, "places")
            .selectExpr("inline(days)", "export_dates")
            .distinct()
        )
        date_pairs = date_pairs.selectExpr(
            "order_date", "explode_outer(export_dates) AS export_date"
        )
        partition_index = self.reach.replace(
            self.reach.create(date_pairs.schema).read().union(date_pairs).distinct()
        ).read()

        affected_dates = collect_distinct_dates(date_pairs, "order_date")
        orders = self.orders.read_days(affected_dates)
        mapping = self.mapping.read_days(
            collect_distinct_dates(
                partition_index.filter(is_in_dates(col("order_date"), affected_dates)),
                "export_date",
            )
        )
        self.mart.replace_days(aggregate_daily_metrics(orders, mapping), affected_dates)
        self.reach.remove_replaced()
        self.orders.compact_days()
        self.mapping.compact_days()

    def read(self) -> DataFrame:
        return self.mart.read()


def _join_mapping_within_one_day(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    if not find_hot_keys(mapping, "order_id"):
        return band_join(orders, mapping, "order_id", "exported_at", ONE_DAY, "left")
    # Spark can split skewed partitions on the right side of an inner join, but not of a left join.
    matched = band_join(orders, mapping, "order_id", "exported_at", ONE_DAY)
    return union_all(
        [
            matched,
            orders.join(
                matched.select("order_record_id").distinct(), "order_record_id", "anti"
            ),
        ]
    )


def _append_to_feed_logs(
    batch: DataFrame,
    batch_no: int,
    order_log: VersionedTable,
    mapping_log: VersionedTable,
) -> tuple[DataFrame, DataFrame]:
    new_orders = demultiplex_batch(batch, "orders")
    new_mapping = demultiplex_batch(batch, "mapping")
    run_concurrently(
        batch.sparkSession,
        {
            "orders": lambda: order_log.append(new_orders, batch_no),
            "mapping": lambda: mapping_log.append(new_mapping, batch_no),
        },
    )
    return new_orders, new_mapping


def _expand_to_adjacent_days(days: Collection[date]) -> set[date]:
    return {day + offset * ONE_DAY for day in days for offset in (-1, 0, 1)}
