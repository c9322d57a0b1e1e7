"""Streams over the order feed that deduplicate records and track each order's latest state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    date_trunc,
    expr,
    inline,
    lit,
    negative,
    positive,
    struct,
    to_date,
)

from fareline.concurrency import run_concurrently
from fareline.functions.statuses import is_cancelled, is_completed, is_open
from fareline.functions.times import parse_time, seconds_between
from fareline.ingest.conform import conform_to_layout
from fareline.ingest.feeds import EXPORT_ORDER, clean_feed, clean_records_with_order_id
from fareline.operators.days import collect_distinct_dates
from fareline.operators.dedupe import keep_last
from fareline.operators.unions import union_and_sum
from fareline.sources.keyed_tables import UpsertTable
from fareline.sources.layouts import ORDERS
from fareline.sources.warehouse import Warehouse
from fareline.streaming.base import TableStream
from fareline.workspace import stage


class DistinctOrders(TableStream):
    """Deduplicates cleaned order records across all exports."""

    name = "distinct_orders"
    feeds = ("order_feed",)
    stateful = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = self.home.table("records")

    def transform(self, feed: DataFrame) -> DataFrame:
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. `current_timestamp`
        # is constant within a micro-batch, so a record is new if its first and last batch times are equal.
        return (
            conform_to_layout(feed, ORDERS)
            .withColumn("batch_time", current_timestamp())
            .groupBy(ORDERS.columns)
            .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        if self.records.version().has_batch(batch_no):
            # Force evaluation, since Spark only commits a batch's state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.records.append_micro_batch(
                batch.filter("is_new").drop("is_new"), batch_no
            )

    def read(self) -> DataFrame:
        return self.records.read()


class OpenOrders(TableStream):
    """Tracks each order's latest state and lists the orders that are still open."""

    name = "order_states"
    feeds = ("order_feed",)
    stateful = True

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.states = UpsertTable(self.home.table("states"), "order_id", ["batch_no"])

    def transform(self, feed: DataFrame) -> DataFrame:
        # Records without an ID share one row, which is never listed but counts towards the feed's latest timestamp.
        return (
            clean_feed(feed, ORDERS)
            .groupBy("order_id")
            .agg(
                _latest_record_agg("status", "sap_id"),
                F.min("exported_at").alias("first_seen_at"),
            )
            .selectExpr(
                "order_id",
                "latest.status",
                "latest.sap_id",
                "first_seen_at",
                "latest.exported_at AS last_seen_at",
            )
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.states.merge(batch.withColumn("batch_no", lit(batch_no)))

    def read(self) -> DataFrame:
        """Return open orders with the seconds between their latest record and the feed's latest record."""
        open_orders = (
            self.states.read()
            .filter(is_open())
            .filter("order_id != ''")
            .drop("batch_no")
        )
        latest_export_time = (
            self.states.stored.read().agg(F.max("last_seen_at")).scalar()
        )
        return open_orders.withColumn(
            "silent_seconds", seconds_between("last_seen_at", latest_export_time)
        )


class HourlyGmv(TableStream):
    """Aggregates hourly requests, outcomes and GMV per service from each order's latest record.

    Each batch adds its orders' current contributions and retracts their previous ones. The contribution
    log is partitioned by date, and the streaming state tracks every date an order has had, so only those
    partitions are read.
    """

    name = "hourly_gmv"
    feeds = ("order_feed",)
    stateful = True
    keys = ("hour_start", "service_name")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.log = self.home.day_table("contributions", "order_date")
        self.hours = self.home.table("hours")

    def transform(self, feed: DataFrame) -> DataFrame:
        created_at = parse_time(col("create_time"))
        return (
            clean_records_with_order_id(feed, ORDERS)
            .withColumns(
                {
                    "hour_start": date_trunc("hour", created_at),
                    "order_date": to_date(created_at),
                }
            )
            .groupBy("order_id")
            .agg(
                _latest_record_agg(
                    "order_date", *self.keys, "status", "total_fee_display"
                ),
                # Wrap the date in a struct, since `collect_set` would otherwise drop nulls.
                collect_set(struct("order_date")).alias("days"),
            )
            .select("order_id", "latest.*", "days")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        # The next steps rely on adaptive query execution, which is disabled in a stateful stream's own session.
        updates = stage(
            batch.withColumn("batch_no", lit(batch_no)), read_with=self.spark
        )
        contributions = updates.drop("days")
        self.log.create(contributions.schema)
        tasks = {
            "log": lambda: self.log.append(contributions, batch_no).compact_days(),
            "hours": lambda: self._update_hours(updates, batch_no),
        }
        run_concurrently(self.spark, tasks)

    def read(self) -> DataFrame:
        return self.hours.read()

    def _update_hours(self, updates: DataFrame, batch_no: int) -> None:
        affected_dates = collect_distinct_dates(
            updates.select(inline("days")), "order_date"
        )
        history = self.log.read_days(affected_dates).filter(col("batch_no") < batch_no)
        superseded = keep_last(
            history.join(updates, "order_id", "semi"), ["order_id"], ["batch_no"]
        )

        contributions = [
            self._contribution(superseded, negative),
            self._contribution(updates, positive),
        ]
        if self.hours.exists():
            contributions.append(self.hours.read())
        self.hours.replace(
            union_and_sum(self.keys, *contributions).filter("requests > 0"), batch_no
        )

    def _contribution(
        self, orders: DataFrame, apply_sign: Callable[[Column], Column]
    ) -> DataFrame:
        return orders.select(
            *self.keys,
            apply_sign(lit(1)).alias("requests"),
            apply_sign(is_completed().cast("int")).alias("completed_trips"),
            apply_sign(is_cancelled().cast("int")).alias("cancelled_orders"),
            apply_sign(col("total_fee_display")).alias("gmv"),
        )


def _latest_record_agg(*columns: str) -> Column:
    return F.max(struct(*EXPORT_ORDER, *columns)).alias("latest")
