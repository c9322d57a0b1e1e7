"""Builds drivers' working sessions from the orders assigned to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    to_date,
)

from fareline.concurrency import run_concurrently
from fareline.functions.statuses import is_completed
from fareline.functions.times import parse_time
from fareline.ingest.conform import conform_to_layout
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.days import collect_distinct_dates
from fareline.operators.sessions import sessionize_intervals, with_sessions
from fareline.sources.layouts import ORDERS
from fareline.sources.warehouse import Warehouse
from fareline.streaming.base import TableStream, multiplex_streams, demultiplex_batch
from fareline.workspace import stage

DRIVER_ORDER_KEYS = ["sap_id", "order_id"]


class DriverSessions(TableStream):
    """Produces one row per driver session, where a gap of more than `gap_seconds` between orders starts a new one.

    Spark's session windows need a watermark and cannot count distinct orders. Instead, sessions are split at midnight
    on write and merged on read, so a batch recomputes only the affected dates, even if a session never ends.
    The streaming state tracks each order's dates. Multi-day orders are marked in `rovers` and stored as separate
    rows, so that a session spanning those dates counts each order once.
    """

    name = "driver_sessions"
    feeds = ("order_feed",)
    stateful = True

    def __init__(self, warehouse: Warehouse, gap_seconds: int = 3600):
        super().__init__(warehouse)
        self.gap_seconds = gap_seconds
        self.assignments = self.home.day_table("assignments", "order_date")
        self.rovers = self.home.day_table("rovers", "order_date")
        self.sessions = self.home.day_table("sessions", "order_date")

    def transform(self, feed: DataFrame) -> DataFrame:
        ordered_at = parse_time(col("order_time")).alias("ordered_at")
        assignments = conform_to_layout(feed, ORDERS).select(
            *DRIVER_ORDER_KEYS, ordered_at, is_completed().alias("completed")
        )
        assignments = (
            with_pushdown_barrier(assignments, "sap_id", "ordered_at")
            .filter("sap_id != '' AND ordered_at IS NOT NULL")
            .withColumn("order_date", to_date("ordered_at"))
        )
        order_days = assignments.groupBy(DRIVER_ORDER_KEYS).agg(
            collect_set("order_date").alias("days")
        )
        return multiplex_streams(
            assignments=assignments, order_days=order_days.filter("size(days) > 1")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch = stage(batch, self.spark)
        new_assignments = demultiplex_batch(batch, "assignments")
        multi_day_orders = stage(
            _find_unmarked_multi_day_orders(
                new_assignments, demultiplex_batch(batch, "order_days")
            )
        )
        tasks = {
            "assignments": lambda: self.assignments.append(
                new_assignments, batch_no
            ).compact_days(),
            "rovers": lambda: self.rovers.append(
                multi_day_orders, batch_no
            ).compact_days(),
            "days": lambda: collect_distinct_dates(
                new_assignments.select(multi_day_orders.columns).union(
                    multi_day_orders
                ),
                "order_date",
            ),
        }
        affected_dates = run_concurrently(self.spark, tasks)["days"]
        self.sessions.replace_days(
            self._by_day(
                self.assignments.read_days(affected_dates),
                self.rovers.read_days(affected_dates),
            ),
            affected_dates,
        )

    def read(self) -> DataFrame:
        daily_sessions = self.sessions.read()
        intervals = daily_sessions.groupBy("sap_id", "first_order_at").agg(
            F.max("last_order_at").alias("last_order_at")
        )
        session_starts = sessionize_intervals(
            intervals, ["sap_id"], "first_order_at", "last_order_at", self.gap_seconds
        )
        count_columns = ("n_orders", "completed_trips")
        return (
            daily_sessions.join(
                session_starts.drop("last_order_at"), ["sap_id", "first_order_at"]
            )
            .groupBy("sap_id", col("session_start").alias("first_order_at"), "rover_id")
            .agg(
                F.max("last_order_at").alias("last_order_at"),
                *(
                    expr(f"if(rover_id IS NULL, sum({name}), max({name})) AS {name}")
                    for name in count_columns
                ),
            )
            .groupBy("sap_id", "first_order_at")
            .agg(
                F.max("last_order_at").alias("last_order_at"),
                *(F.sum(name).alias(name) for name in count_columns),
            )
        )

    def _by_day(self, assignments: DataFrame, multi_day_orders: DataFrame) -> DataFrame:
        """Aggregate each session within a day into one row per multi-day order and one for all other orders."""
        session_keys = ["sap_id", "order_date", "first_order_at"]
        return (
            with_sessions(
                assignments, ["sap_id", "order_date"], "ordered_at", self.gap_seconds
            )
            .withColumnRenamed("session_start", "first_order_at")
            .groupBy(*session_keys, "order_id")
            .agg(
                F.max("ordered_at").alias("ordered_at"),
                bool_or("completed").alias("completed"),
            )
            .join(
                multi_day_orders.distinct().withColumn("rover_id", col("order_id")),
                [*DRIVER_ORDER_KEYS, "order_date"],
                "left",
            )
            .groupBy(*session_keys, "rover_id")
            .agg(
                F.max("ordered_at").alias("last_order_at"),
                count("*").alias("n_orders"),
                count_if("completed").alias("completed_trips"),
            )
        )


def _find_unmarked_multi_day_orders(
    new_assignments: DataFrame, order_days: DataFrame
) -> DataFrame:
    """Return each multi-day order's dates in this batch, plus its other date if it has exactly one.

    If an order has several other dates, they have all been marked already.
    """
    batch_dates = (
        new_assignments.join(order_days, DRIVER_ORDER_KEYS)
        .groupBy(*DRIVER_ORDER_KEYS, "days")
        .agg(collect_set("order_date").alias("own"))
    )
    return batch_dates.selectExpr(
        *DRIVER_ORDER_KEYS,
        "explode(if(size(days) = size(own) + 1, days, own)) AS order_date",
    )
