"""Raises an alert when cancellations caused by the system or a partner spike."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count_if, expr, lit, window

from fareline.ingest.feeds import clean_records_with_order_id
from fareline.operators.days import collect_distinct_dates
from fareline.sources.keyed_tables import UpsertTable
from fareline.sources.layouts import MAPPING
from fareline.sources.warehouse import Warehouse
from fareline.streaming.base import TableStream
from fareline.workspace import stage

# An order counts towards a metric if any of its records in the window matches the condition.
COUNT_CONDITIONS = {
    "n_orders": "true",
    "system_cancels": "cancel_by = 'SYSTEM'",
    "partner_cancels": "cancel_reason = 'system_partner'",
}
ALERT_CONDITION = "system_cancels >= 2 AND system_cancels * 10 >= n_orders"

WINDOW_STARTS_SQL = "explode(sequence(quarter - INTERVAL 45 MINUTES, quarter, INTERVAL 15 MINUTES)) AS window_start"


class SystemCancelAlerts(TableStream):
    """Counts distinct orders in one-hour windows of export time that slide every 15 minutes.

    Records are aggregated by order and 15-minute bucket, so partial aggregation reduces hot keys before the shuffle.
    Each batch then recomputes the affected windows from the buckets stored in their date partitions.

    By default, late records are never dropped. Setting `max_lateness`, such as '5 days', adds a watermark
    that bounds the state by letting Spark evict older windows and drop their records.
    """

    name = "system_cancel_alerts"
    feeds = ("mapping_feed",)
    stateful = True

    def __init__(self, warehouse: Warehouse, max_lateness: str | None = None):
        super().__init__(warehouse)
        self.max_lateness = max_lateness
        self.sightings = self.home.day_table("sightings", "export_date")
        self.windows = UpsertTable(
            self.home.table("windows"), "window_start", ["batch_no"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        records = clean_records_with_order_id(feed, MAPPING)
        if self.max_lateness:
            records = records.withWatermark("exported_at", self.max_lateness)
        return (
            records.groupBy(window("exported_at", "15 minutes"), "order_id")
            .agg(
                *(
                    bool_or(expr(condition)).alias(name)
                    for name, condition in COUNT_CONDITIONS.items()
                )
            )
            .selectExpr(
                "window.start AS quarter",
                "order_id",
                *COUNT_CONDITIONS,
                "date(window.start) AS export_date"
            )
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch = stage(batch, self.spark)
        self.sightings.append(batch, batch_no).compact_days()
        affected_windows = stage(batch.selectExpr(WINDOW_STARTS_SQL).distinct())
        window_dates = affected_windows.selectExpr(
            "explode(array(date(window_start), date(window_start + INTERVAL 59 MINUTES))) AS day"
        )
        window_counts = (
            self.sightings.read_days(collect_distinct_dates(window_dates, "day"))
            .selectExpr("*", WINDOW_STARTS_SQL)
            .join(affected_windows, "window_start", "semi")
            .groupBy("window_start", "order_id")
            .agg(*(bool_or(name).alias(name) for name in COUNT_CONDITIONS))
            .groupBy("window_start")
            .agg(*(count_if(name).alias(name) for name in COUNT_CONDITIONS))
        )
        self.windows.merge(
            window_counts.withColumns(
                {"alert": expr(ALERT_CONDITION), "batch_no": lit(batch_no)}
            )
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("batch_no")
