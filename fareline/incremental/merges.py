"""Upsert feeds into stored tables, keyed by order id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from fareline.functions.times import parse_time
from fareline.ingest.feeds import (
    EXPORT_ORDER,
    clean_feed,
    clean_records_with_order_id,
    with_export_date,
)
from fareline.operators.days import collect_distinct_dates
from fareline.operators.dedupe import keep_last
from fareline.operators.joins import lookup_join
from fareline.operators.unions import union_all
from fareline.plans.staging import deduplicate_mapping
from fareline.sources.keyed_tables import UpsertTable
from fareline.sources.layouts import MAPPING, ORDERS
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage

# Hidden columns, stored only in the data files: each merged row's change type and the table version that merged it.
_MERGE_METADATA_COLUMNS = {"change_type": "string", "merged_in": "bigint"}


class MergedOrders:
    """Raw orders with corrections upserted. Partitioned by creation date, since a merge affects only a few dates."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.day_table("merged_orders", "order_date")

    def start_from(self, orders: DataFrame) -> None:
        """Initialise the table from the raw orders if it does not exist."""
        if not self.table.exists():
            self.table.copy_from(_with_order_date(orders))

    def read(self) -> DataFrame:
        return self.table.read().select(ORDERS.columns)

    def read_marked(self) -> DataFrame:
        """Return all rows with their `change_type` from the latest merge, or 'kept' if it did not upsert them."""
        version = self.table.version()
        df = self.table.read(
            version._replace(
                columns=[*version.columns, *map(list, _MERGE_METADATA_COLUMNS.items())]
            )
        )
        change_type = when(col("merged_in") == version.number, col("change_type"))
        return df.select(
            *ORDERS.columns, coalesce(change_type, lit("kept")).alias("change_type")
        )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert each order's latest record from an uncleaned feed, replacing all existing rows for that order.

        Only the affected date partitions are rewritten, in a single commit. Returns the merged ids
        with their `change_type`, 'updated' or 'inserted'.
        """
        latest = keep_last(
            clean_records_with_order_id(feed, ORDERS), ["order_id"], EXPORT_ORDER
        )
        incoming = stage(_with_order_date(latest.select(ORDERS.columns)))
        ids = incoming.select("order_id")
        matched = stage(
            self.table.read()
            .select("order_id", "order_date")
            .join(ids, "order_id", "semi")
            .distinct()
        )

        updated = matched.selectExpr("order_id", "'updated' AS change_type").distinct()
        changes = lookup_join(incoming, updated, "order_id", "left").fillna(
            "inserted", "change_type"
        )
        upserts = changes.withColumn(
            "merged_in",
            lit(self.table.version().number + 1).cast(
                _MERGE_METADATA_COLUMNS["merged_in"]
            ),
        )

        affected_dates = collect_distinct_dates(
            matched.union(incoming.select("order_id", "order_date")), "order_date"
        )
        unchanged = self.table.read_days(affected_dates).join(
            matched.select("order_id"), "order_id", "anti"
        )
        self.table.replace_days(
            union_all([unchanged, upserts]),
            affected_dates,
            hidden=list(_MERGE_METADATA_COLUMNS),
        )
        return changes.select("order_id", "change_type")


class MergedMapping:
    """Mapping table with one row per order. Keeps the greatest `cancel_reason`, breaking ties by latest export."""

    def __init__(self, warehouse: Warehouse):
        self.table = UpsertTable(
            warehouse.table("merged_mapping"),
            "order_id",
            ("cancel_reason", *EXPORT_ORDER),
        )

    def start_from(self, mapping: DataFrame) -> None:
        """Initialise the table from the raw mapping. These rows have a null `exported_at`, so feed rows win ties."""
        initial_rows = deduplicate_mapping(mapping).selectExpr(
            "bigint(NULL) AS record_id",
            "timestamp(NULL) AS exported_at",
            *MAPPING.columns
        )
        self.table.stored.append(initial_rows, batch_id=MAPPING.table)

    def merge(self, feed: DataFrame) -> list[str]:
        """Upsert an uncleaned feed in one batch per export date, and return the dates that had new records.

        Batches may arrive out of order or be replayed, and a replayed batch may include new records.
        """
        return self.table.merge_batches(
            with_export_date(clean_feed(feed, MAPPING)), "export_date", "record_id"
        )

    def read(self) -> DataFrame:
        df = self.table.read().select(*MAPPING.columns, "record_id")
        return df.withColumnRenamed("discount", "discount_amount")


def _with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", to_date(parse_time(col("create_time"))))
