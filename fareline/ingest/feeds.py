"""Clean, deduplicate and append feeds: parsed export records, each with a `record_id` and an `exported_at`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from fareline.functions.cleaning import null_if_missing
from fareline.ingest.conform import conform_to_layout
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.dedupe import keep_first
from fareline.sources.layouts import ORDERS, ExportLayout
from fareline.sources.tables import VersionedTable

EXPORT_ORDER = ("exported_at", "record_id")


def clean_feed(feed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Clean the fields of every record. Supports both batch and streaming DataFrames."""
    return conform_to_layout(feed, layout, keep=("record_id", "exported_at"))


def to_raw_orders(order_feed: DataFrame) -> DataFrame:
    """Conform an order feed to the raw table schema, with a pushdown barrier for downstream city filters."""
    return with_pushdown_barrier(conform_to_layout(order_feed, ORDERS), "pickup_city")


def clean_records_with_order_id(feed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Clean a feed and drop records without an order id, which cannot be deduplicated or joined."""
    return with_pushdown_barrier(clean_feed(feed, layout), "order_id").filter(
        "order_id != ''"
    )


def get_first_record_per_order(feed: DataFrame) -> DataFrame:
    """Return each order's first exported record, uncleaned, with a count of the later records dropped.

    Ids are compared without cleaning. All missing ids are grouped under a single null key.
    """
    keyed = feed.withColumn("order_id", null_if_missing(col("order_id")))
    first_records = keep_first(keyed, ["order_id"], EXPORT_ORDER, count_as="copies")
    return first_records.select(
        *feed.columns, (col("copies") - 1).alias("repeats_dropped")
    )


def deduplicate_records(feed: DataFrame, layout: ExportLayout) -> DataFrame:
    """Deduplicate records on all uncleaned layout columns, normalising missing values to null."""
    fields = [null_if_missing(col(column)).alias(column) for column in layout.columns]
    return (
        feed.groupBy(*fields)
        .agg(F.min("record_id").alias("first_record_id"), count("*").alias("copies"))
        .select("first_record_id", *layout.columns, "copies")
    )


def with_export_date(feed: DataFrame) -> DataFrame:
    """Add `export_date`, which identifies each record's daily batch."""
    return feed.withColumn("export_date", to_date("exported_at").cast("string"))


def append_by_export_date(
    table: VersionedTable, feed: DataFrame, layout: ExportLayout
) -> list[str]:
    """Clean and append records not yet ingested, batched by export date. Return the dates that had new records.

    Records are tracked by `record_id`, so a date can be ingested while incomplete and safely replayed later.
    """
    cleaned = conform_to_layout(
        with_export_date(feed), layout, keep=["export_date", "record_id"]
    )
    return table.create(layout.schema).append_batches(
        cleaned, "export_date", "record_id"
    )
