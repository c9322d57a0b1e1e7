"""Ingestion jobs for the feeds in a data folder. Jobs that persist tables write them to `output_dir`."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from fareline.ingest import feeds, validation
from fareline.ingest.conform import conform_to_layout
from fareline.sources.declared import raw_orders, read_source
from fareline.sources.json_lines import read_json_lines, write_json_lines
from fareline.sources.layouts import MAPPING, ORDERS
from fareline.sources.warehouse import Warehouse


def clean_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize padding, missing-value placeholders, float-formatted ids and amounts in the order feed."""
    return conform_to_layout(
        read_source(spark, data_dir, "order_feed"), ORDERS, keep=["record_id"]
    )


def dedupe_orders_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first exported record of each order across the whole feed."""
    feed_df = read_source(spark, data_dir, "order_feed")
    return feeds.get_first_record_per_order(
        feed_df.select(
            "record_id",
            "exported_at",
            "order_id",
            "status",
            "create_time",
            "total_fee_display",
        )
    )


def dedupe_mapping_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate records from the mapping feed."""
    return feeds.deduplicate_records(
        read_source(spark, data_dir, "mapping_feed"), MAPPING
    )


def validate_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the order feed into valid and quarantined records, and return the rule violations."""
    feed_df = read_source(spark, data_dir, "order_feed")
    with Warehouse(spark, output_dir).release("validated_orders") as release:
        quarantine_table = release.table("quarantined")
        validation.validate_orders(feed_df, release.table("sound"), quarantine_table)
    return validation.broken_rules(quarantine_table.read())


def append_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append each day's order exports to a persisted copy of the raw orders."""
    table = Warehouse(spark, output_dir).table("appended_orders").create(ORDERS.schema)
    table.append(raw_orders(spark, data_dir), batch_id=ORDERS.table)
    feeds.append_by_export_date(
        table, read_source(spark, data_dir, "order_feed"), ORDERS
    )
    return table.read()


def mapping_json_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned mapping feed as JSON Lines files and load them into a typed table."""
    warehouse = Warehouse(spark, output_dir)
    cleaned_df = conform_to_layout(
        read_source(spark, data_dir, "mapping_feed"), MAPPING, keep=["record_id"]
    )
    export_path = warehouse.path("mapping_shipments", uuid.uuid4().hex)
    write_json_lines(cleaned_df, export_path)
    return (
        warehouse.table("shipped_mapping")
        .replace(read_json_lines(spark, export_path, cleaned_df.schema))
        .read()
    )
