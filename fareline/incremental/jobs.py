"""Jobs that initialise a table in `output_dir` from the raw tables, then apply the feeds incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from fareline.incremental import history, rebuilds
from fareline.incremental.merges import MergedMapping, MergedOrders
from fareline.ingest.conform import conform_to_layout
from fareline.ingest.feeds import append_by_export_date, to_raw_orders
from fareline.operators.measures import CountDistinct, Sum, aggregate_measures
from fareline.plans.daily_mart import prepare_mart_orders, aggregate_daily_metrics
from fareline.sources.declared import (
    read_prunable_orders,
    raw_mapping,
    raw_orders,
    read_source,
)
from fareline.sources.layouts import MAPPING, ORDERS
from fareline.sources.order_tables import PARTITION_COLUMN_TYPES, OrderTable
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected order exports into the raw orders, and label each row with its change type."""
    orders = MergedOrders(Warehouse(spark, output_dir))
    orders.start_from(raw_orders(spark, data_dir))
    orders.merge(read_source(spark, data_dir, "order_feed"))
    return orders.read_marked()


def merge_staged_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily mapping exports, keeping one mapping row per order."""
    mapping = MergedMapping(Warehouse(spark, output_dir))
    mapping.start_from(raw_mapping(spark, data_dir))
    mapping.merge(read_source(spark, data_dir, "mapping_feed"))
    mapping.table.compact()
    return mapping.read()


def daily_mart_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily mart by recomputing only the dates affected by new and late-arriving exports."""
    mart = Warehouse(spark, output_dir).day_table(
        "daily_mart_by_day", "order_date", small_days=True
    )
    orders = prepare_mart_orders(raw_orders(spark, data_dir))
    mapping = raw_mapping(spark, data_dir)
    if not mart.exists():
        mart.replace(aggregate_daily_metrics(orders, mapping))

    new_orders = stage(
        prepare_mart_orders(to_raw_orders(read_source(spark, data_dir, "order_feed")))
    )
    new_mapping = conform_to_layout(
        read_source(spark, data_dir, "mapping_feed"), MAPPING
    )
    rebuilds.refresh_mart(
        mart,
        orders.union(new_orders),
        mapping.union(new_mapping),
        new_orders,
        new_mapping,
    )
    return mart.read()


def fact_date_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2026, 3, 2),
    last: date = date(2026, 3, 15),
) -> DataFrame:
    """Backfill a date range of the fact table with late-arriving exports, and summarise the table by date."""
    fact = Warehouse(spark, output_dir).day_table("fact_orders_by_day", "order_date")
    orders = raw_orders(spark, data_dir)
    mapping = raw_mapping(spark, data_dir)
    if not fact.exists():
        fact.replace(rebuilds.build_dated_order_fact(orders, mapping))

    late_orders = to_raw_orders(read_source(spark, data_dir, "order_feed"))
    orders_in_range = rebuilds.filter_by_create_date(
        read_prunable_orders(spark, data_dir), first, last
    )
    rebuilds.backfill_fact(
        fact, orders_in_range.union(late_orders), mapping, first, last
    )
    return aggregate_measures(
        fact.read().withColumn("one", lit(1)),
        ["order_date"],
        fact_rows=Sum("one"),
        requests=CountDistinct("order_id"),
        gmv=Sum("gmv_raw"),
    ).withColumn(
        "rebuilt", isnotnull("order_date") & col("order_date").between(first, last)
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each order's status, driver and fee from its exported snapshots."""
    versions = history.build_order_history(read_source(spark, data_dir, "order_feed"))
    return (
        Warehouse(spark, output_dir)
        .table("order_status_history")
        .replace(versions)
        .read()
    )


def compact_raw_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed to the raw orders table, compact it by date and region, and summarise each partition.

    Intermediate table versions written by this run are deleted at the end.
    """
    table = OrderTable(spark, Warehouse(spark, output_dir).path(ORDERS.table))
    if not table.exists():
        table.copy_from(raw_orders(spark, data_dir))
    append_by_export_date(table, read_source(spark, data_dir, "order_feed"), ORDERS)
    table.reorganise()
    table.remove_replaced()
    return aggregate_measures(
        table.read_placed().withColumns(
            {"one": lit(1), "file": col("_metadata.file_path")}
        ),
        list(PARTITION_COLUMN_TYPES),
        row_count=Sum("one"),
        requests=CountDistinct("order_id"),
        gmv=Sum("total_fee_display"),
        data_files=CountDistinct("file"),
    )
