"""Jobs that audit the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.daily_mart import daily_mart
from fareline.quality import anomalies, exports, raw_tables, reconciliation
from fareline.sources.declared import (
    raw_mapping,
    raw_orders,
    read_raw_sources,
    read_source,
)
from fareline.sources.warehouse import Warehouse


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export file's header with the declared layout, before loading masks any schema drift."""
    return exports.audit_headers(read_source(spark, data_dir, "csv_exports"))


def csv_record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the CSV records whose field count differs from their header's."""
    ragged_records = exports.find_ragged_records(
        read_source(spark, data_dir, "csv_exports")
    )
    return (
        Warehouse(spark, output_dir)
        .table("quarantined_csv_records")
        .replace(ragged_records)
        .read()
    )


def amount_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported amounts that cleaning repairs, and those it silently coerces to zero."""
    return exports.audit_amount_parsing(
        read_source(spark, data_dir, "order_feed"),
        read_source(spark, data_dir, "mapping_feed"),
    )


def export_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order export delays, which determine the backfill lookback window."""
    return exports.compute_export_delays(read_source(spark, data_dir, "order_feed"))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate order ids in each raw table, distinguishing exact duplicates from conflicting rows."""
    return raw_tables.find_duplicate_ids(read_raw_sources(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to identify those filled with defaults during loading."""
    return raw_tables.profile_columns(read_raw_sources(spark, data_dir))


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city spelling variants that the region filter misses, and their GMV."""
    return raw_tables.audit_city_spellings(raw_orders(spark, data_dir))


def time_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which timestamp formats occur, and how many values fail to parse and become null."""
    return raw_tables.audit_timestamp_formats(raw_orders(spark, data_dir))


def unmatched_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders without mapping rows, and the mapping rows without an order."""
    return reconciliation.find_unmatched_ids(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def fact_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that cause not-null tests on the fact table to fail."""
    return reconciliation.count_fact_nulls(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def gmv_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate mapping rows inflate the mart's GMV per day."""
    return reconciliation.compute_gmv_inflation(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose fee and payment imply a discount that the mapping does not record."""
    return reconciliation.find_discount_mismatches(
        raw_orders(spark, data_dir), raw_mapping(spark, data_dir)
    )


def daily_mart_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day of the mart with earlier weeks, to catch missing files and zeroed amounts."""
    return anomalies.detect_mart_anomalies(
        daily_mart(raw_orders(spark, data_dir), raw_mapping(spark, data_dir))
    )
