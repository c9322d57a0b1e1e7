"""Schemas and readers for the named source tables.

A data directory holds each source either as Parquet at `<name>.parquet` or as the versioned table `<name>`
written by a folder load. A warehouse can therefore serve as the data directory for any job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.session import configure
from fareline.sources import files
from fareline.sources.layouts import MAPPING, ORDERS, ExportLayout
from fareline.sources.order_tables import OrderTable
from fareline.sources.tables import VersionedTable


def _build_feed_schema(layout: ExportLayout) -> str:
    fields = ", ".join(f"{column} string" for column in layout.columns)
    return f"record_id bigint, exported_at timestamp, {fields}"


SCHEMAS: dict[str, StructType | str] = {
    ORDERS.table: ORDERS.schema,
    MAPPING.table: MAPPING.schema,
    "order_feed": _build_feed_schema(ORDERS),
    "mapping_feed": _build_feed_schema(MAPPING),
    "csv_exports": "file_path string, record_no bigint, record_text string",
    "driver_info": (
        "record_id bigint, sap_id string, updated_at timestamp, contract_type string, depot string, "
        "hired_on date"
    ),
    "shift_registration": (
        "registration_id bigint, sap_id string, shift_date date, shift_code string, registered_at timestamp"
    ),
    "shift_data": "shift_code string, shift_name string, start_hour int, end_hour int",
    "hex_code": "hex_id string, ward string, province string, hex_q int, hex_r int",
    "price_rules": "rule_id bigint, ward string, hour_start timestamp, lever string, percent int, holdout boolean",
    "trial_requests": (
        "request_id bigint, ward string, service_name string, requested_at timestamp, matched_at timestamp, "
        "picked_up_at timestamp, cancelled_at timestamp, cancel_by string"
    ),
}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema and apply the required session settings."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown source {name!r}; expected one of {sorted(SCHEMAS)}")
    table = VersionedTable(configure(spark), files.join(data_dir, name))
    if table.exists():
        return table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.escape_glob(f"{table.path}.parquet")
    )


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders for all provinces."""
    return read_source(spark, data_dir, ORDERS.table)


def read_prunable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders. Warehouse reads also include `order_date` and `in_region` for partition pruning."""
    table = OrderTable(configure(spark), files.join(data_dir, ORDERS.table))
    return table.read_placed() if table.exists() else raw_orders(spark, data_dir)


def raw_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer and cancellation details for the orders."""
    return read_source(spark, data_dir, MAPPING.table)


def read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return both raw tables, keyed by table name."""
    return {
        ORDERS.table: read_prunable_orders(spark, data_dir),
        MAPPING.table: raw_mapping(spark, data_dir),
    }
