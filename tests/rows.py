"""Build small source tables with defaults, so each test specifies only the fields it needs.

All orders, drivers, addresses and phone numbers here and in the tests are synthetic.
"""

import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fareline.sources.declared import SCHEMAS
from fareline.sources.layouts import MAPPING, ORDERS, ExportLayout

DEFAULT_ORDER = {
    "order_id": "A1",
    "sap_contract_type": "Toàn thời gian",
    "sap_id": "D1",
    "status": "COMPLETED",
    "service_type": "RIDE",
    "service_name": "Bike",
    "create_time": "2026-03-02 08:00:00",
    "order_time": "2026-03-02 08:01:00",
    "completed_time": "2026-03-02 08:21:00",
    "pickup_city": "Đà Nẵng",
    "pickup_address": "1 First Street, Ward 0",
    "dropoff_address": "2 Second Street, Ward 1",
    "payment_method": "Cash",
    "total_fee_display": "100",
    "total_pay_display": "90",
    "store_name": "",
}
DEFAULT_MAPPING = {
    "order_id": "A1",
    "platform": "iOS",
    "customer_phone_number": "0001",
    "discount": "10",
    "tip_amount": "0",
    "cancel_reason": "",
    "cancel_key": "",
    "cancel_by": "",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp so that Spark treats it as UTC, regardless of the local time zone."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def source_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of source `name`; decimals may be strings or numbers."""
    schema = SCHEMAS[name]
    if isinstance(schema, str):
        column_types = dict(column.split() for column in schema.split(", "))
    else:
        column_types = {field.name: field.dataType.simpleString() for field in schema}
    decimal_columns = [
        column for column, dtype in column_types.items() if dtype.startswith("decimal")
    ]
    typed_rows = [
        {**row, **{column: Decimal(row[column]) for column in decimal_columns}}
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        ),
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every source table to `folder` as Parquet. Sources omitted from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_exports(folder: Path, exports: Mapping[str, Sequence[str]]) -> str:
    """Write each export under `folder` as a file of newline-terminated records."""
    for name, records in exports.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{record}\n" for record in records).encode())
    return str(folder)


def make_orders_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw order per override, defaulting to a completed trip in the region."""
    return _make_df(spark, ORDERS, [DEFAULT_ORDER | override for override in overrides])


def make_mapping_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw mapping row per override, referencing the default order unless overridden."""
    return _make_df(
        spark, MAPPING, [DEFAULT_MAPPING | override for override in overrides]
    )


def make_feed_records(template: Mapping, *overrides: Mapping) -> list[dict]:
    """Build feed records with sequential IDs and the same export time, unless overridden."""
    defaults = {"exported_at": datetime(2026, 3, 9)}
    return [
        template | defaults | {"record_id": record_id} | override
        for record_id, override in enumerate(overrides, 1)
    ]


def _make_df(
    spark: SparkSession, layout: ExportLayout, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(source_table(layout.table, rows), layout.schema)
