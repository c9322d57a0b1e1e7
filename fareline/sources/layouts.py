"""Layouts of the two export types: their CSV headers and target raw tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import DataType, StringType, StructField, StructType

from fareline.functions.money import AMOUNT_TYPE


class ExportField(NamedTuple):
    """Maps a CSV header to its target column and data type."""

    header: str
    column: str
    data_type: DataType = StringType()


@dataclass(frozen=True)
class ExportLayout:
    """An export type's target raw table, landing folder and ordered fields."""

    table: str
    folder: str
    fields: tuple[ExportField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def amounts(self) -> list[str]:
        return [field.column for field in self.fields if field.data_type == AMOUNT_TYPE]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.data_type) for field in self.fields]
        )


# The headers that the booking system writes, in the column order of the raw tables.
ORDERS = ExportLayout(
    table="raw_orders_all",
    folder="raw_orders",
    fields=(
        ExportField("Order ID", "order_id"),
        ExportField("Sap Contract Type", "sap_contract_type"),
        ExportField("Sap Profile Id", "sap_id"),
        ExportField("Status", "status"),
        ExportField("Service Type", "service_type"),
        ExportField("Service Name", "service_name"),
        ExportField("Create Time", "create_time"),
        ExportField("Order Time", "order_time"),
        ExportField("Completed Time", "completed_time"),
        ExportField("Pickup City", "pickup_city"),
        ExportField("Pick Up Address", "pickup_address"),
        ExportField("Drop Off Address", "dropoff_address"),
        ExportField("Payment Method", "payment_method"),
        ExportField("Total Fee Display", "total_fee_display", AMOUNT_TYPE),
        ExportField("Total Pay Display", "total_pay_display", AMOUNT_TYPE),
        ExportField("Store Name", "store_name"),
    ),
)

MAPPING = ExportLayout(
    table="raw_mapping_all",
    folder="raw_mapping",
    fields=(
        ExportField("Order ID", "order_id"),
        ExportField("Platform", "platform"),
        ExportField("Customer Phone Number", "customer_phone_number"),
        ExportField("Discount", "discount", AMOUNT_TYPE),
        ExportField("Tip Amount", "tip_amount", AMOUNT_TYPE),
        ExportField("Cancel Reason", "cancel_reason"),
        ExportField("Cancel Key", "cancel_key"),
        ExportField("Cancel By", "cancel_by"),
    ),
)

LAYOUTS = {layout.table: layout for layout in (ORDERS, MAPPING)}


def get_layout(table_name: str) -> ExportLayout:
    """Return the export layout for the given raw table."""
    if table_name not in LAYOUTS:
        raise ValueError(
            f"unknown target {table_name!r}; expected one of {sorted(LAYOUTS)}"
        )
    return LAYOUTS[table_name]
