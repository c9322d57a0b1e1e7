"""Validate orders and quarantine records that would distort the marts before they reach the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, when

from fareline.concurrency import run_concurrently
from fareline.functions.statuses import is_completed
from fareline.functions.times import parse_time
from fareline.ingest.conform import conform_to_layout
from fareline.operators.barriers import with_pushdown_barrier
from fareline.sources.layouts import ORDERS
from fareline.sources.tables import VersionedTable


def get_order_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a cleaned order record violates the rule."""
    fee = col("total_fee_display")
    pay = col("total_pay_display")
    start_time = parse_time(col("order_time"))
    end_time = parse_time(col("completed_time"))
    return {
        "blank_order_id": col("order_id") == "",
        "bad_create_time": parse_time(col("create_time")).isNull(),
        "bad_completion": is_completed()
        & (end_time.isNull() | (end_time < start_time)),
        "negative_amount": (fee < 0) | (pay < 0),
        "pay_above_fee": pay > fee,
    }


def validate_orders(
    feed_df: DataFrame, valid_table: VersionedTable, quarantine_table: VersionedTable
) -> None:
    """Write each record to exactly one table: cleaned to `valid_table`, or raw to `quarantine_table`.

    Quarantined records also include `cleaned_order_id` and a `broken_rules` array.
    """
    violations = array_compact(
        array(
            *(when(cond, name) for name, cond in get_order_validation_rules().items())
        )
    )
    cleaned_df = conform_to_layout(
        feed_df.withColumn("exported", struct("*")), ORDERS, keep=["exported"]
    )
    checked_df = with_pushdown_barrier(
        cleaned_df.withColumn("broken_rules", violations), "broken_rules"
    )
    valid_df = checked_df.filter("size(broken_rules) = 0").select(ORDERS.columns)
    invalid_df = checked_df.filter("size(broken_rules) > 0").selectExpr(
        "exported.*", "order_id AS cleaned_order_id", "broken_rules"
    )
    run_concurrently(
        feed_df.sparkSession,
        {
            "sound": lambda: valid_table.replace(valid_df),
            "quarantine": lambda: quarantine_table.replace(invalid_df),
        },
    )


def broken_rules(quarantined_df: DataFrame) -> DataFrame:
    """Return one row per quarantined record and violated rule."""
    return quarantined_df.selectExpr(
        "record_id", "explode(broken_rules) AS rule", "cleaned_order_id AS order_id"
    )
