"""Reconciles orders against the mapping table. Joins use per-order aggregates, never raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, to_date

from fareline.functions.money import subtract_amounts, multiply_amount
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import filter_region_orders


def find_unmatched_ids(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return ids found in only one table: 'no_mapping' with their fees, 'no_order' with their discounts."""
    totals = union_and_sum(
        ["order_id"],
        orders.selectExpr("order_id", "1 AS order_rows", "total_fee_display AS amount"),
        mapping.selectExpr("order_id", "1 AS mapping_rows", "discount AS amount"),
    )
    return totals.filter("order_rows = 0 OR mapping_rows = 0").selectExpr(
        "order_id",
        "if(order_rows = 0, 'no_order', 'no_mapping') AS problem",
        "order_rows + mapping_rows AS n_records",
        "amount",
    )


def count_fact_nulls(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the fact rows per order with a null create time, order time or customer phone number."""
    order_counts = (
        filter_region_orders(orders)
        .groupBy("order_id")
        .agg(
            count("*").alias("order_rows"),
            count_if(isnull("created_at")).alias("undated_rows"),
            count_if(isnull("ordered_at")).alias("unstarted_rows"),
        )
    )
    return (
        _with_join_fanout(order_counts, mapping)
        .selectExpr(
            "order_id",
            "undated_rows * weight AS created_at",
            "unstarted_rows * weight AS ordered_at",
            "if(mapping_rows IS NULL, order_rows, 0) AS customer_phone_number",
        )
        .unpivot("order_id", None, "column_name", "failing_rows")
        .filter("failing_rows > 0")
        .select("column_name", "order_id", "failing_rows")
    )


def compute_gmv_inflation(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare the region's daily GMV before and after the join, which repeats each fee per mapping row."""
    order_totals = (
        filter_region_orders(orders)
        .groupBy("order_id", to_date("created_at").alias("order_date"))
        .agg(count("*").alias("order_rows"), F.sum("total_fee_display").alias("fee"))
    )
    fanout = col("weight")
    return (
        _with_join_fanout(order_totals, mapping)
        .groupBy("order_date")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum(col("order_rows") * fanout).alias("joined_rows"),
            count_if(fanout > 1).alias("orders_affected"),
            F.sum("fee").alias("gmv_orders"),
            F.sum(multiply_amount(col("fee"), fanout)).alias("gmv_joined"),
        )
        .withColumn(
            "gmv_excess", subtract_amounts(col("gmv_joined"), col("gmv_orders"))
        )
    )


def find_discount_mismatches(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return orders whose implied discount (fee minus payment) matches none of their mapping rows."""
    implied_discount = subtract_amounts(
        col("total_fee_display"), col("total_pay_display")
    )
    discounts = union_and_sum(
        ["order_id", "implied_discount"],
        orders.select("order_id", implied_discount.alias("implied_discount")),
        mapping.selectExpr(
            "order_id", "discount AS implied_discount", "1 AS times_recorded"
        ),
    )
    recorded_ranges = mapping.groupBy("order_id").agg(
        F.min("discount").alias("recorded_min"), F.max("discount").alias("recorded_max")
    )
    return (
        discounts.filter("order_id != '' AND times_recorded = 0")
        .drop("times_recorded")
        .join(recorded_ranges, "order_id")
        .withColumn(
            "difference", subtract_amounts(col("implied_discount"), col("recorded_max"))
        )
    )


def _with_join_fanout(order_totals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the join fan-out as `weight`: the number of fact rows produced by each order row."""
    counts = mapping.groupBy("order_id").agg(count("*").alias("mapping_rows"))
    return order_totals.join(counts, "order_id", "left").withColumn(
        "weight", coalesce("mapping_rows", lit(1))
    )
