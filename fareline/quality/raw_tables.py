"""Audits of individual raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, translate, when
from pyspark.sql.types import StringType

from fareline.functions.places import in_region, resembles_region
from fareline.functions.times import parse_time
from fareline.operators.joins import semi_join
from fareline.operators.unions import union_all
from fareline.plans.staging import TIME_COLUMNS


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate order ids per table. `n_variants` is 1 when all rows are exact duplicates."""
    return union_all(
        _find_table_duplicate_ids(table_name, df) for table_name, df in tables.items()
    )


def _find_table_duplicate_ids(table_name: str, df: DataFrame) -> DataFrame:
    # Count by id first, so that only the few rows with a duplicate id are compared on all columns.
    duplicate_ids = df.groupBy("order_id").count().filter("count > 1")
    return (
        semi_join(df, duplicate_ids, "order_id")
        .groupBy(*df.columns)
        .count()
        .groupBy(lit(table_name).alias("source_table"), "order_id")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_variants"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: null, loader default ('' or 0) and distinct counts, top frequency and max length."""
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    structs = [
        (
            f"struct('{field.name}' AS column_name, `{field.name}` AS text, NULL AS amount)"
            if field.dataType == StringType()
            else f"struct('{field.name}' AS column_name, NULL AS text, `{field.name}` AS amount)"
        )
        for field in df.schema
    ]
    counts = (
        df.selectExpr(f"inline(array({', '.join(structs)}))")
        .groupBy("column_name", "text", "amount")
        .count()
    )
    # Add a zero-count row per column so that an empty table still reports its columns.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    return (
        union_all([counts, placeholder_rows])
        .withColumn("filled", expr("text IS NOT NULL OR amount IS NOT NULL"))
        .groupBy(lit(table_name).alias("source_table"), "column_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(filled, 0, count)) AS n_null"),
            expr("sum(if(text = '' OR amount = 0, count, 0)) AS n_default"),
            expr("count_if(filled) AS n_distinct"),
            expr("max(if(filled, count, 0)) AS top_count"),
            expr("bigint(max(length(text))) AS max_length"),
        )
    )


def audit_city_spellings(orders: DataFrame) -> DataFrame:
    """Return row count and GMV per pickup city spelling, and whether the region filter matches or misses it."""
    city = col("pickup_city")
    return (
        orders.groupBy("pickup_city")
        .agg(count("*").alias("n_rows"), F.sum("total_fee_display").alias("gmv"))
        .withColumn("in_region", city.isNotNull() & in_region(city))
        .withColumn(
            "missed", city.isNotNull() & ~col("in_region") & resembles_region(city)
        )
    )


def audit_timestamp_formats(orders: DataFrame) -> DataFrame:
    """Count total and unparseable values per time column and format pattern (every digit masked as 9)."""
    invalid_value = when(parse_time(col("value")).isNull(), col("value"))
    format_pattern = translate("value", "012345678", "999999999")
    # Count first to keep valid values in a hash aggregation; min() on strings would force sorting them all.
    return (
        orders.unpivot([], list(TIME_COLUMNS), "column_name", "value")
        .groupBy(
            "column_name", format_pattern.alias("shape"), invalid_value.alias("invalid")
        )
        .count()
        .groupBy("column_name", "shape")
        .agg(
            F.sum("count").alias("n_values"),
            expr("sum(if(invalid IS NULL, 0, count)) AS n_invalid"),
            F.min("invalid").alias("invalid_example"),
        )
    )
