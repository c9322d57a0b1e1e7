"""Test that estimates stay within their error bounds, even when the sketches are at capacity."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_estimate,
    length,
    lit,
    sequence,
)

from fareline.reports import estimates
from tests.comparing import collect_tuples
from tests.rows import make_mapping_df, make_orders_df


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated_df: DataFrame, exact_rows: list[tuple], num_key_columns: int
) -> None:
    estimates_by_key = {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_tuples(estimated_df)
    }
    assert estimates_by_key.keys() == {row[:num_key_columns] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(
            estimates_by_key[row[:num_key_columns]], row[num_key_columns:], strict=True
        ):
            assert abs(estimate - count) <= (max(0.03 * count, 1) if count else 0), row


def replicate_with_unique_ids(
    df: DataFrame, num_copies: int, *id_columns: str
) -> DataFrame:
    replicated_df = df.withColumn("number", explode(sequence(lit(1), lit(num_copies))))
    return replicated_df.withColumns(
        dict.fromkeys(id_columns, col("number").cast("string"))
    ).drop("number")


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    orders = replicate_with_unique_ids(make_orders_df(spark, {}), 200_000, "order_id")
    mapping = replicate_with_unique_ids(
        make_mapping_df(spark, {}), 200_000, "order_id", "customer_phone_number"
    )
    sketches = estimates.daily_customer_sketches(orders, mapping)
    size_bytes, estimated_customers = sketches.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).first()
    assert size_bytes < 17_000 and estimated_customers == pytest.approx(
        200_000, rel=0.03
    )


def test_finds_address_at_frequency_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    address_expr = "CASE WHEN id % 500 = 0 THEN 'limit' WHEN id % 1001 = 1 THEN 'too rare' ELSE string(id) END"
    orders = spark.range(500_000).selectExpr(f"{address_expr} AS pickup_address")
    ((address, estimate, total),) = collect_tuples(
        estimates.frequent_pickup_addresses(orders)
    )
    assert (address, total) == ("limit", 500_000) and abs(estimate - 1000) <= 250
