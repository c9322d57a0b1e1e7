"""Ranks, shares and percentiles computed without shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from fareline.functions.money import safe_divide


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, output_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1. Spark applies the limit per task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def with_rank(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending `count_col`. Ties share a rank, as in SQL `RANK`.

    Only the distinct counts are sorted, and counts that sum to n have at most sqrt(2n) + 1 distinct values.
    `df` is read twice, so it should be checkpointed.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(count_col))
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("_tied"))
        .select(
            *(col(column).alias(f"_{column}") for column in (*keys, count_col)),
            (F.sum("_tied").over(rank_window) - col("_tied") + 1).alias(output_col),
        )
    )
    join_condition = reduce(
        and_,
        (col(column).eqNullSafe(col(f"_{column}")) for column in (*keys, count_col)),
    )
    return df.join(ranks, join_condition).select(*df.columns, output_col)


def with_share(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `value_col` as a fraction of its grand total, or null if the total is 0. `df` should be checkpointed."""
    return df.withColumn(
        output_col, safe_divide(col(value_col), df.agg(F.sum(value_col)).scalar())
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return `n_values`, `mean` and the requested nearest-rank percentiles for each group.

    `value_col` must have low cardinality, such as a duration in whole seconds. Rows are aggregated into a
    histogram first, so only the distinct values are sorted. Nulls are ignored.
    """
    group_window = Window.partitionBy(*keys)
    counts = (
        df.groupBy(*keys, value_col).agg(count(value_col).alias("_n")).filter("_n > 0")
    )
    histogram = counts.withColumns(
        {
            "_covered": F.sum("_n").over(group_window.orderBy(value_col)),
            "_total": F.sum("_n").over(group_window),
        }
    )
    return histogram.groupBy(*keys).agg(
        F.sum("_n").alias("n_values"),
        safe_divide(
            F.sum(col(value_col).cast("double") * col("_n")), F.sum("_n")
        ).alias("mean"),
        *(
            F.min(
                when(
                    col("_covered") * 100 >= col("_total") * percentile, col(value_col)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
