"""Combines DataFrames using unions instead of joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum every non-key column per key, using 0 where no input has a value.

    For aggregates with different columns, this acts as a null-safe full outer join.
    """
    combined = union_all(dfs)
    totals = [
        expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*totals)
