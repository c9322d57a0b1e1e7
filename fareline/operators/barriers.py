"""Prevent predicate pushdown from re-evaluating an expensive column for each filter on it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` so that later filters reuse their values. The rows are unchanged.

    Spark pushes a filter below a projection by inlining the expression of every column it references. That
    has no benefit for a parsed or cleaned value, which cannot be used for data skipping. Exploding a
    one-element array blocks those filters, while filters on other columns are still pushed down to the scan.
    """
    for column in columns:
        df = df.withColumn(column, expr(f"explode(array(`{column}`))"))
    return df
