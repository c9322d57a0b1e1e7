"""Deduplicate to one row per key. Uses aggregations, so duplicates of a hot key are combined before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. `count_as` names an optional column of per-key row counts.

    Null keys form their own group, and nulls sort first. Ties are broken by the remaining columns, so the
    result is deterministic regardless of input order or partitioning.
    """
    return _keep_one_per_key(F.min, df, keys, order_by, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`. Otherwise the same as `keep_first`."""
    return _keep_one_per_key(F.max, df, keys, order_by, count_as)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    count_columns = [count_as] if count_as else []
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_kept"),
        *(count("*").alias(name) for name in count_columns),
    )
    select_exprs = [
        f"`{column}`" if column in keys else f"_kept.`{column}`"
        for column in df.columns
    ]
    return deduplicated.selectExpr(*select_exprs, *count_columns)
