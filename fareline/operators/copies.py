"""Compress and restore heavily duplicated rows around a salted join, where identical rows get the same salt."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from fareline.operators.unions import union_all


def compress_duplicates(df: DataFrame, key: str, hot_keys: Collection) -> DataFrame:
    """For `hot_keys`, replace each group of n identical rows with about sqrt(n) distinct rows holding their counts."""
    if not hot_keys:
        return df
    is_hot = isnotnull(key) & col(key).isin(list(hot_keys))
    compressed = (
        df.filter(is_hot)
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _total"), expr("ceil(sqrt(count(*))) AS _pack_size"))
        .withColumn("_pack_start", expr("explode(sequence(0, _total - 1, _pack_size))"))
        .withColumn("_pack_size", expr("least(_pack_size, _total - _pack_start)"))
        .drop("_total")
    )
    return union_all([df.filter(~is_hot), compressed])


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse `compress_duplicates` by repeating each compressed row `_pack_size` times."""
    if "_pack_size" not in df.columns:
        return df
    expanded = df.withColumn("_copy", expr("explode_outer(sequence(1, _pack_size))"))
    return expanded.drop("_pack_size", "_pack_start", "_copy")
