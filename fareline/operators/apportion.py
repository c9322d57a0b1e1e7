"""Allocate the rows of each group to options in proportion to the options' weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from fareline.operators.sequences import Sequences


def assign_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, spacing each group's rows evenly between 0 and 1 by `order_by`, which must have no ties."""
    sequences = Sequences.split(df, keys, order_by)
    group_sizes = sequences.rows.groupBy(*keys).agg(count("*").alias("_size"))
    ranked = sequences.with_running_sum("_place", lit(1)).rows.join(
        group_sizes, list(keys)
    )
    return ranked.select(*df.columns, expr("(_place - 0.5D) / _size AS position"))


def allocate_by_weight(
    df: DataFrame, options: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Join each row to the option in its group whose range contains its `position`, then drop `position`.

    Sorted by `order_by`, the options cover consecutive ranges between 0 and 1, each sized by its share of the
    group's `weight`. Each group must have only a few options. If rows were positioned by their preferred
    option, in the same order, they are shifted as little as the proportions allow.
    """
    window = Window.partitionBy(*keys)
    ranges = options.withColumns(
        {
            "_through": F.sum("weight").over(window.orderBy(*order_by)),
            "_total": F.sum("weight").over(window),
        }
    )
    return (
        df.join(ranges, list(keys))
        .filter(
            "position * _total >= _through - weight AND position * _total < _through"
        )
        .drop("position", "weight", "_through", "_total")
    )
