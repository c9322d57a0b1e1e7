"""Exact distinct counts and sums per group, in one pass over the rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

# Named grouping sets: maps each level to its grouping keys.
GroupingLevels = Mapping[str, Sequence[str]]


class CountDistinct(NamedTuple):
    """The number of distinct non-null values in a column, optionally filtered by `where`."""

    column: str
    where: Column | None = None


class Sum(NamedTuple):
    """The sum of a column, optionally filtered by `where`; 0 if no rows match."""

    column: str
    where: Column | None = None


def aggregate_measures(
    rows: DataFrame,
    keys: Sequence[str],
    levels: GroupingLevels | None = None,
    **measures: CountDistinct | Sum,
) -> DataFrame:
    """Return one row per group with the named measures. All `CountDistinct` columns must have the same type.

    Spark expands every input row once per `count_distinct`, even if several differ only in their filter.
    Here each row is expanded once per counted column, and filters are evaluated as boolean flags. The first
    shuffle is by group and value, which distributes a skewed group across all tasks.

    With `levels`, return one row per group at each `level`, with nulls for keys outside that level.
    Only the group aggregates are expanded per level, never the input rows.
    """
    distinct_cols = list(
        dict.fromkeys(
            measure.column
            for measure in measures.values()
            if isinstance(measure, CountDistinct)
        )
    )
    col_index = col("_kind")
    if len(distinct_cols) > 1:
        members = rows.select(
            "*", posexplode(array(*distinct_cols)).alias("_kind", "_member")
        )
    else:
        members = rows.withColumns({"_kind": lit(0), "_member": col(distinct_cols[0])})

    member_aggs, group_aggs = [], []
    for name, measure in measures.items():
        condition = col_index == (
            distinct_cols.index(measure.column)
            if isinstance(measure, CountDistinct)
            else len(distinct_cols) - 1
        )
        if measure.where is not None:
            condition &= measure.where
        if isinstance(measure, CountDistinct):
            member_aggs.append(bool_or(condition).alias(name))
            group_aggs.append(
                F.expr(f"count_if(`{name}` AND _member IS NOT NULL) AS `{name}`")
            )
        else:
            member_aggs.append(F.sum(when(condition, col(measure.column))).alias(name))
            group_aggs.append(F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`"))
    members = members.groupBy(*keys, "_kind", "_member").agg(*member_aggs)
    if not levels:
        return members.groupBy(*keys).agg(*group_aggs)
    return _roll_up(members, keys, levels, measures, group_aggs)


def _roll_up(
    members: DataFrame,
    keys: Sequence[str],
    levels: GroupingLevels,
    measures: Mapping[str, CountDistinct | Sum],
    group_aggs: Sequence[Column],
) -> DataFrame:
    """Roll measures up to every level, given one row per distinct value and finest-grained group.

    Within a coarser group, each value is counted only in the first subgroup that contains it, which makes the
    distinct counts additive. A window partition has at most one row per subgroup, however frequent the value is.
    """
    count_names = [
        name for name, measure in measures.items() if isinstance(measure, CountDistinct)
    ]
    first_seen_flags = {}
    contributions = {name: col(name) for name in measures}
    # Process the coarsest level first so that the other levels' windows reuse its shuffle.
    for level, level_keys in sorted(levels.items(), key=lambda item: len(item[1])):
        if rolled_up_keys := [key for key in keys if key not in level_keys]:
            member_window = Window.partitionBy("_member", "_kind", *level_keys).orderBy(
                *rolled_up_keys
            )
            running_window = member_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            for name in count_names:
                flag_col = f"_{name}_at_{level}"
                first_seen_flags[flag_col] = col(name) & (
                    count_if(name).over(running_window) == 1
                )
                contributions[name] = when(
                    col("level") == level, col(flag_col)
                ).otherwise(contributions[name])

    first_seen_counts = (
        count_if(col(flag_col) & isnotnull("_member")).alias(flag_col)
        for flag_col in first_seen_flags
    )
    base_aggregates = (
        members.withColumns(first_seen_flags)
        .groupBy(*keys)
        .agg(*group_aggs, *first_seen_counts)
    )
    totals = (
        F.sum(contribution).alias(name) for name, contribution in contributions.items()
    )
    return (
        expand_grouping_levels(base_aggregates, levels)
        .groupBy("level", *keys)
        .agg(*totals)
    )


def expand_grouping_levels(rows: DataFrame, levels: GroupingLevels) -> DataFrame:
    """Replicate each row once per `level`, setting keys outside that level to null."""
    level = col("level")
    keys = dict.fromkeys(column for columns in levels.values() for column in columns)
    return rows.withColumn("level", explode(lit(list(levels)))).withColumns(
        {
            key: when(
                level.isin(
                    [name for name, columns in levels.items() if key in columns]
                ),
                col(key),
            )
            for key in keys
        }
    )


def count_rolling_distinct(
    rows: DataFrame, keys: Sequence[str], date_col: str, days: int, **exprs: Column
) -> DataFrame:
    """Count each expression's distinct non-null values per group and date, over a trailing window of `days` days.

    Each occurrence counts from its date until the value occurs again or leaves the window. Only the
    counts per date and duration are exploded over the following days, never the input rows.
    """
    occurrences = (
        rows.select(
            *keys, date_col, *(expr.alias(name) for name, expr in exprs.items())
        )
        .unpivot([*keys, date_col], None, "_measure", "_member")
        .filter("_member IS NOT NULL")
        .distinct()
    )
    next_seen = lead(date_col).over(
        Window.partitionBy(*keys, "_measure", "_member").orderBy(date_col)
    )
    return (
        occurrences.withColumn("_stay", least(datediff(next_seen, date_col), lit(days)))
        .groupBy(*keys, "_measure", date_col, "_stay")
        .count()
        .withColumn(
            date_col, explode(sequence(date_col, date_add(date_col, col("_stay") - 1)))
        )
        .groupBy(*keys, date_col)
        .agg(
            *(
                F.expr(f"sum(if(_measure = '{name}', count, 0)) AS `{name}`")
                for name in exprs
            )
        )
    )
