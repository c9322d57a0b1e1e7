"""Counts the distinct members linked to each group through a join key, such as customers through orders.

A placeholder key, like a blank order id, may occur in every group and be linked to every member. Joining on it
would produce a Cartesian product, so members of the hottest keys are excluded from the join and counted as sets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import repartition_for_join, salted_join
from fareline.operators.measures import (
    CountDistinct,
    GroupingLevels,
    expand_grouping_levels,
    aggregate_measures,
)
from fareline.workspace import stage

# Each combination of placeholder keys defines a class of members. Hot keys beyond this limit use a salted join.
MAX_PLACEHOLDERS = 10


class KeyMembership:
    """The mapping from `key` values to `member` values in `rows`. Keys must not be null.

    Pass a precomputed `find_hot_keys` result for `rows` as `hot` to avoid an extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        member: str,
        max_placeholders: int = MAX_PLACEHOLDERS,
        hot: Mapping | None = None,
    ):
        self.rows = rows.select(key, member)
        self.key = key
        self.member = member
        self.hot = find_hot_keys(rows, key) if hot is None else hot
        self.placeholders = sorted(self.hot, key=self.hot.get, reverse=True)[
            :max_placeholders
        ]
        self.is_placeholder = col(key).isin(self.placeholders)

    def attach(self, rows: DataFrame, how: str, totals: bool = False) -> DataFrame:
        """Join `rows` (few per key) to each member of their key, with that link's row count as `copies`.

        A placeholder's links are collapsed into one with a null member. With `totals`, each key gets an extra
        link with a null member, flagged `is_total`, whose `copies` is the sum over the key's other links.
        """
        partitioned = repartition_for_join(self.rows, self.key, self.hot)
        has_member = ~self.is_placeholder
        flag_cols = []
        if totals:
            partitioned = partitioned.withColumn(
                "is_total", explode(lit([True, False]))
            )
            has_member = has_member & ~col("is_total")
            flag_cols = ["is_total"]
        links = (
            partitioned.withColumn(self.member, when(has_member, col(self.member)))
            .groupBy(self.key, self.member, *flag_cols)
            .agg(count("*").alias("copies"))
        )
        keys_to_salt = {
            key: num_tasks
            for key, num_tasks in self.hot.items()
            if key not in self.placeholders
        }
        return salted_join(rows, links, self.key, how, right_hot=keys_to_salt)

    def left_out(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        output_col: str,
        levels: GroupingLevels | None = None,
    ) -> list[DataFrame]:
        """Count, as `output_col`, the members linked to each group only through placeholder keys.

        Adding this to the group's count of attached members makes it exact. Pass the returned DataFrames to
        `union_and_sum`; the list is empty if there are no placeholders. `levels` works as in `aggregate_measures`.
        """
        if not self.placeholders:
            return []
        group_keys = stage(
            rows.select(self.key, struct(*group_cols).alias("_group")).distinct()
        )
        # A member's class is a bitmask of the placeholders that it is linked to.
        placeholder_bit = call_function(
            "shiftleft", lit(1), array_position(lit(self.placeholders), col(self.key))
        )
        placeholder_links = self.rows.filter(self.is_placeholder).dropna()
        member_classes = stage(
            placeholder_links.groupBy(self.member).agg(
                bit_or(placeholder_bit).alias("_class")
            )
        )

        group_placeholders = group_keys.filter(self.is_placeholder)
        members = (
            self.attach(group_keys, "inner")
            .select("_group", self.member)
            .distinct()
            .join(member_classes, self.member)
        )
        if levels:
            group = struct("level", *group_cols).alias("_group")
            group_placeholders = expand_grouping_levels(
                group_placeholders.select(self.key, "_group.*"), levels
            ).select(self.key, group)
            attached_counts = aggregate_measures(
                members.select(self.member, "_class", "_group.*"),
                ["_class", *group_cols],
                {
                    level: ("_class", *level_keys)
                    for level, level_keys in levels.items()
                },
                _attached=CountDistinct(self.member),
            ).select(group, "_class", "_attached")
        else:
            attached_counts = members.groupBy("_group", "_class").agg(
                count("*").alias("_attached")
            )

        group_classes = (
            member_classes.groupBy("_class")
            .agg(count("*").alias("_size"))
            .withColumn(self.key, explode(lit(self.placeholders)))
            .filter(col("_class").bitwiseAND(placeholder_bit) != 0)
            .join(group_placeholders, self.key)
            .select("_group", "_class", "_size")
            .distinct()
        )
        missing_count = expr("_size - coalesce(_attached, 0)").alias(output_col)
        return [
            group_classes.join(attached_counts, ["_group", "_class"], "left").select(
                "_group.*", missing_count
            )
        ]
