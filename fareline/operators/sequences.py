"""Ordered window functions that scale to keys too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    spark_partition_id,
    struct,
    when,
)

from fareline.workspace import stage

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Sequences:
    """Rows that form one sequence per key, sorted by `order`, which must be unique within a key.

    When constructed directly, each key is one window partition. With `split`, a key may span many blocks:
    windows then run within each block and are combined with a carry-over aggregate of the preceding blocks.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def split(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Range-partition the rows into blocks of roughly equal size, regardless of key or time skew.

        The blocks are staged because Spark would choose different range boundaries on recomputation.
        """
        blocks = rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        return cls(stage(blocks), keys, order)

    def with_previous(self, output_col: str, value: Column) -> "Sequences":
        """Add the previous row's `value`, like `lag`; null on a key's first row."""
        ordered_value = struct(*self.order, value.alias("value"))
        lagged = self._with_fold(
            output_col, ordered_value, F.max, greatest, last_row=-1
        )
        return replace(
            self, rows=lagged.rows.withColumn(output_col, col(output_col)["value"])
        )

    def with_running_sum(self, output_col: str, value: Column) -> "Sequences":
        """Add the sum of a non-null `value` up to and including each row."""
        return self._with_fold(
            output_col,
            value,
            F.sum,
            lambda carry, block_sum: coalesce(carry + block_sum, block_sum),
        )

    def with_running_max(self, output_col: str, value: Column) -> "Sequences":
        """Add the maximum non-null `value` up to and including each row."""
        return self._with_fold(output_col, value, F.max, greatest)

    def _with_fold(
        self,
        output_col: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
        last_row: int = Window.currentRow,
    ) -> "Sequences":
        running_window = Window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        if BLOCK_COLUMN not in self.rows.columns:
            running_agg = agg_fn(value).over(running_window.partitionBy(*self.keys))
            return replace(self, rows=self.rows.withColumn(output_col, running_agg))

        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            self.rows.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(agg_fn(value).alias("_carry"))
            .withColumn("_carry", agg_fn(col("_carry")).over(carry_window))
            .filter(col("_carry").isNotNull())
            .select(BLOCK_COLUMN, struct(*self.keys).alias("_carry_key"), "_carry")
        )
        # Only a block's first key can have rows in earlier blocks, so there is at most one carry per block.
        joined = self.rows.join(broadcast(carries), BLOCK_COLUMN, "left")
        carry = when(struct(*self.keys) == col("_carry_key"), col("_carry"))
        block_agg = agg_fn(value).over(
            running_window.partitionBy(*self.keys, BLOCK_COLUMN)
        )
        return replace(
            self,
            rows=joined.withColumn(output_col, combine_fn(carry, block_agg)).drop(
                "_carry_key", "_carry"
            ),
        )
