"""Column helpers shared by the corpus operators."""

import operator
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def empty_if_null(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `func` references it, even inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns of the same name and preserving the rest.

    The struct is expanded through a generator so that downstream filters read its fields without recomputing them.
    """
    temp_col = f"record_{uuid.uuid4().hex}"
    df = df.select("*", struct_col.alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def prefix_sums(
    array_col: Column, op: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's prefix sums with a stride-doubling scan, which is O(n log n) versus O(n^2) for appending.

    `op` may be any associative operation with identity 0, such as the maximum of two offsets.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda total, i: op(total, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return bind_once(array_col, scan)
