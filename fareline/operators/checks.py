"""Declarative data quality tests on columns. Failures are returned as data rather than raised."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)

from fareline.operators.unions import union_all


class ColumnTest(NamedTuple):
    """The names of the tests to run on one column of a model."""

    model: str
    column: str
    tests: tuple[str, ...]


def unique_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values with their counts as `n_records`."""
    counts = (
        rows.dropna(subset=column).groupBy(column).agg(count("*").alias("n_records"))
    )
    return counts.filter("n_records > 1")


def not_null_violations(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(isnull(column))


def run_tests(
    models: Mapping[str, DataFrame], column_tests: Iterable[ColumnTest]
) -> DataFrame:
    """Return one row per model, column and test with its number of `failures`. Each model is scanned once."""
    by_model = defaultdict(list)
    for model, column, tests in column_tests:
        by_model[model] += [(column, test) for test in tests]
    results = union_all(
        _count_failures(models[model], tests).select(lit(model).alias("model"), "*")
        for model, tests in by_model.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def _count_failures(rows: DataFrame, tests: list[tuple[str, str]]) -> DataFrame:
    """Count failures per test, grouping by the values that must be unique and counting nulls in the same pass."""
    unique_columns = [column for column, test in tests if test == "unique"]
    values = [col(column).cast("string") for column in unique_columns] or [lit("")]
    null_counts = [
        count_if(isnull(column)).alias(f"_nulls_{index}")
        for index, (column, _) in enumerate(tests)
    ]
    groups = rows.select(
        "*", posexplode(array(*values)).alias("_column", "_value")
    ).groupBy("_column", "_value")

    def build_failure_count(index: int, column: str, test: str) -> Column:
        if test == "unique":
            return expr(
                f"count_if(_column = {unique_columns.index(column)} AND _value IS NOT NULL AND _rows > 1)"
            )
        if test == "not_null":
            return expr(f"coalesce(sum(_nulls_{index}) FILTER (WHERE _column = 0), 0)")
        raise ValueError(f"unknown test {test!r}")

    results = (
        struct(*map(lit, spec), build_failure_count(index, *spec))
        for index, spec in enumerate(tests)
    )
    totals = groups.agg(count("*").alias("_rows"), *null_counts).agg(
        array(*results).alias("found")
    )
    return totals.select(inline("found").alias("column_name", "test", "failures"))
