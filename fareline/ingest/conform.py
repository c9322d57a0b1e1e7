"""Conform uncleaned export records to the schema of a raw table."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fareline.functions.cleaning import (
    bare_amount,
    bare_text,
    parse_decimal,
    clean_text_artifacts,
)
from fareline.functions.money import zero_if_null
from fareline.sources.layouts import ExportLayout


def conform_to_layout(
    records: DataFrame, layout: ExportLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns unchanged, followed by the cleaned layout columns. Drop all other columns.

    Missing text becomes '', and missing or invalid amounts become 0. Absent columns get the same defaults.
    """
    missing_cols = {
        column: lit(None).cast("string")
        for column in set(layout.columns) - set(records.columns)
    }
    # Cleaning references each value several times, so trim in a separate projection to evaluate it only once.
    trimmed = records.withColumns(missing_cols).select(*keep, *_unwrap_columns(layout))
    return trimmed.select(*keep, *_clean_columns(layout))


@cache
def _unwrap_columns(layout: ExportLayout) -> list[Column]:
    return [
        (bare_amount if name in layout.amounts else bare_text)(col(name)).alias(name)
        for name in layout.columns
    ]


@cache
def _clean_columns(layout: ExportLayout) -> list[Column]:
    return [
        (
            zero_if_null(parse_decimal(col(name)))
            if name in layout.amounts
            else clean_text_artifacts(col(name))
        ).alias(name)
        for name in layout.columns
    ]
