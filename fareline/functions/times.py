"""Timestamp parsing for exports, and date helpers for grouping reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    when,
)

# Year-month-day and hour:minute:second, with a four-digit year and other fields of one or two digits.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def parse_time(text: Column) -> Column:
    """Parse an exported timestamp string, returning null if its format or value is invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_time_sql(column: str) -> str:
    """Return the Spark SQL equivalent of `parse_time` for a column."""
    return f"if({column} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({column} AS timestamp), NULL)"


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(time), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    """Return whether `date_col` is in `dates`, where None matches null dates."""
    # Compare epoch days because PySpark cannot pass a date with a mistyped year such as 0226 to the JVM.
    matches_date = unix_date(date_col).isin(
        [(day - date(1970, 1, 1)).days for day in dates if day is not None]
    )
    return matches_date | date_col.isNull() if None in dates else matches_date
