"""Collect the distinct dates in a DataFrame, for jobs that process one day at a time."""

from datetime import date

from pyspark.sql import DataFrame


def collect_distinct_dates(df: DataFrame, date_column: str) -> set[date | None]:
    """Collect a column's distinct dates to the driver. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(date_column).distinct().collect()}
