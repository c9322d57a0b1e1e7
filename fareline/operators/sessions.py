"""Sessionizes each key's events based on inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, pmod, unix_micros, when

MICROS_PER_SECOND = 1_000_000


def with_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add `session_start`, the first timestamp of each event's session. `events` is read twice.

    A gap of more than `gap_seconds` starts a new session. Keys and timestamps must not be null.

    Time buckets are as wide as the gap, so events in a bucket always share a session. Only the buckets
    are sorted, and their number is bounded by the time range even for the hottest key.
    """
    micros = unix_micros(time_col)
    bucketed = events.withColumn(
        "_slot", micros - pmod(micros, lit(gap_seconds * MICROS_PER_SECOND))
    )
    intervals = bucketed.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    sessions = sessionize_intervals(intervals, keys, "_first", "_last", gap_seconds)
    return bucketed.join(sessions, [*keys, "_slot"]).select(
        *events.columns, "session_start"
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add `session_start` to each key's time intervals, which must not overlap."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    is_same_session = (
        unix_micros(start_col) - unix_micros(lag(end_col).over(window))
        <= gap_seconds * MICROS_PER_SECOND
    )
    with_starts = intervals.withColumn(
        "session_start", when(is_same_session, None).otherwise(col(start_col))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))
