"""Skew-resistant joins for cases that Spark cannot balance automatically."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from fareline.operators.sequences import Sequences
from fareline.workspace import stage


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    *,
    left_hot: Mapping | None = None,
    right_hot: Mapping | None = None,
) -> DataFrame:
    """Perform an inner or left join on `key`, salting each side's hot keys (from `find_hot_keys`).

    A hot key's rows are distributed across salt buckets, and the matching rows on the other side are replicated
    to every bucket. Every key in `right_hot` must occur in `right`. Without hot keys this is a plain join.

    Adaptive query execution is not enough here. It splits neither the right side of a left join nor a join
    with an aggregate, and it detects skew from input size while the cost may lie in the output.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be salted, not {how!r}")
    salt_cols = []
    if left_hot:
        left, right = _add_salt(left, right, key, left_hot, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot:
        right, left = _add_salt(
            right.withColumn("_matched", lit(True)), left, key, right_hot, "_right_salt"
        )
        salt_cols.append("_right_salt")
    joined = left.join(right, [key, *salt_cols], how)
    if right_hot:
        # Drop replicated left rows with no match in their salt bucket, since they match in another bucket.
        joined = joined.filter(
            isnotnull("_matched") | isnull(key) | ~col(key).isin(list(right_hot))
        )
    return joined.drop("_matched", *salt_cols)


def _add_salt(
    skewed: DataFrame, other: DataFrame, key: str, hot_keys: Mapping, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    buckets_by_key = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    num_buckets = when(
        col(key).isin(list(hot_keys)), buckets_by_key[col(key)]
    ).otherwise(1)
    # Hash the row contents so that the salt is deterministic across task retries.
    salt = pmod(F.hash(*skewed.columns), num_buckets)
    return skewed.withColumn(salt_col, salt), other.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )


def repartition_for_join(df: DataFrame, key: str, hot_keys: Mapping) -> DataFrame:
    """Repartition `df` ahead of an aggregation by `key` and other columns, followed by a join on `key`.

    Without `hot_keys`, both steps reuse one shuffle. Otherwise `df` is unchanged and each step shuffles separately.
    """
    return df if hot_keys else df.repartition(key)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` with an aggregated lookup table that has few rows per key.

    Spark would reuse the aggregate's partitioning, which prevents it from splitting skewed partitions. A staged
    lookup is broadcast if it is small enough, and otherwise gets a new shuffle that allows splitting.
    """
    return df.join(stage(lookup), on, how)


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `lookup`. If there are few such keys, `df` is not shuffled."""
    return lookup_join(df, lookup.select(key).distinct(), key, "semi")


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tolerance: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join of rows with the same `key` whose `time_col` differs by at most `tolerance`.

    Time buckets are twice as wide as the tolerance, so a right row can match in only two. Adding the bucket to the
    join key splits hot keys by time and avoids comparing distant rows. The result keeps the left timestamp.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    micros = unix_micros(time_col)
    right_micros = col("_micros")

    def floor_to_bucket(epoch_micros: Column) -> Column:
        return epoch_micros - pmod(epoch_micros, lit(2 * tolerance_micros))

    bucketed_right = (
        right.withColumnRenamed(key, "_key")
        .withColumn("_micros", micros)
        .withColumn(
            "_slot",
            explode(
                array(
                    floor_to_bucket(right_micros - tolerance_micros),
                    floor_to_bucket(right_micros + tolerance_micros),
                )
            ),
        )
        .drop(time_col)
    )
    join_condition = (
        (col(key) == col("_key"))
        & (floor_to_bucket(micros) == col("_slot"))
        & (F.abs(micros - right_micros) <= tolerance_micros)
    )
    return left.join(bucketed_right, join_condition, how).drop(
        "_key", "_micros", "_slot"
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_time_col: str,
    history_order: Sequence[str],
) -> DataFrame:
    """Join each event to the history record in effect for its key at the event time.

    `history_order` lists the effective-from column, followed by any tie-breakers (the greatest wins).
    Records with a null effective time are ignored. Events before the first record get nulls, and
    no event is duplicated. Apart from `key`, the two sides must have different column names.
    """
    effective_from_col = history_order[0]
    value_cols = [
        column for column in history.columns if column not in (key, *history_order)
    ]
    entries = history.dropna(subset=[key, effective_from_col]).select(
        key,
        col(effective_from_col).alias("_since"),
        struct(*history_order, *value_cols).alias("_entry"),
    )
    event_times = events.select(
        key, col(event_time_col).alias("_since"), lit(True).alias("_asks")
    )
    timeline = entries.withColumn("_asks", lit(False)).unionByName(
        event_times, allowMissingColumns=True
    )
    effective_entries = (
        Sequences.split(timeline.distinct(), [key], ["_since", "_asks", "_entry"])
        .with_running_max("_held", col("_entry"))
        .rows.filter("_asks")
        .select(key, col("_since").alias(event_time_col), col("_held").alias("_entry"))
    )
    return events.join(effective_entries, [key, event_time_col], "left").select(
        *events.columns, "_entry.*"
    )
