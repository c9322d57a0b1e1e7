"""Tests that skew-aware joins match plain or brute-force joins and distribute hot keys across partitions."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from fareline.operators.copies import compress_duplicates, expand_duplicates
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import (
    as_of_join,
    band_join,
    lookup_join,
    salted_join,
    semi_join,
)
from fareline.operators.links import KeyMembership
from fareline.operators.measures import (
    CountDistinct,
    expand_grouping_levels,
    aggregate_measures,
)
from fareline.operators.unions import union_and_sum
from fareline.plans.fact import deduped_order_fact, order_fact
from fareline.session import temporary_settings
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import at, make_mapping_df, make_orders_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, value_col: str, seed: int, num_rows: int) -> DataFrame:
    rng = Random(seed)
    keys = rng.choices(
        ["hot", f"only {value_col}", None, *"abcdef"], [6, 4, 2, *[1] * 6], k=num_rows
    )
    return spark.createDataFrame(
        [(key, rng.randrange(12)) for key in keys], f"key string, {value_col} int"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def replicate_with_hot_key(
    template_df: DataFrame, num_rows: int, hot_key_interval: int
) -> DataFrame:
    """Replicate one row with unique order IDs, except that one in every `hot_key_interval` rows gets ID 0."""
    numbered_df = template_df.withColumn(
        "number", explode(sequence(lit(1), lit(num_rows)))
    )
    return numbered_df.withColumn(
        "order_id", expr(f"string(if(number % {hot_key_interval} = 0, 0, number))")
    ).drop("number")


def test_find_hot_keys_allocates_tasks_in_proportion_to_frequency(spark):
    df = spark.range(64_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == {-1: 11}
    assert (
        find_hot_keys(df.filter("key > 0"), "key")
        == find_hot_keys(df.limit(0), "key")
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("sides", [("left",), ("right",), ("left", "right")])
def test_salted_join_matches_plain_join(spark, how, sides):
    tables = {
        "left": make_skewed_df(spark, "x", 1, 150),
        "right": make_skewed_df(spark, "y", 2, 200),
    }
    hot_keys = {f"{side}_hot": find_hot_keys(tables[side], "key") for side in sides}
    assert all("hot" in keys for keys in hot_keys.values())
    assert_same_rows(
        salted_join(*tables.values(), "key", how, **hot_keys),
        tables["left"].join(tables["right"], "key", how),
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="only inner and left"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_compress_duplicates_yields_distinct_hot_key_rows_and_round_trips(spark):
    df = make_skewed_df(spark, "x", 3, 2000)
    compressed_df = compress_duplicates(df, "key", ["hot"])
    hot_key_rows = collect_tuples(compressed_df.filter("key = 'hot'"))
    assert (
        len(set(hot_key_rows))
        == len(hot_key_rows)
        < df.filter("key = 'hot'").count() / 4
    )
    assert_same_rows(expand_duplicates(compressed_df), df)


def test_order_fact_mitigates_skew_from_duplicate_mapping_rows(spark):
    orders = replicate_with_hot_key(make_orders_df(spark, {}), 6000, 6000)
    mapping = replicate_with_hot_key(make_mapping_df(spark, {}), 6000, 3)
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        assert largest_task_share(orders.join(mapping, "order_id", "left")) > 0.25
        assert largest_task_share(order_fact(orders, mapping)) < 0.15


def test_deduped_order_fact_mitigates_skew_from_duplicate_orders(spark):
    orders = replicate_with_hot_key(make_orders_df(spark, {}), 6000, 3)
    mapping = replicate_with_hot_key(make_mapping_df(spark, {}), 6000, 6000)
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        assert largest_task_share(deduped_order_fact(orders, mapping)) < 0.15


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        assert largest_task_share(df.join(counts_df, "key")) > 0.33
        assert largest_task_share(lookup_join(df, counts_df, "key")) < 0.1


@pytest.mark.parametrize("max_placeholders", [0, 1, 3])
def test_distinct_counts_are_exact_without_joining_placeholder_members(
    spark, max_placeholders
):
    rng = Random(8)

    def random_key() -> str:
        return (
            rng.choice(("", "", "0", "n/a"))
            if rng.random() < 0.4
            else str(rng.randrange(1, 200))
        )

    member_rows = [(random_key(), rng.choice((None, *range(150)))) for _ in range(600)]
    group_rows = [(random_key(), rng.choice((None, *range(40)))) for _ in range(150)]
    membership = KeyMembership(
        spark.createDataFrame(member_rows, "key string, member int"),
        "key",
        "member",
        max_placeholders,
    )
    groups_df = spark.createDataFrame(group_rows, "key string, day int")
    assert len(membership.placeholders) == max_placeholders

    counts_df = (
        membership.attach(groups_df, "left")
        .groupBy("day")
        .agg(count_distinct("member").alias("members"))
    )
    expected_df = (
        groups_df.join(membership.rows, "key", "left")
        .groupBy("day")
        .agg(count_distinct("member").alias("members"))
    )
    assert_same_rows(
        union_and_sum(
            ["day"], counts_df, *membership.left_out(groups_df, ["day"], "members")
        ),
        expected_df,
    )


def test_placeholder_member_counts_are_exact_at_every_grouping_level(spark):
    rng, keys = Random(9), ["day", "hour"]
    levels = {"both": keys, "day": ["day"], "hour": ["hour"], "all": []}

    def random_key() -> str | None:
        return (
            rng.choice(("", "", "0", "n/a", None))
            if rng.random() < 0.4
            else str(rng.randrange(1, 200))
        )

    member_rows = [(random_key(), rng.choice((None, *range(150)))) for _ in range(600)]
    group_rows = [
        (random_key(), rng.choice((None, *range(9))), rng.choice((None, *range(4))))
        for _ in range(150)
    ]
    membership = KeyMembership(
        spark.createDataFrame(member_rows, "key string, member int"),
        "key",
        "member",
        max_placeholders=2,
    )
    groups_df = spark.createDataFrame(group_rows, "key string, day int, hour int")
    assert (len(membership.hot), len(membership.placeholders)) == (3, 2)

    counts_df = aggregate_measures(
        membership.attach(groups_df, "left"),
        keys,
        levels,
        members=CountDistinct("member"),
    )
    expanded_df = expand_grouping_levels(
        groups_df.join(membership.rows, "key", "left"), levels
    )
    expected_df = expanded_df.groupBy("level", *keys).agg(
        count_distinct("member").alias("members")
    )
    assert_same_rows(
        union_and_sum(
            ["level", *keys],
            counts_df,
            *membership.left_out(groups_df, keys, "members", levels),
        ),
        expected_df,
    )


@pytest.mark.parametrize("max_placeholders", [0, 1])
def test_attach_joins_each_row_to_one_total_row_with_key_count(spark, max_placeholders):
    membership = KeyMembership(
        make_skewed_df(spark, "member", 6, 300).dropna(),
        "key",
        "member",
        max_placeholders,
    )
    df = make_skewed_df(spark, "x", 7, 60)
    totals_df = membership.attach(df, "left", totals=True).filter(
        "is_total IS NOT FALSE"
    )
    expected_df = df.join(
        membership.rows.groupBy("key").agg(count("*").alias("copies")), "key", "left"
    )
    assert_same_rows(totals_df.select("key", "x", "copies"), expected_df)


def test_semi_join_preserves_duplicates_without_fan_out(spark):
    left_df = make_skewed_df(spark, "x", 4, 100)
    right_df = make_skewed_df(spark, "y", 5, 20)
    assert_same_rows(
        semi_join(left_df, right_df, "key"), left_df.join(right_df, "key", "semi")
    )


def test_band_join_returns_each_pair_within_tolerance_once(spark):
    rng, tolerance = Random(6), timedelta(hours=3)

    def generate_events() -> list[tuple]:
        offsets = (
            timedelta(hours=rng.randint(-12, 12), microseconds=rng.randint(0, 1))
            for _ in range(80)
        )
        return [
            (rng.choice("aab"), at("1970-01-01") + offset, event_id)
            for event_id, offset in enumerate(offsets)
        ]

    left = [*generate_events(), ("a", at("1970-01-01 15:00:01"), -1)]
    right = generate_events()
    dfs = [
        spark.createDataFrame(rows, f"key string, time timestamp, {id_col} int")
        for rows, id_col in ((left, "x"), (right, "y"))
    ]
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] == b[0] and abs(a[1] - b[1]) <= tolerance
    ]
    assert_rows(band_join(*dfs, "key", "time", tolerance).select("x", "y"), expected)
    assert_rows(
        band_join(*dfs, "key", "time", tolerance, "left").select("x", "y"),
        [*expected, (-1, None)],
    )


def test_as_of_join_selects_latest_record_at_or_before_event_time(spark):
    rng = Random(7)
    events = [
        (rng.choice(("a", "a", "b", "c", None)), rng.choice((*range(12), None)))
        for _ in range(150)
    ]
    history = [
        (
            rng.choice(("a", "a", "b", None)),
            rng.choice((3, 4, 8, 9, None)),
            i,
            rng.choice((*"xyz", None)),
        )
        for i in range(60)
    ]

    def get_value_as_of(key, time):
        candidates = [
            e[1:]
            for e in history
            if None not in (key, time, e[1]) and e[0] == key and e[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, time int"),
        spark.createDataFrame(
            history, "key string, since int, number int, value string"
        ),
        "key",
        "time",
        ["since", "number"],
    )
    assert_rows(
        joined_df.select("key", "time", "value"),
        [(*event, get_value_as_of(*event)) for event in events],
    )
