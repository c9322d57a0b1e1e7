"""Tests that operators match brute-force implementations on small datasets with ties, nulls and a hot key."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_seconds, when

from fareline.operators.apportion import allocate_by_weight, assign_positions
from fareline.operators.checks import ColumnTest, run_tests
from fareline.operators.components import connected_components
from fareline.operators.dedupe import keep_first, keep_last
from fareline.operators.measures import (
    CountDistinct,
    Sum,
    expand_grouping_levels,
    aggregate_measures,
)
from fareline.operators.random_walk import compute_pagerank
from fareline.operators.ranking import compute_exact_percentiles, with_rank, with_share
from fareline.operators.regression import estimate_fixed_effects_slope
from fareline.operators.sequences import Sequences
from fareline.operators.sessions import with_sessions
from fareline.operators.unions import union_and_sum
from fareline.session import temporary_settings
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import at
from tests.sessions import LARGE_DATA_SETTINGS


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    rng = Random(1)
    keys = rng.choices(("hot", "a", "b", None), (6, 2, 1, 1), k=300)
    records = [
        (key, position, rng.choice((*range(9), None)))
        for position, key in enumerate(keys)
    ]
    return spark.createDataFrame(
        rng.sample(records, len(records)), "key string, place int, value int"
    )


def test_deduplication_keeps_one_row_per_key_regardless_of_partitioning(rows):
    groups = defaultdict(list)
    for key, position, value in sorted(
        collect_tuples(rows), key=lambda row: (row[2] is not None, row[2], row[1])
    ):
        groups[key].append((key, position, value))
    assert_rows(
        keep_first(rows, ["key"], ["value"], "n"),
        [(*group[0], len(group)) for group in groups.values()],
    )
    assert_rows(
        keep_last(rows.repartition(3), ["key"], ["value"]),
        [group[-1] for group in groups.values()],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_aggregate_measures_matches_builtin_aggregates(rows, keys):
    is_even = col("place") % 2 == 0
    actual_df = aggregate_measures(
        rows,
        keys,
        a=CountDistinct("value"),
        b=CountDistinct("value", col("place") < 20),
        c=CountDistinct("place", col("value") > 6),
        d=Sum("value", is_even),
        e=Sum("value", lit(False)),
    )
    expected_df = rows.groupBy(*keys).agg(
        expr("count(DISTINCT value) AS a"),
        expr("count(DISTINCT value) FILTER (WHERE place < 20) AS b"),
        expr("count(DISTINCT place) FILTER (WHERE value > 6) AS c"),
        F.sum(when(is_even, col("value"))).alias("d"),
        expr("0L AS e"),
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("condition", ["true", "value IS NULL", "false"])
def test_aggregate_measures_by_level_matches_expanded_grouping_levels(rows, condition):
    levels = {"both": ("key", "slot"), "key": ("key",), "slot": ("slot",), "all": ()}
    df = (
        rows.union(rows)
        .filter(condition)
        .withColumn("slot", expr("nullif(place % 4, 0)"))
    )
    measures = {
        "a": CountDistinct("value"),
        "b": CountDistinct("value", col("place") % 3 == 0),
        "c": CountDistinct("place", col("value") > 6),
        "d": CountDistinct("value", col("place") % 4 > 1),
        "e": Sum("value"),
    }
    expected_df = aggregate_measures(
        expand_grouping_levels(df, levels), ["level", "key", "slot"], **measures
    )
    assert_same_rows(
        aggregate_measures(df, ["key", "slot"], levels, **measures), expected_df
    )


def test_union_and_sum_groups_null_keys_and_fills_missing_values_with_zero(spark):
    left_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, x int")
    right_df = spark.createDataFrame([("b", 3), (None, 4)], "key string, y int")
    assert_rows(
        union_and_sum(["key"], left_df, right_df),
        [("a", 1, 0), ("b", 0, 3), (None, 2, 4)],
    )


@pytest.mark.parametrize("arrange", [Sequences, Sequences.split])
def test_sequences_match_window_functions_partitioned_by_key(rows, arrange):
    sequences = (
        arrange(rows, ["key"], ["place"])
        .with_previous("before", col("value"))
        .with_running_sum("total", col("place"))
        .with_running_max("most", col("value"))
    )
    over = "OVER (PARTITION BY key ORDER BY place)"
    expected_df = rows.selectExpr(
        "*",
        f"lag(value) {over} before",
        f"sum(place) {over} total",
        f"max(value) {over} most",
    )
    assert_same_rows(sequences.rows.select(expected_df.columns), expected_df)


def test_with_rank_matches_rank_window_function(rows):
    non_null_df = rows.dropna(subset="value")
    expected_df = non_null_df.selectExpr(
        "*", "bigint(rank() OVER (PARTITION BY key ORDER BY value DESC)) AS rank"
    )
    assert_same_rows(with_rank(non_null_df, ["key"], "value", "rank"), expected_df)


def test_with_share_returns_null_when_total_is_zero(spark):
    assert_rows(with_share(spark.range(1, 4, 2), "id", "share"), [(1, 0.25), (3, 0.75)])
    assert_rows(
        with_share(spark.range(-1, 2, 2), "id", "share"), [(-1, None), (1, None)]
    )


def test_exact_percentiles_match_numpy_inverted_cdf(rows):
    groups = defaultdict(list)
    for key, _, value in collect_tuples(rows.dropna(subset="value")):
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.percentile(values, [10, 50, 100], method="inverted_cdf"),
        )
        for key, values in groups.items()
    ]
    assert_rows(
        compute_exact_percentiles(
            rows, ["key"], "value", {"low": 10, "median": 50, "top": 100}
        ),
        expected,
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_session_ends_only_when_gap_exceeds_timeout(spark, settings):
    rng, expected = Random(2), []
    for key in "ab":
        sessions = [[-500]]
        for gap in rng.choices((0, 1, 59, 60, 61, 119, 500), k=150):
            epoch_seconds = sessions[-1][-1] + gap
            if gap > 60:
                sessions.append([])
            sessions[-1].append(epoch_seconds)
        expected += [
            (key, epoch_seconds, session[0])
            for session in sessions
            for epoch_seconds in session
        ]
    events = [
        (key, at("1970-01-01") + timedelta(seconds=epoch_seconds))
        for key, epoch_seconds, *_ in expected
    ]
    with temporary_settings(spark, settings):
        sessionized_df = with_sessions(
            spark.createDataFrame(events, "key string, time timestamp"),
            ["key"],
            "time",
            60,
        )
        assert_rows(
            sessionized_df.select(
                "key", unix_seconds("time"), unix_seconds("session_start")
            ),
            expected,
        )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = [f"link {i}" for i in Random(3).sample(range(1000), 100)]
    spokes = [f"spoke {i}" for i in range(60)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("", "x"),
        ("x", ""),
        ("alone", "alone"),
    ]
    components = defaultdict(set)
    for node, label in collect_tuples(
        connected_components(spark.createDataFrame(edges, ["a", "b"]))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        {"alone"},
        {"", "x"},
        {"hub", *spokes},
        set(chain),
    ]


def test_pagerank_converges_to_closed_form_solution(spark):
    weights = np.array([[1, 3, 0, 0], [0, 0, 2, 5], [4, 0, 0, 1], [0, 0, 0, 0]])
    damping = 0.2
    edges = [
        (str(src), str(dst), int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    start_probs = weights.sum(1) / weights.sum()
    scores = np.linalg.solve(
        np.eye(4)
        - damping * (weights / np.maximum(weights.sum(1, keepdims=True), 1)).T,
        start_probs,
    )

    edges_df = spark.createDataFrame(edges, ["source", "target", "weight"])
    actual = sorted(collect_tuples(compute_pagerank(edges_df, damping, 1e-5)))
    assert [row[1] for row in actual] == pytest.approx(start_probs)
    assert [row[2] for row in actual] == pytest.approx(scores / scores.sum(), abs=1e-5)


def test_fixed_effects_slope_matches_ols_with_stratum_dummies(spark):
    rng = np.random.default_rng(4)
    stratum = rng.integers(0, 5, 200)
    x = stratum + rng.normal(size=200)
    y = -2 * x + 10 * stratum + rng.normal(size=200)
    design_matrix = np.column_stack([x, np.eye(5)[stratum]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
    std_error = np.sqrt(
        rss / (200 - 6) * np.linalg.inv(design_matrix.T @ design_matrix)[0, 0]
    )

    observations = [
        ("varied", *row) for row in zip(stratum.tolist(), x.tolist(), y.tolist())
    ]
    edge_cases = [
        ("varied", 0, None, 1.0),
        ("flat", 0, 0.1, 1.0),
        ("flat", 0, 0.1, 2.0),
    ]
    df = spark.createDataFrame(
        observations + edge_cases, "key string, stratum int, x double, y double"
    )
    expected = [
        ("varied", 200, float(coefficients[0]), float(std_error)),
        ("flat", 2, None, None),
    ]
    assert_rows(
        estimate_fixed_effects_slope(df, ["key"], ["stratum"], "x", "y"), expected
    )


def test_allocate_by_weight_assigns_rows_proportionally(spark):
    people_df = spark.range(70).selectExpr(
        "if(id < 60, 'town', 'village') AS place", "id"
    )
    weights_df = spark.createDataFrame(
        [
            ("town", "early", 1),
            ("town", "late", 3),
            ("town", "never", 0),
            ("village", "late", 7),
        ],
        "place string, shift string, weight int",
    )
    allocations = collect_tuples(
        allocate_by_weight(
            assign_positions(people_df, ["place"], ["id"]),
            weights_df,
            ["place"],
            ["shift"],
        )
    )
    assert sorted(person_id for _, person_id, _ in allocations) == list(range(70))
    counts = Counter((place, shift) for place, _, shift in allocations)
    assert counts == {
        ("town", "early"): 15,
        ("town", "late"): 45,
        ("village", "late"): 10,
    }


def test_column_tests_count_duplicate_values_and_null_rows(spark):
    model_df = spark.createDataFrame(
        [(value,) for value in ("a", "a", "a", "A", "", "", None, None, None)],
        "id string",
    )
    column_tests = [
        ColumnTest(name, "id", ("unique", "not_null")) for name in ("dirty", "empty")
    ]
    assert_rows(
        run_tests({"dirty": model_df, "empty": model_df.limit(0)}, column_tests),
        [
            ("dirty", "id", "unique", 2, False),
            ("dirty", "id", "not_null", 3, False),
            ("empty", "id", "unique", 0, True),
            ("empty", "id", "not_null", 0, True),
        ],
    )
