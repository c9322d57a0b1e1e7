import random

import pytest
from pyspark.sql.functions import avg, col, lit

from fareline.llm import jobs
from fareline.llm.quality import (
    TOO_SHORT,
    RuleProfile,
    Rule,
    apply_rules,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from fareline.llm.statements import QUALITY_VERDICTS_SQL
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_table,
    generate_text,
    read_texts,
    write_corpus,
)


def test_job_matches_reference_sql(spark, small_dir, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# \n\n"], [9, 4, 2, 1], k=size))
        for size in range(80)
    ]
    data_dir = write_corpus(
        tmp_path,
        make_documents_table(
            [*EDGE_CASE_TEXTS, *repetitive_texts, *read_texts(small_dir)]
        ),
    )
    assert_matches_sql(
        jobs.quality_verdicts(spark, data_dir), data_dir, QUALITY_VERDICTS_SQL
    )


def test_signals_and_rejection_reasons_match_hand_computed_values(spark):
    eight_words = "one two three four five six seven eight"
    texts = [
        f"{eight_words} <x>\n \n \n{eight_words}\n{eight_words}",
        generate_text(1, 40),
        generate_text(2, 40).upper(),
        generate_text(3, 40).replace(" ", "# "),
        " ".join(f"{word} {word}" for word in generate_text(4, 40).split()),
    ]
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_row, *other_rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, texts), report=signal_names)
    )
    assert [first_row[name] for name in signal_names] == [
        25,
        99,
        2,
        1,
        24,
    ] and not first_row.kept
    assert [row.rejected_by for row in other_rows] == [
        None,
        "shouting",
        "symbols",
        "stutter",
    ]
    assert [row.kept for row in other_rows] == [True, False, False, False]


def test_verdicts_agree_with_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .filter(~col("base_failed"))
        .join(labels, "doc_id")
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1


def test_rules_short_circuit_after_first_rejection(spark):
    divide_by_zero_rule = Rule(
        "explosive", lambda document: lit(1) / document["n_words"] > 1
    )
    verdicts_df = apply_rules(
        documents(spark, ["", generate_text(1, 30)]), [TOO_SHORT, divide_by_zero_rule]
    )
    assert [row.rejected_by for row in collect_sorted_by_id(verdicts_df)] == [
        "too_short",
        None,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [
        Rule(name, None) for name in ("idle", "dear", "shadowed", "other", "cheap")
    ]
    costs = {"idle": 1, "dear": 1000, "shadowed": 12, "other": 10, "cheap": 10}
    failures = {
        frozenset({"cheap", "shadowed", "dear"}): 50,
        frozenset({"other"}): 5,
        frozenset({"dear"}): 40,
    }
    ordered_rules = order_rules(rules, RuleProfile(costs, failures))
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "other",
        "dear",
        "idle",
        "shadowed",
    ]


def test_profile_measures_costs_and_counts_failures(spark):
    expensive_rule = Rule("dear", lambda document: document["n_repeat_words"] > 0)
    sample = documents(
        spark, ["a", "b", *(f"{generate_text(seed, 5000)} " * 2 for seed in range(20))]
    )
    profile = profile_rules(sample, [expensive_rule, TOO_SHORT])
    assert profile.failures == {frozenset({"too_short"}): 2, frozenset({"dear"}): 20}
    assert profile.costs["dear"] > profile.costs["too_short"] > 0


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="name of its own"):
        evaluate_quality(documents(spark, []), [TOO_SHORT, TOO_SHORT])
