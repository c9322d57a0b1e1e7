"""Test that every operator that adds columns to documents handles edge-case input and runs without a shuffle."""

import pytest
from pyspark.sql.functions import lit

from fareline.llm import (
    decontamination,
    encoding,
    languages,
    licences,
    personal_data,
    quality,
    secret_scan,
)
from fareline.llm.token_counts import count_tokens
from tests.llm.corpora import documents, get_executed_plan, generate_text

LONG_TEXT = generate_text(1, 30_000) + " " + "x" * 20_000

# Maps each operator to one output column and its expected value for null or empty text.
EXPECTED_RESULTS = {
    "quality": ("rejected_by", "too_short"),
    "licences": ("licences", []),
    "personal_data": ("personal_data", []),
    "redaction": ("n_redacted", 0),
    "token_counts": ("n_tokens", 0),
    "languages": ("lang_pred", "und"),
    "leaks": ("leaks", []),
    "secrets": ("secrets", []),
    "encoding": ("ids", []),
}


@pytest.fixture(scope="module")
def operators(spark, tokenizer):
    reference_df = documents(spark, [generate_text(2, 200)])
    language_model = languages.train_model(reference_df)
    randomness_model = secret_scan.train_model(
        secret_scan.generate_training_samples(reference_df)
    )
    return {
        "quality": lambda df: quality.evaluate_quality(df, report=["n_repeat_words"]),
        "licences": licences.scan_licences,
        "personal_data": personal_data.find_personal_data,
        "redaction": personal_data.redact_personal_data,
        "token_counts": lambda df: count_tokens(df, tokenizer),
        "languages": lambda df: languages.identify_languages(df, language_model),
        "leaks": lambda df: decontamination.find_leaks(
            df, reference_df.withColumnRenamed("doc_id", "item_id")
        ),
        "secrets": lambda df: secret_scan.find_secrets(df, randomness_model),
        "encoding": lambda df: encoding.encode(df, tokenizer),
    }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_preserves_edge_case_rows_in_order_and_replaces_conflicting_columns(
    spark, operators, name
):
    column, expected_for_empty = EXPECTED_RESULTS[name]
    rows = [
        (1, None),
        (2, ""),
        (3, "twice the same"),
        (3, "twice the same"),
        (4, LONG_TEXT),
        (None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    extra_columns = (
        lit("clash").alias(column.upper()),
        lit(7).alias("a.b"),
        lit(8).alias("x"),
        lit(9).alias("x"),
    )
    result_df = operators[name](docs_df.select("*", *extra_columns))

    assert "Exchange" not in get_executed_plan(result_df)
    assert result_df.columns[:5] == ["doc_id", "text", "a.b", "x", "x"]
    actual_rows = result_df.collect()
    assert [row[:5] for row in actual_rows] == [(*row, 7, 8, 9) for row in rows]
    assert [actual_rows[i][column] for i in (0, 1, 5)] == [expected_for_empty] * 3
    assert actual_rows[2] == actual_rows[3]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_empty_input_returns_no_rows(spark, operators, name):
    result_df = operators[name](documents(spark, []))
    assert EXPECTED_RESULTS[name][0] in result_df.columns and result_df.isEmpty()


@pytest.mark.parametrize("name", ["quality", "secrets"])
def test_native_operators_use_no_python_udfs(spark, operators, name):
    plan = get_executed_plan(operators[name](documents(spark, ["a"])))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
