"""Tests for column expressions on individual values. The malformed inputs are synthetic."""

import csv
import io
import unicodedata
from collections.abc import Callable, Mapping
from datetime import date, datetime
from decimal import Decimal
from random import Random

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, transform

from fareline.functions import csv_text
from fareline.functions.cleaning import MISSING_TOKENS, WHITE_SPACE, strip
from fareline.functions.money import (
    amount_label,
    subtract_amounts,
    plus,
    safe_divide,
    multiply_amount,
)
from fareline.functions.places import (
    REGION_NAME,
    in_region,
    province,
    resembles_region,
    ward,
)
from fareline.functions.times import is_in_dates, parse_time, week_start
from fareline.ingest.conform import conform_to_layout
from fareline.sources.layouts import MAPPING
from fareline.sources.csv_files import read_numbered_records
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.comparing import collect_tuples


def assert_maps(
    spark: SparkSession,
    func: Callable[[Column], Column],
    cases: Mapping,
    dtype: str = "string",
):
    df = spark.createDataFrame([(value,) for value in cases], f"value {dtype}")
    assert (
        dict(collect_tuples(df.select("value", func(col("value")).alias("result"))))
        == cases
    )


def clean_values(spark: SparkSession, column: str, cases: Mapping) -> dict:
    raw_df = spark.createDataFrame(
        [(value, value) for value in cases], f"exported string, {column} string"
    )
    return dict(
        collect_tuples(
            conform_to_layout(raw_df, MAPPING, keep=["exported"]).select(
                "exported", column
            )
        )
    )


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "": "",
        None: None,
        "à": "à",
        "~a": "~a",
        "\u200bx\x1f": "\u200bx\x1f",
        WHITE_SPACE: "",
    }
    for space in WHITE_SPACE:
        cases |= {
            f"{space}a": "a",
            f"a{space}": "a",
            f"{space}Đ{space}à{space * 2}": f"Đ{space}à",
        }
    assert_maps(spark, strip, cases)


def test_text_is_cleaned(spark):
    cases = dict.fromkeys(
        (None, *MISSING_TOKENS, "None", " nan ", "<NA>\t", "nan.0", ".0"), ""
    ) | {
        "12345.0": "12345",
        "0012.0 ": "0012",
        "abc .0": "abc",
        "a.00": "a.00",
        "1.0.0": "1.0",
        " NA ": "NA",
        "nan .0": "nan",
        "none": "none",
        "\u00a0Đà  Nẵng\u3000": "Đà  Nẵng",
    }
    assert clean_values(spark, "platform", cases) == cases


def test_amounts_are_cleaned(spark):
    unparseable = (
        None,
        "",
        "NA",
        "abc",
        "inf",
        "nan",
        "5f",
        "1d",
        "0x10",
        "1_000",
        "18000đ",
        "１２",
        "1 000",
        ", 5",
        "-",
        ".",
    )
    extreme_exponents = ("1e29", "1e999999999", "1e-999999999", "0e999999999")
    cases = dict.fromkeys(unparseable + extreme_exponents, "0") | {
        " 24,000 ": "24000",
        "24.000": "24",
        "1e3": "1000",
        "2.5E4": "25000",
        "+7": "7",
        "-5.5": "-5.5",
        ".5": "0.5",
        "5.": "5",
        "0.0000000005": "0.000000001",
        "-0.0000000015": "-0.000000002",
        "9" * 29: "9" * 29,
    }
    assert clean_values(spark, "discount", cases) == {
        raw: Decimal(amount) for raw, amount in cases.items()
    }


def test_conform_fills_missing_columns_and_drops_unknown_columns(spark):
    df = conform_to_layout(
        spark.sql("SELECT 'x' AS note, ' iOS' AS platform, 'A1' AS order_id"), MAPPING
    )
    assert df.schema.simpleString() == MAPPING.schema.simpleString()
    assert collect_tuples(df) == [("A1", "iOS", "", 0, 0, "", "", "")]


def test_parse_time_accepts_only_valid_timestamps_in_export_format(spark):
    cases = dict.fromkeys(
        (
            None,
            *INVALID_TIMESTAMPS,
            "2026-02-29 00:00:00",
            "0000-01-01 00:00:00",
            " 2026-03-01 10:00:00",
        )
    ) | {
        "2026-03-01 23:59:59": datetime(2026, 3, 1, 23, 59, 59),
        "2026-3-1 4:5:6": datetime(2026, 3, 1, 4, 5, 6),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    assert_maps(spark, parse_time, cases)


def test_weeks_start_on_monday(spark):
    cases = {
        date(2026, 1, 4): date(2025, 12, 29),
        date(2026, 1, 5): date(2026, 1, 5),
        None: None,
    }
    assert_maps(spark, week_start, cases, "date")


def test_is_in_dates_matches_pre_gregorian_and_null_dates(spark):
    selected_dates = {date(2026, 1, 5), date(226, 1, 5), date(1582, 10, 10), None}
    cases = dict.fromkeys(selected_dates, True) | {date(2026, 1, 6): False}
    assert_maps(
        spark, lambda date_col: is_in_dates(date_col, selected_dates), cases, "date"
    )


def test_amount_labels(spark):
    labels = {
        "0": "0",
        "0.000000001": "0.000000001",
        "12.5": "12.5",
        "100": "100",
        "999.999999999": "999.999999999",
        "1000": "1K",
        "1049.999999999": "1K",
        "1050": "1.1K",
        "999950": "1000K",
        "1250000": "1.3M",
        "2000000": "2M",
        "3000000000": "3B",
        "12345678901250000000": "12345678901.3B",
        "-5000": "-5000",
    }
    cases = {Decimal(amount): label for amount, label in labels.items()} | {None: "0"}
    assert_maps(spark, amount_label, cases, "decimal(38,9)")


def test_amount_arithmetic_preserves_decimal_scale(spark):
    row = (Decimal("-123456789012.000000001"), Decimal("0.000000003"), 3)
    amounts_df = spark.createDataFrame(
        [row], "a decimal(38,9), b decimal(38,9), n bigint"
    )
    a, b = col("a"), col("b")
    actual_df = amounts_df.select(
        plus(a, b),
        subtract_amounts(a, b),
        multiply_amount(a, col("n")),
        safe_divide(a, lit(0)),
    )
    assert tuple(actual_df.first()) == (
        row[0] + row[1],
        row[0] - row[1],
        row[0] * 3,
        None,
    )
    assert [dtype for _, dtype in actual_df.dtypes] == ["decimal(38,9)"] * 3 + [
        "double"
    ]


def test_region_match_is_case_insensitive_but_requires_nfc(spark):
    matches = ("Đà Nẵng", "TP. ĐÀ NẴNG", "tỉnh quảng nam", "x\nQuảng NAM")
    near_matches = (
        unicodedata.normalize("NFD", "Đà Nẵng"),
        "Ðà Nẵng",
        "Da Nang",
        "QUẢNG\u00a0 NAM",
    )
    non_matches = ("", "Quảng Ngãi", "DaNang")
    assert_maps(
        spark,
        in_region,
        dict.fromkeys(matches, True)
        | dict.fromkeys(near_matches + non_matches, False)
        | {None: None},
    )
    assert_maps(
        spark,
        resembles_region,
        dict.fromkeys(matches + near_matches, True) | dict.fromkeys(non_matches, False),
    )
    assert_maps(spark, province, {"quảng nam": REGION_NAME, "Huế": "Huế", None: None})


def test_ward_extracts_text_after_last_comma(spark):
    assert_maps(
        spark,
        ward,
        {
            "Gate 2, Market,\u00a0Ward 1 ": "Ward 1",
            "Ward 2": "Ward 2",
            "Market,": "",
            "": "",
        },
    )


def test_csv_parsing_round_trips_stdlib_writer_output(spark, tmp_path):
    rng = Random(3)
    tokens = ("", "a", "ẵ🛵", ",", '"', '""', "\n", "\r\n", "\\", " ")
    records = [
        ["".join(rng.choices(tokens, k=3)) for _ in range(rng.randint(1, 5))]
        for _ in range(400)
    ]
    records.append(['a "long" note,\n' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    (tmp_path / "written.csv").write_bytes(("\n\r\n" + buffer.getvalue()).encode())
    records_df = (
        read_numbered_records(spark, str(tmp_path))
        .orderBy("record_no")
        .selectExpr("record_text AS record")
    )
    fields = transform(
        csv_text.split_fields(csv_text.strip_carriage_return(col("record"))),
        csv_text.unquote,
    )
    assert [row[0] for row in records_df.select(fields).collect()] == records


def test_header_names_strips_bom_quotes_and_whitespace(spark):
    assert_maps(
        spark,
        csv_text.header_names,
        {'\ufeff"Order ID", Status\u00a0,\r': ["Order ID", "Status", ""]},
    )
