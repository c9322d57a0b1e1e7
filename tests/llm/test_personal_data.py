"""All addresses and numbers here are synthetic or reserved for examples."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareline.llm import jobs
from fareline.llm.personal_data import PII_KINDS, find_pii_spans, redact_personal_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_table,
    read_texts,
    thorough_settings,
    write_corpus,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._- +(１",
    "@b.c",
    "0256",
    "1.2",
    "4111111111111111",
    "+1234567",
    " one ",
    "[at]",
    "%40",
    "&#1;",
    "é",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = re.sub("[^0-9]", "", candidate)
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@thorough_settings
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_plain_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if span.plain] == find_reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example [dot] com"),
        ("email", "kim(AT)example{DOT}org"),
        ("email", "kim dot lee at mail dot example dot com"),
        ("email", "kim.lee at example.com"),
        ("email", "kim AT example.com"),
        ("email", "kіm＠ехаmple.соm"),
        ("email", "k​im@exam­ple.com"),
        ("email", "ﬁona@example．ｃｏｍ"),
        ("email", "kim_at_example_dot_com"),
        ("email", "kim-at-mail-dot-example-dot-ch"),
        ("email", "kim@ example.com"),
        ("email", "&#107;im&#x40;example&period;co&#109;"),
        ("email", "kim%40example%2Ecom"),
        ("email", "k i m @ e x a m p l e . c o m"),
        ("email", "renée.josé@example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "4111 1111 one111 111one"),
        ("phone", "+1 2O2 555 Ol42"),
        ("phone", "plus four four double seven oh oh nine oh oh one two three"),
        ("phone", "two, zero, two, five, five, five, zero, one, four, two"),
        ("phone", "(202) five five five 0142"),
        ("ip", "192 dot zero dot two dot 17"),
        ("card", "four one one one 1111 １１１１ one one one one"),
        ("card", "٤١١١-١١١١-١١١١-١١١١"),
        ("phone", "plus one (202) five five five-zero one four two"),
        ("phone", "+33 un deux trois quatre cinq six sept huit neuf"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "İ😀​ ﬃ one two three [dot] x; write to "
    spans = find_pii_spans(f"{prefix}{disguise}, please")
    assert (kind, len(prefix), len(prefix) + len(disguise), False) in spans


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "look-at-example.com",
        "follow @example.com",
        "we met at that point in time",
        "one or two at noon",
        "un deux trois",
        "one two three four five six seven eight nine",
        "nine, eight, seven, six, five, four, three, two, one, zero",
        "un dos un dos un dos un dos un dos",
        "order 2025550142, one of two",
        "v1.2.3 at 10.30",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_pii_spans(text) == []


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert (
        find_pii_spans(
            "a" * 200_000 + "@ " + "7" * 200_000 + " .1" * 20_000 + " at a" * 20_000
        )
        == []
    )
    assert (
        find_pii_spans(
            "a-at-" * 50_000
            + " @ "
            + "b " * 50_000
            + "l0" * 50_000
            + "x "
            + "one " * 50_000
        )
        == []
    )


def test_redaction_splits_adjacent_numbers_and_preserves_other_text(spark):
    expected_by_text = {
        "call +1 (202) 555-0142 4111111111111111 192.0.2.17 now": "call [PHONE] [CARD] [IP] now",
        "la carte 4111 1111 1111 1111 un jour ﬁn": "la carte [CARD] un jour ﬁn",
        "kim dot lee@example.com.": "[EMAIL].",
        "nothing ｈere": "nothing ｈere",
        None: None,
    }
    assert [
        row.text
        for row in collect_sorted_by_id(
            redact_personal_data(documents(spark, expected_by_text))
        )
    ] == list(expected_by_text.values())


def test_job_reports_plain_spans(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.c_d@e.f 1.2.3.4.5 300.1.1.1 kim [at] example.com",
        *read_texts(small_dir),
    ]
    rows = collect_sorted_by_id(
        jobs.personal_data_spans(
            spark, write_corpus(tmp_path, make_documents_table(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        spans = find_reference_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
