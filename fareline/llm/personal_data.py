"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs on the raw text and again after deobfuscation by `disguises`. Spans from the second pass are mapped
back to source offsets, so redaction leaves the rest of the text unchanged.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fareline.llm.columns import empty_if_null
from fareline.llm.disguises import count_digit_words, deobfuscate
from fareline.llm.edits import EDITS_SCHEMA, Edit, edited
from fareline.llm.workers import with_row_results

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_DIGIT_OR_AT = re.compile("[0-9@]")


class Span(NamedTuple):
    """A PII match as an end-exclusive code point range. `plain` is true if it was detected in the raw text."""

    kind: str
    start: int
    end: int
    plain: bool


class Detector(NamedTuple):
    """A PII kind and a function that returns its leftmost non-overlapping matches as (start, end) offsets."""

    kind: str
    find: Callable[[str], list[tuple[int, int]]]


def _make_regex_finder(
    pattern: str, is_valid: Callable[[str], bool]
) -> Callable[[str], list[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: [
        match.span() for match in compiled.finditer(text) if is_valid(match[0])
    ]


def _find_emails(text: str) -> list[tuple[int, int]]:
    """Find emails by scanning backwards from each domain. Trying every start would be quadratic on long words."""
    spans, search_start = [], 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            spans.append((start, domain.end()))
            search_start = domain.end()
    return spans


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


EMAIL_DETECTOR = Detector("email", _find_emails)
IP_DETECTOR = Detector(
    "ip", _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip)
)
CARD_DETECTOR = Detector("card", _make_regex_finder(r"[0-9](?:[ -]?[0-9])++", _is_card))
PHONE_DETECTOR = Detector(
    "phone",
    _make_regex_finder(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: 9 <= len(_extract_digits(number)) <= 15,
    ),
)
PII_KINDS = tuple(
    detector.kind
    for detector in (EMAIL_DETECTOR, IP_DETECTOR, CARD_DETECTOR, PHONE_DETECTOR)
)

# Matching standard card formats distinguishes a card number from an adjacent number.
_CARD_FORMATS = (
    "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
)
FORMATTED_CARD_DETECTOR = Detector(
    "card",
    _make_regex_finder(f"(?=[0-9])(?<![0-9+])(?:{_CARD_FORMATS})(?![0-9])", _is_card),
)

# Minimum spelled-out digits required to treat a number without a country code as a phone number.
MIN_DIGIT_WORDS = 3


def _is_national_number(number: str) -> bool:
    """Check for 9-15 digits, rejecting sequential runs and numbers with fewer than three distinct digits."""
    digits = "".join(filter(str.isdigit, number))
    return (
        9 <= len(digits) <= 15
        and len(set(digits)) > 2
        and digits not in "01234567890 9876543210"
    )


NATIONAL_PHONE_DETECTOR = Detector(
    "phone",
    _make_regex_finder(r"\(?[0-9](?:[ ().-]{0,3}+[0-9])++", _is_national_number),
)


def _find_plain_spans(text: str) -> Iterator[Span]:
    if _DIGIT_OR_AT.search(text):
        for detector in (EMAIL_DETECTOR, IP_DETECTOR, CARD_DETECTOR, PHONE_DETECTOR):
            yield from (
                Span(detector.kind, *span, plain=True) for span in detector.find(text)
            )


def _find_obfuscated_spans(text: str) -> Iterator[Span]:
    """Detect PII in the deobfuscated text, masking each match so that adjacent numbers do not interfere."""
    deobfuscated = deobfuscate(text)
    masked_text = deobfuscated.text
    if _DIGIT_OR_AT.search(masked_text):
        for detector in (
            EMAIL_DETECTOR,
            IP_DETECTOR,
            FORMATTED_CARD_DETECTOR,
            PHONE_DETECTOR,
            CARD_DETECTOR,
        ):
            spans = detector.find(masked_text)
            yield from (
                Span(detector.kind, *deobfuscated.source_span(*span), plain=False)
                for span in spans
            )
            masked_text = edited(
                masked_text,
                (Edit(start, end, "\0" * (end - start)) for start, end in spans),
            )
        for start, end in (
            deobfuscated.source_span(*span)
            for span in NATIONAL_PHONE_DETECTOR.find(masked_text)
        ):
            if count_digit_words(text[start:end]) >= MIN_DIGIT_WORDS:
                yield Span(NATIONAL_PHONE_DETECTOR.kind, start, end, plain=False)


def find_pii_spans(text: str) -> list[Span]:
    """Return the distinct PII spans, sorted by kind in `PII_KINDS` order, then by start and end."""
    spans = {
        span[:3]: span
        for span in (*_find_obfuscated_spans(text), *_find_plain_spans(text))
    }
    return sorted(
        spans.values(),
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def build_redaction_edits(spans: list[Span]) -> list[Edit]:
    """Build one placeholder edit per group of overlapping spans, named after the earliest span (longest on ties)."""
    edits: list[Edit] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if edits and span.start < edits[-1].end:
            edits[-1] = edits[-1]._replace(end=max(edits[-1].end, span.end))
        else:
            edits.append(Edit(span.start, span.end, f"[{span.kind.upper()}]"))
    return edits


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `personal_data` (PII spans) and `edits` (their redaction edits) columns without a shuffle.

    Null or empty text yields no spans or edits. Texts are not truncated and rows are not deduplicated. Empty input
    returns no rows. Output columns overwrite input columns of the same name.
    """

    def scan_text(text: str) -> tuple:
        spans = find_pii_spans(text)
        return spans, build_redaction_edits(spans)

    return with_row_results(
        docs,
        scan_text,
        f"personal_data {SPANS_SCHEMA}, edits {EDITS_SCHEMA}",
        empty_if_null(text_column),
    )


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and add the placeholder count as `n_redacted`.

    All rows are preserved. Text without PII, including null, is unchanged and is not sent back from the Python worker.
    Edge cases are handled as in `find_personal_data`; an input column named `redacted_text` is dropped.
    """

    def redact_text(text: str) -> tuple:
        edits = build_redaction_edits(find_pii_spans(text))
        return edited(text, edits) if edits else None, len(edits)

    redacted_df = with_row_results(
        docs,
        redact_text,
        "redacted_text string, n_redacted long",
        empty_if_null(text_column),
    )
    return redacted_df.withColumn(
        text_column, coalesce("redacted_text", text_column)
    ).drop("redacted_text")
