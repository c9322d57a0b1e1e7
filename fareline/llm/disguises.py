"""Transducers that deobfuscate PII in text while tracking each character's original offset."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from urllib.parse import unquote

from fareline.llm.edits import Edit, edited

# Cyrillic and Greek letters and Unicode punctuation, mapped to the ASCII characters they resemble.
HOMOGLYPH_MAP = {
    **dict(zip("аеорсухіјѕԁАВЕКМНОРСТХІЈЅ", "aeopcyxijsdABEKMHOPCTXIJS", strict=True)),
    **dict(zip("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·‧。｡", "."),
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, word in enumerate(words.split())
} | {"oh": "0"}
REPEAT_MULTIPLIERS = {"double ": 2, "triple ": 3}
DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
DOT_WORDS = "dot|punkt|point|punto"
AT_WORDS = "at|arobase|arroba"
# TLDs that are also English words are excluded; otherwise "at that point in time" would parse as an email address.
COMMON_TLDS = "com|org|net|edu|gov|info|biz|au|br|ca|ch|cn|co|cz|de|dk|es|eu|fi|fr|io|jp|kr|mx|nl|pl|pt|ru|se|uk|vn"

# Accented Latin letters are excluded because they are normal spelling rather than obfuscation.
_UNUSUAL_CHAR = re.compile("[^\x00-\x7fÀ-ſ]")

_CHAR_REFERENCE = re.compile(
    "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);|%(?:40|2b|2e)"
)
_SPACED_CHARS = re.compile(r"(?<!\w)(?:[\w@.+-] ){6,}\w(?!\w)")

_DIGIT_WORD = rf"(?P<repeat>{'|'.join(REPEAT_MULTIPLIERS)}|)(?P<name>{'|'.join(WORD_TO_DIGIT)})(?![^\W\d])"
_NUMBER_PART = re.compile(
    rf"(?<![^\W\d](?![0-9]))(?:{_DIGIT_WORD}|(?P<plus>plus\b ?)|(?P<numeral>[0-9]+))"
)
_NUMBER_SEPARATOR = re.compile(rf"[ ().-]{{0,3}}| ?[\[({{]?(?:{DOT_WORDS})[\])}}]? ?")
_DIGIT_WORD_SEPARATOR = re.compile(",? |-")
_DIGIT_HOMOGLYPH_CHARS = "".join(DIGIT_HOMOGLYPHS)
_DIGIT_BESIDE_HOMOGLYPH = re.compile(
    f"[0-9](?:[{_DIGIT_HOMOGLYPH_CHARS}]|(?<=[{_DIGIT_HOMOGLYPH_CHARS}].))"
)
_DIGIT_LIKE = re.compile(rf"\b[0-9{_DIGIT_HOMOGLYPH_CHARS}]{{2,}}+\b")

_BRACKETED_AT_OR_DOT = re.compile(
    rf"[\[({{<] ?(?:(?P<at>{AT_WORDS}|@)|{DOT_WORDS}|\.) ?[\])}}>] ?"
)
_SPELLED_DOT = re.compile(rf"([ _-])(?:{DOT_WORDS}|\.)\1(?=[a-z0-9])")
_MAX_LABEL, _MAX_LABELS = 63, 127
_HOST = rf"(?:[a-z0-9-]{{1,{_MAX_LABEL}}}+\.){{1,{_MAX_LABELS}}}(?:{COMMON_TLDS})\b(?![@-]|\.\w)"
_SPELLED_AT = re.compile(rf"(?:([ _-])(?:{AT_WORDS}|@)\1|@ )(?={_HOST})")
_EMAIL_LIKE = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w.-]++")
_MAILBOX_LIKE = re.compile(r"(?:[0-9_]|[a-z]\.[a-z])[a-z]*\Z")
_MAX_MAILBOX_LENGTH = 64


class Reading:
    """Edited text with an offset mapping back to the original text."""

    def __init__(
        self,
        text: str,
        source: "Reading | None" = None,
        edits: list[Edit] | None = None,
    ) -> None:
        self.text = text
        self._source = source
        self._edits = edits or []
        # U+0130 is the only character that gets longer when lowercased, which would shift all later offsets.
        self.lowered = text.replace("İ", "i").lower()
        self._starts, offset_shift = [], 0
        for edit in self._edits:
            self._starts.append(edit.start + offset_shift)
            offset_shift += len(edit.replacement) - (edit.end - edit.start)

    def through(self, transducer: Callable[["Reading"], Iterator[Edit]]) -> "Reading":
        edits = list(transducer(self))
        return Reading(edited(self.text, edits), self, edits) if edits else self

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span to its offsets in the original text."""
        if self._source is None:
            return start, end
        return self._source.source_span(
            self._origin(start)[0], self._origin(end - 1)[1]
        )

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self._starts, position) - 1
        if edit_index < 0:
            return position, position + 1
        edit = self._edits[edit_index]
        tail_offset = position - self._starts[edit_index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if tail_offset < 0
            else (edit.end + tail_offset, edit.end + tail_offset + 1)
        )


@lru_cache(maxsize=1 << 16)
def _fold_to_ascii(char: str) -> str:
    if char in HOMOGLYPH_MAP:
        return HOMOGLYPH_MAP[char]
    if char.isdecimal():
        return str(int(char))
    if unicodedata.category(char) == "Cf":
        return ""
    folded = unicodedata.normalize("NFKC", char)
    return folded if folded.isascii() else char


def character_references(reading: Reading) -> Iterator[Edit]:
    """Decode HTML character references and URL escapes, such as `&#64;` and `%40`."""
    return (
        Edit(*match.span(), html.unescape(unquote(match[0])))
        for match in _CHAR_REFERENCE.finditer(reading.lowered)
    )


def homoglyphs(reading: Reading) -> Iterator[Edit]:
    """Fold homoglyphs, full-width and styled characters and Unicode digits to ASCII; drop invisible characters."""
    for match in _UNUSUAL_CHAR.finditer(reading.text):
        if (folded := _fold_to_ascii(match[0])) != match[0]:
            yield Edit(*match.span(), folded)


def spaced_letters(reading: Reading) -> Iterator[Edit]:
    """Remove the spaces from an email address written with a space after every character."""
    if " @ " in reading.text:
        for match in _SPACED_CHARS.finditer(reading.text):
            if "@" in match[0]:
                yield from (
                    Edit(offset, offset + 1, "")
                    for offset in range(match.start() + 1, match.end(), 2)
                )


def letters_for_digits(reading: Reading) -> Iterator[Edit]:
    """Replace homoglyphs such as `O` and `l` with 0 and 1 in otherwise numeric words."""
    if _DIGIT_BESIDE_HOMOGLYPH.search(reading.text):
        for match in _DIGIT_LIKE.finditer(reading.text):
            if not match[0].isalpha() and not match[0].isdigit():
                yield Edit(
                    *match.span(),
                    "".join(DIGIT_HOMOGLYPHS.get(char, char) for char in match[0]),
                )


def count_digit_words(text: str) -> int:
    """Count the spelled-out digits in a text."""
    return sum(bool(part["name"]) for part in _NUMBER_PART.finditer(text.lower()))


def _are_adjacent_digit_words(prev: re.Match, part: re.Match) -> bool:
    """Return whether both matches are digit words separated only by a space, a comma and space, or a hyphen."""
    return bool(
        prev["name"]
        and part["name"]
        and _DIGIT_WORD_SEPARATOR.fullmatch(part.string, prev.end(), part.start())
    )


def _numbers(text: str) -> list[list[re.Match]]:
    """Group consecutive numerals and digit words into multi-part numbers, including any leading `plus`."""
    numbers: list[list[re.Match]] = []
    for part in _NUMBER_PART.finditer(text):
        prev = numbers[-1][-1] if numbers and not part["plus"] else None
        if prev and (
            _NUMBER_SEPARATOR.fullmatch(text, prev.end(), part.start())
            or _are_adjacent_digit_words(prev, part)
        ):
            numbers[-1].append(part)
        else:
            numbers.append([part])
    return [parts for parts in numbers if len(parts) > 1]


def spelled_digits(reading: Reading) -> Iterator[Edit]:
    """Convert digit words to digits and a leading `plus` to `+` when they are part of a longer number.

    Consecutive digit words are merged into one numeral. An isolated digit word at either end of a number is left
    unchanged, as it is more likely part of the surrounding sentence.
    """
    for parts in _numbers(reading.lowered):
        if parts[0]["plus"]:
            yield Edit(*parts[0].span(), "+")
        has_contiguous_parts = any(
            prev.end() == part.start() and not prev["plus"]
            for prev, part in pairwise(parts)
        )
        if has_contiguous_parts or any(part["name"] for part in parts[1:-1]):
            for prev, part in zip([None, *parts], parts):
                if part["name"]:
                    start = (
                        prev.end()
                        if prev and _are_adjacent_digit_words(prev, part)
                        else part.start()
                    )
                    yield Edit(
                        start,
                        part.end(),
                        WORD_TO_DIGIT[part["name"]]
                        * REPEAT_MULTIPLIERS.get(part["repeat"], 1),
                    )


def bracketed_marks(reading: Reading) -> Iterator[Edit]:
    """Replace `[at]`, `(dot)` and similar with `@` or `.`, consuming an optional space on either side."""
    last_end = 0
    for match in _BRACKETED_AT_OR_DOT.finditer(reading.lowered):
        start = match.start() - reading.text.endswith(" ", last_end, match.start())
        last_end = match.end()
        yield Edit(start, last_end, "@" if match["at"] else ".")


def spoken_dots(reading: Reading) -> Iterator[Edit]:
    """Replace an unbracketed `dot`, `_dot_` or `-dot-` between two words with `.`."""
    return (
        Edit(*match.span(), ".") for match in _SPELLED_DOT.finditer(reading.lowered)
    )


def spoken_ats(reading: Reading) -> Iterator[Edit]:
    """Turn a bare `at` before a domain into its sign, unless it reads as prose: "look at example.com"."""
    for match in _SPELLED_AT.finditer(reading.lowered):
        start, end = match.span()
        dot_offset = reading.text.index(".", end)
        dot_start, dot_end = reading.source_span(dot_offset, dot_offset + 1)
        if (
            reading.text[start + 1 : end - 1] != "at"
            or dot_end - dot_start > 1
            or _MAILBOX_LIKE.search(
                reading.lowered, max(start - _MAX_MAILBOX_LENGTH, 0), start
            )
        ):
            yield Edit(start, end, "@")


def accents_in_addresses(reading: Reading) -> Iterator[Edit]:
    """Strip accents from email-like strings so that addresses with accented names are matched in full."""
    if "@" in reading.text:
        for match in _EMAIL_LIKE.finditer(reading.text):
            for offset, char in enumerate(match[0], match.start()):
                if (base_char := unicodedata.normalize("NFD", char)[0]) != char:
                    yield Edit(offset, offset + 1, base_char)


# Order matters: each transducer runs on the output of the previous one.
TRANSDUCERS = (
    character_references,
    homoglyphs,
    spaced_letters,
    letters_for_digits,
    spelled_digits,
    bracketed_marks,
    spoken_dots,
    spoken_ats,
    accents_in_addresses,
)


def deobfuscate(text: str) -> Reading:
    """Apply all transducers to a text in order."""
    reading = Reading(text)
    for transducer in TRANSDUCERS:
        reading = reading.through(transducer)
    return reading
