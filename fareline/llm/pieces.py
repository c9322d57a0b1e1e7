"""Pre-tokenization for byte-level vocabularies: split text into pre-tokens that are encoded independently."""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from fareline.llm.arrays import to_code_points, lengths_to_offsets

PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A safe boundary ends a pre-token regardless of any context beyond the two adjacent characters.
_SAFE_BOUNDARY_PATTERN = r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)"
_NEXT_CUT = regex.compile(_SAFE_BOUNDARY_PATTERN)
_PREVIOUS_CUT = regex.compile(_SAFE_BOUNDARY_PATTERN, regex.REVERSE)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def find_next_boundary(text: str, position: int) -> int:
    """Return the first safe boundary after `position`, or the end of the text if there is none."""
    match = _NEXT_CUT.search(text, position + 1)
    return match.start() if match else len(text)


def find_previous_boundary(text: str, position: int) -> int:
    """Return the last safe boundary before `position`, or 0 if there is none."""
    match = _PREVIOUS_CUT.search(text, 0, position)
    return match.start() if match else 0


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def pretokenize_batch(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat pre-token array and per-text offsets, using a vectorised equivalent of `PRETOKENIZE_PATTERN`."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    codes = to_code_points(joined)
    char_classes = _build_char_class_table()[codes]
    is_text_start = np.zeros(len(joined) + 1, bool)
    is_text_start[text_offsets] = True

    is_pretoken_start = is_text_start.copy()
    is_pretoken_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # The last whitespace character before non-whitespace is its own pre-token, but a plain space prefixes the next.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & is_pretoken_start[1:-1] & ~is_text_start[1:-1]
    )
    is_pretoken_start[:-2] |= is_last_space
    is_pretoken_start[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))
    for start, end in map(re.Match.span, _CONTRACTION.finditer(joined)):
        if is_pretoken_start[start] and not is_text_start[start + 1 : end].any():
            is_pretoken_start[start + 1], is_pretoken_start[end] = False, True

    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    is_boundary = data & 0xC0 != 0x80
    is_boundary[is_boundary] = is_pretoken_start
    byte_offsets = np.flatnonzero(is_boundary)
    pretokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return pretokens, np.searchsorted(np.flatnonzero(is_pretoken_start), text_offsets)
