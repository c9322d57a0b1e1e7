"""Column expressions for the chat template: `<|im_start|>`, role, newline, text, `<|im_end|>`, newline.

To prevent special token injection, a backslash is inserted into every `<|` in the text. One is also inserted when `<`
and `|` are already separated by backslashes, which keeps the escaping reversible. Other backslashes are unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    """Reverse the escaping applied by `escape_text`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def escape_role(role: Column) -> Column:
    """Escape a role like text, also percent-encoding `%` and newlines to keep it on one line."""
    return escape_text(regexp_replace(regexp_replace(role, "%", "%25"), "\n", "%0A"))


def unescape_role(role: Column) -> Column:
    """Reverse the escaping applied by `escape_role`."""
    return regexp_replace(regexp_replace(unescape_text(role), "%0A", "\n"), "%25", "%")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(substring_index(turn, TURN_END, 1), length(role) + 2)
        return struct(
            unescape_role(role).alias("role"), unescape_text(text).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )
