"""Column expressions over raw CSV text, for checks that cannot be run on parsed output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

from fareline.functions.cleaning import strip

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r',("(?:[^"]+|"")*+"[^,\n]*|[^",\n][^,\n]*|)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that some programs write at the start of a file."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and empty fields, including trailing ones."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)


def format_csv_field(value: Column) -> Column:
    """Format a CSV field, quoting it only if it starts with a quote or contains a comma or line break."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'\A"|[,\r\n]'), quoted).otherwise(value)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = when(
        field.endswith('"'), substr(field, lit(2), length(field) - 2)
    ).otherwise(regexp_replace(field, r'\A"((?:[^"]+|"")*+)"', "$1"))
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_header_fields(record: Column) -> Column:
    """Parse a header record into unquoted values without trimming them."""
    return transform(
        split_fields(strip_carriage_return(strip_byte_order_mark(record))), unquote
    )


def header_names(record: Column) -> Column:
    """Return the trimmed column names from a header record."""
    return transform(parse_header_fields(record), strip)
