"""Column expressions that clean exported text and amount fields for the raw tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, left, length, lit, replace, substring, when

from fareline.functions.money import AMOUNT_TYPE

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Nulls that were converted to strings upstream. Matched after trimming.
NULL_LITERALS = ("nan", "None", "<NA>")

# Suffix left on an id or phone number that an upstream tool parsed as a float.
FLOAT_SUFFIX = ".0"

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` would leave tabs and non-breaking spaces."""
    # Trimming the full whitespace set costs more than all other cleaning, so skip it if both ends are visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_missing(field: Column) -> Column:
    """Return whether an exported field is null or a missing-value token."""
    return field.isNull() | field.isin(*MISSING_TOKENS)


def null_if_missing(field: Column) -> Column:
    """Normalise missing values to null so that they group together, leaving other values unchanged."""
    return when(~is_missing(field), field)


def bare_text(field: Column) -> Column:
    """Trim a text field, or return '' if it is missing."""
    return when(is_missing(field), "").otherwise(strip(field))


def clean_text_artifacts(text: Column) -> Column:
    """Clean trimmed text for the raw tables: remove one trailing `.0` and replace null literals with ''."""
    null_tokens = [
        literal + suffix for literal in NULL_LITERALS for suffix in ("", FLOAT_SUFFIX)
    ]
    without_suffix = btrim(
        left(text, length(text) - len(FLOAT_SUFFIX)), lit(WHITE_SPACE)
    )
    return (
        when(text.isin(null_tokens), "")
        .when(text.endswith(FLOAT_SUFFIX), without_suffix)
        .otherwise(text)
    )


def bare_amount(field: Column) -> Column:
    """Trim an amount field and remove its thousands separators (commas)."""
    return replace(strip(field), lit(","))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string, rounding half away from zero. Return null if invalid or at least 10^29 in magnitude."""
    # A plain cast would accept whitespace and non-ASCII digits, and would try to expand `1e-999999999`.
    underflows = F.abs(text.try_cast("double")) < 1e-10
    return when(
        text.rlike(DECIMAL_PATTERN),
        when(underflows, lit(0)).otherwise(text.try_cast(AMOUNT_TYPE)),
    )
