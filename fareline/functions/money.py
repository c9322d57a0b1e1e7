"""Monetary amounts: the decimal type, arithmetic that preserves its scale of 9, and compact chart labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 9)

# One less digit of precision than AMOUNT_TYPE. Otherwise Spark reduces the scale to 8 to allow for a carry.
_ADDEND_TYPE = DecimalType(37, 9)

# Label suffixes and their power-of-ten thresholds, in descending order.
LABEL_UNITS = (("B", 9), ("M", 6), ("K", 3))


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount, such as a sum over no rows, with 0."""
    return coalesce(amount, lit(0))


def plus(left: Column, right: Column) -> Column:
    """Add two amounts. Exact to nine decimal places below 10^28, and to eight otherwise."""
    return coalesce(
        left.try_cast(_ADDEND_TYPE) + right.try_cast(_ADDEND_TYPE),
        (left + right).cast(AMOUNT_TYPE),
    )


def subtract_amounts(left: Column, right: Column) -> Column:
    """Subtract `right` from `left`. Exact to nine decimal places below 10^28, and to eight otherwise."""
    return coalesce(
        left.try_cast(_ADDEND_TYPE) - right.try_cast(_ADDEND_TYPE),
        (left - right).cast(AMOUNT_TYPE),
    )


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply an amount by an integer. Spark's built-in multiplication would keep only six decimal places."""
    product = plus(floor(amount) * count, pmod(amount, lit(1)) * count)
    return when(count == 1, amount).otherwise(product)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_label(amount: Column) -> Column:
    """Format an amount as a label such as 24K, 1.3M or 3B. Amounts below 1,000 are shown in full, and null as 0."""
    label = when(amount.isNull(), lit("0"))
    for suffix, power in LABEL_UNITS:
        # Round before dividing: division also rounds, and double rounding would turn 1049.9999 into 1.1K.
        scaled = F.round(amount, 1 - power) / 10**power
        label = label.when(
            amount >= 10**power, concat(_format_decimal(scaled), lit(suffix))
        )
    return label.otherwise(_format_decimal(amount))


def _format_decimal(number: Column) -> Column:
    return call_function("format_number", number, lit("0.#########"))
