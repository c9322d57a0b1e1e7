"""Order status and payment predicates. Matching is exact: a lowercase `completed` counts only as a request."""

from pyspark.sql import Column
from pyspark.sql.functions import col

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
OPEN_STATUSES = ("FINDING_DRIVER", "IN_PROGRESS")
CASH = "Cash"


def is_completed() -> Column:
    """Return whether the trip was completed."""
    return col("status") == COMPLETED


def is_cancelled() -> Column:
    """Return whether the order was cancelled."""
    return col("status") == CANCELLED


def is_open() -> Column:
    """Return whether the order is waiting for a driver or in progress."""
    return col("status").isin(*OPEN_STATUSES)


def is_cash() -> Column:
    """Return whether the payment method is cash."""
    return col("payment_method") == CASH
