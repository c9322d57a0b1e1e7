"""Detects daily mart anomalies that column tests miss: missing files, duplicated rows or zeroed amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    try_divide,
    unix_date,
    weekday,
)

from fareline.workspace import checkpoint

MONITORED_METRICS = ("total_requests", "pct_orders_completed", "aov_completed")

# Each day is compared with the same weekday in this many prior weeks, a minimum of which must be in the mart.
HISTORY_WEEKS = 4
MIN_HISTORY_WEEKS = 2

# Below this baseline of daily requests, a service's metrics are too noisy to flag.
MIN_BASELINE_REQUESTS = 30


def detect_mart_anomalies(mart: DataFrame, tolerance: float = 0.4) -> DataFrame:
    """Compare `value` with its baseline (`usual`) per day, service and monitored metric with enough history.

    The baseline is the median of the prior weeks, so one outlier does not distort later comparisons.
    `unusual` flags a relative `change` beyond `tolerance` for services with enough request volume.
    A day on which a service has no orders has no mart row and counts as 0 requests.
    """
    history_window = (
        Window.partitionBy("service_name", "figure", weekday("order_date"))
        .orderBy(unix_date("order_date"))
        .rangeBetween(-7 * HISTORY_WEEKS, -1)
    )
    metrics = (col(name).cast("double") for name in MONITORED_METRICS)
    median_sql = (
        "(history[(size(history) - 1) div 2] + history[size(history) div 2]) / 2"
    )
    is_anomaly = (col("usual_requests") >= MIN_BASELINE_REQUESTS) & (
        F.abs("change") > tolerance
    )
    return (
        _fill_missing_days(checkpoint(mart.filter("order_date IS NOT NULL")))
        .select(
            "order_date",
            "service_name",
            col("total_requests").alias("requests"),
            *metrics,
        )
        .unpivot(["order_date", "service_name", "requests"], None, "figure", "value")
        .withColumn("history", sort_array(collect_list("value").over(history_window)))
        .withColumn("usual_requests", avg("requests").over(history_window))
        .filter(size("history") >= MIN_HISTORY_WEEKS)
        .withColumn("usual", expr(median_sql))
        .withColumn("change", try_divide("value", "usual") - 1)
        .withColumn("unusual", coalesce(is_anomaly, lit(False)))
        .drop("requests", "history", "usual_requests")
    )


def _fill_missing_days(mart: DataFrame) -> DataFrame:
    """Add zero-request rows for missing days expected from a service's history, if the mart has later data.

    That data must fall within `HISTORY_WEEKS`, so that one mistyped year does not mark all future days as missing.
    """
    history_days = 7 * HISTORY_WEEKS
    expected_dates = mart.selectExpr(
        f"explode(sequence(order_date, order_date + {history_days}, INTERVAL 7 DAYS)) AS order_date",
        "service_name",
    )
    observed_dates = mart.select("order_date").distinct()
    elapsed_dates = observed_dates.selectExpr(
        f"explode(sequence(order_date - {history_days}, order_date)) AS day"
    )
    date_spine = expected_dates.distinct().join(
        elapsed_dates, expr("order_date = day"), "semi"
    )
    return date_spine.join(mart, ["order_date", "service_name"], "left").fillna(
        0, "total_requests"
    )
