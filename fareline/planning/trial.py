"""Estimates the causal effects of surcharges, discounts and driver bonuses from the pricing trial.

Planners chose the levers based on expected traffic, so only hours with the same rule are comparable: those where
it was applied (treatment) and those where it was randomly withheld (holdout). Each ward-hour is one observation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    datediff,
    expr,
    hour,
    ln,
    sqrt,
    try_divide,
    when,
)

from fareline.functions.times import seconds_between
from fareline.operators.dedupe import keep_last

HOUR = ["ward", "hour"]

# Each outcome is a ratio metric: (numerator, denominator), both summed over the hours.
OUTCOME_METRICS = {
    "demand": ("requests", "usual_requests"),
    "customer_cancel_rate": ("customer_cancels", "requests"),
    "match_rate": ("matches", "requests"),
    "seconds_to_match": ("match_seconds", "matches"),
}


def estimate_trial_effects(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the `applied` and `withheld` values and their relative `change` per lever, percentage and outcome.

    `demand` is normalised by the ward's mean requests at the same hour on other days, which removes most of the noise.
    `std_error` is the standard error of `change`. `elasticity` is the log change per log change in customer price.
    """
    stack_args = ", ".join(
        f"'{name}', double({numerator}), double({denominator})"
        for name, (numerator, denominator) in OUTCOME_METRICS.items()
    )
    group_keys = ["lever", "percent", "outcome"]
    arm_stats = (
        _aggregate_trial_hours(rules, requests)
        .selectExpr(
            "lever",
            "percent",
            "holdout",
            f"stack({len(OUTCOME_METRICS)}, {stack_args}) AS (outcome, y, x)",
        )
        .groupBy(*group_keys, "holdout")
        .agg(
            count("*").alias("hours"),
            *(
                expr(f"sum({'*'.join(term)}) AS {term}")
                for term in ("x", "y", "xx", "xy", "yy")
            ),
        )
        .withColumn("value", try_divide("y", "x"))
        .withColumn(
            "log_variance",
            expr(
                "try_divide(greatest(yy - 2 * value * xy + value * value * xx, 0), y * y)"
            ),
        )
    )
    outcome_ratio = try_divide("applied", "withheld")
    price_ratio = (
        1
        + expr(
            "CASE lever WHEN 'SURCHARGE' THEN percent WHEN 'DISCOUNT' THEN -percent END"
        )
        / 100
    )
    return (
        arm_stats.groupBy(group_keys)
        .agg(
            expr("sum(if(holdout, 0, hours)) AS hours_applied"),
            expr("sum(if(holdout, hours, 0)) AS hours_withheld"),
            expr("max(value) FILTER (WHERE NOT holdout) AS applied"),
            expr("max(value) FILTER (WHERE holdout) AS withheld"),
            sqrt(F.sum("log_variance")).alias("log_error"),
        )
        .withColumns(
            {
                "change": outcome_ratio - 1,
                "std_error": outcome_ratio * col("log_error"),
                "elasticity": try_divide(ln(outcome_ratio), ln(price_ratio)),
            }
        )
        .drop("log_error")
    )


def _aggregate_trial_hours(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate requests for each ward-hour whose latest rule is complete, including hours without requests."""
    latest_rules = keep_last(
        rules.withColumn("hour", date_trunc("hour", "hour_start")), HOUR, ["rule_id"]
    )
    wait_seconds = when(
        col("matched_at") >= col("requested_at"),
        seconds_between("requested_at", "matched_at"),
    )
    hourly_totals = (
        requests.select("request_id", "ward", "requested_at", "matched_at", "cancel_by")
        .distinct()
        .withColumn("hour", date_trunc("hour", "requested_at"))
        .dropna(subset=HOUR)
        .groupBy(HOUR)
        .agg(
            count("*").alias("requests"),
            expr("count_if(cancel_by = 'CUSTOMER') AS customer_cancels"),
            count(wait_seconds).alias("matches"),
            F.sum(wait_seconds).alias("match_seconds"),
        )
    )
    num_other_days = rules.agg(
        datediff(F.max("hour_start"), F.min("hour_start"))
    ).scalar()
    hour_of_day_total = F.sum("requests").over(Window.partitionBy("ward", hour("hour")))
    return (
        latest_rules.join(hourly_totals, HOUR, "full")
        .fillna(0, hourly_totals.columns[len(HOUR) :])
        .withColumn(
            "usual_requests",
            try_divide(hour_of_day_total - col("requests"), num_other_days),
        )
        .dropna(subset=["lever", "percent", "holdout"])
    )
