"""Kaplan-Meier estimate of how long customers wait before cancelling, in one-minute buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, least, product

from fareline.functions.times import seconds_between

# Start and success timestamp columns for each wait stage.
WAIT_STAGES = {
    "match": ("requested_at", "matched_at"),
    "pickup": ("matched_at", "picked_up_at"),
}


def cancellation_by_wait(requests: DataFrame) -> DataFrame:
    """Compute wait outcomes and the number at risk (still waiting) per service, stage and whole minute of waiting.

    A wait ends at success or cancellation, whichever is first; ties count as success. Requests are deduplicated,
    and waits with a missing start, a missing end or a negative duration are excluded. `cancel_hazard` is the share
    of at-risk customers who cancel in that minute. `patience` is the survival estimate: the share who would wait
    longer.
    """
    stack_args = ", ".join(
        f"'{name}', {start}, {success}"
        for name, (start, success) in WAIT_STAGES.items()
    )
    timestamp_columns = dict.fromkeys(
        column for pair in WAIT_STAGES.values() for column in pair
    )
    counts_by_minute = (
        requests.selectExpr(
            "request_id",
            "service_name",
            *timestamp_columns,
            "cancelled_at",
            "cancel_by <=> 'CUSTOMER' AS own",
        )
        .distinct()
        .selectExpr(
            "*", f"stack({len(WAIT_STAGES)}, {stack_args}) AS (stage, began, success)"
        )
        .withColumn("ended", least("success", "cancelled_at"))
        .filter("ended >= began")
        .groupBy(
            "service_name",
            "stage",
            floor(seconds_between("began", "ended") / 60).alias("wait_minute"),
        )
        .agg(
            count("*").alias("waiting"),
            expr("count_if(ended <=> success) AS succeeded"),
            expr("count_if(NOT ended <=> success AND own) AS customer_cancels"),
            expr("count_if(NOT ended <=> success AND NOT own) AS other_cancels"),
        )
    )
    # Window partitions have one row per wait minute, so their size does not grow with request volume.
    window = Window.partitionBy("service_name", "stage")
    return (
        counts_by_minute.withColumn(
            "waiting", F.sum("waiting").over(window.orderBy(desc("wait_minute")))
        )
        .withColumn("cancel_hazard", expr("customer_cancels / waiting"))
        .withColumn(
            "patience",
            product(1 - col("cancel_hazard")).over(window.orderBy("wait_minute")),
        )
    )
