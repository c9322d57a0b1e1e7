"""Driver performance reports: trips per day, peak-hour ranking, utilisation and depot KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    desc,
    expr,
    hour,
    lead,
    to_date,
    unix_date,
    unix_seconds,
)

from fareline.functions.statuses import is_completed
from fareline.functions.times import week_start
from fareline.operators.joins import as_of_join
from fareline.operators.measures import CountDistinct, Sum, aggregate_measures
from fareline.operators.ranking import with_rank
from fareline.plans.staging import filter_region_orders, staged_orders
from fareline.reports.common import (
    filter_dated_orders,
    filter_trips_with_driver,
    filter_trips_with_valid_times,
)
from fareline.workspace import checkpoint


def trips_per_driver_day(orders: DataFrame) -> DataFrame:
    """Compute the region's completed trips per driver per working day, by week and contract type."""
    epoch_day = unix_date(to_date("created_at"))
    completed = filter_dated_orders(filter_region_orders(orders)).filter(is_completed())
    trips = completed.select(
        week_start("created_at").alias("week_start"),
        "sap_contract_type",
        "sap_id",
        concat_ws(" ", epoch_day, "order_id").alias("order_day"),
        concat_ws(" ", epoch_day, "sap_id").alias("driver_day"),
    )
    return aggregate_measures(
        trips,
        ["week_start", "sap_contract_type"],
        completed_trips=CountDistinct("order_day"),
        drivers=CountDistinct("sap_id"),
        driver_days=CountDistinct("driver_day"),
    ).withColumn("trips_per_day", expr("completed_trips / driver_days"))


def peak_hours(trips: DataFrame, top_n: int = 4) -> list[int]:
    """Return the `top_n` hours of day by GMV; ties go to the earlier hour. Expects dated, staged orders."""
    hourly_gmv = trips.groupBy(hour("created_at").alias("hour")).agg(
        F.sum("total_fee_display").alias("gmv")
    )
    return [row.hour for row in hourly_gmv.orderBy(desc("gmv"), "hour").take(top_n)]


def peak_hour_driver_ranking(orders: DataFrame) -> DataFrame:
    """Rank the region's drivers each week by the trips they completed in the four peak hours."""
    trips = filter_trips_with_driver(filter_region_orders(orders)).withColumn(
        "week_start", week_start("created_at")
    )
    is_peak_hour = hour("created_at").isin(peak_hours(trips))
    weekly_metrics = aggregate_measures(
        trips,
        ["week_start", "sap_id"],
        trips=CountDistinct("order_id"),
        peak_trips=CountDistinct("order_id", is_peak_hour),
        peak_gmv=Sum("total_fee_display", is_peak_hour),
    )
    return with_rank(
        checkpoint(weekly_metrics), ["week_start"], "peak_trips", "peak_rank"
    )


def driver_utilisation(orders: DataFrame) -> DataFrame:
    """Compute busy time, the longest idle gap and the number of overlapping trips per driver and day.

    Trips are pre-aggregated by start second. This caps each window partition at 86,400 rows to sort,
    even for a driver profile shared by a whole fleet.
    """
    keys = ["sap_id", "work_date"]
    intervals = (
        filter_trips_with_valid_times(staged_orders(orders))
        .filter("sap_id != ''")
        .select("sap_id", "order_id", "ordered_at", "completed_at")
        .distinct()
        .groupBy(
            "sap_id",
            to_date("ordered_at").alias("work_date"),
            unix_seconds("ordered_at").alias("start"),
        )
        .agg(
            count("*").alias("trips"),
            F.max(unix_seconds("completed_at")).alias("finish"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("start")
    return (
        intervals.withColumn(
            "free_from",
            F.max("finish").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("next_start", lead("start").over(window))
        .groupBy(*keys)
        .agg(
            expr("sum(trips) AS trips"),
            expr("max(finish) - min(start) AS span_seconds"),
            expr(
                "sum(greatest(finish - greatest(start, free_from), 0)) AS busy_seconds"
            ),
            expr("max(greatest(start - free_from, 0)) AS longest_idle_seconds"),
            expr(
                "sum(if(trips > 1 OR start < free_from OR next_start < finish, trips, 0)) AS overlapping_trips"
            ),
        )
        .withColumn("utilisation", expr("busy_seconds / span_seconds"))
    )


def depot_weekly_kpis(orders: DataFrame, driver_info: DataFrame) -> DataFrame:
    """Aggregate weekly completed trips and revenue by the driver's depot and contract type as of order creation."""
    trips = filter_trips_with_driver(staged_orders(orders))
    profiles = driver_info.select(
        "sap_id", "updated_at", "record_id", "depot", "contract_type"
    )
    enriched_trips = as_of_join(
        trips, profiles, "sap_id", "created_at", ["updated_at", "record_id"]
    )
    return aggregate_measures(
        enriched_trips.withColumn("week_start", week_start("created_at")),
        ["week_start", "depot", "contract_type"],
        completed_trips=CountDistinct("order_id"),
        drivers=CountDistinct("sap_id"),
        gmv=Sum("total_fee_display"),
        net_revenue=Sum("total_pay_display"),
    )
