"""Assigns drivers to next week's shifts and map cells, so that supply follows expected demand.

Drivers stay in their home province and work their usual number of days. Within a province they are
allocated in proportion to historical requests in three passes: by day, by shift, and by cell.
"""

import statistics
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    date_add,
    datediff,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_date,
    try_element_at,
    unix_date,
    when,
)

from fareline.operators.apportion import allocate_by_weight, assign_positions
from fareline.operators.dedupe import keep_last
from fareline.operators.unions import union_all
from fareline.plans.staging import staged_orders
from fareline.reports.cells import with_cell
from fareline.reports.shifts import SHIFT_KEYS, join_shifts, sign_ups
from fareline.workspace import checkpoint, stage

# Maximum shifts per week for full-time and part-time contracts, with a default for other contract types.
WEEKLY_SHIFT_LIMITS = {"Toàn thời gian": 6, "Bán thời gian": 4}
DEFAULT_WEEKLY_SHIFT_LIMIT = 3
MIN_REST_HOURS = 8

# Profiles that a whole fleet books trips under. They do not represent individual drivers.
SHARED_PROFILE_IDS = ("69000001",)

# Exponential decay for the demand forecast: each week's weight relative to the following week.
WEEKLY_DECAY = 0.8

# This sort order mostly preserves spatial locality, so reassigned drivers stay near their home cell.
CELL_SORT_COLUMNS = ("hex_q", "hex_r", "hex_id")

# A gap between order dates longer than this starts a new date cluster.
OUTLIER_DATE_GAP = timedelta(weeks=4)


def get_next_week_start(orders: DataFrame) -> date | None:
    """Return the Monday after the latest non-outlier order date, or None if no order has a date.

    Mistyped years create distant, sparse date clusters. A cluster later than the one with the most orders is
    therefore valid only if at least two of its days reach 10% of that main cluster's median daily count.
    """
    daily_counts = dict(
        staged_orders(orders).groupBy(to_date("created_at")).count().collect()
    )
    clusters: list[dict[date, int]] = []
    for day in sorted(daily_counts.keys() - {None}):
        if not clusters or day - next(reversed(clusters[-1])) > OUTLIER_DATE_GAP:
            clusters.append({})
        clusters[-1][day] = daily_counts[day]
    if not clusters:
        return None
    main_cluster = max(clusters, key=lambda days: sum(days.values()))
    min_orders = statistics.median(main_cluster.values()) / 10
    last_day = max(
        max(days)
        for days in clusters
        if days is main_cluster
        or sum(count >= min_orders for count in days.values()) > 1
    )
    return last_day + timedelta(days=7 - last_day.weekday())


def plan_shifts(
    orders: DataFrame,
    registrations: DataFrame,
    shifts: DataFrame,
    driver_info: DataFrame,
    cells: DataFrame,
    week_start: date | None,
    active_weeks: int = 4,
) -> DataFrame:
    """Return one row per driver and planned shift in the week from `week_start`, with the starting cell.

    No driver gets two shifts on a day, more shifts than their contract allows, or less than `MIN_REST_HOURS`
    between shifts. `expected_requests` and `planned_drivers` are province-wide totals for the shift.

    Every other known driver gets one row without a shift, whose `unplanned_reason` is 'shared_profile', 'idle' (in
    the last `active_weeks`), 'no_home_cell' (none can be inferred from orders or depot) or 'no_demand'.
    """
    weeks_ago = _weeks_before(week_start)
    past_orders = join_shifts(staged_orders(orders), shifts).filter(weeks_ago >= 0)
    orders_with_cell = with_cell(past_orders, cells, "pickup_address", how="left")
    per_order = orders_with_cell.groupBy("order_id", *SHIFT_KEYS, "hex_id").agg(
        F.max("sap_id").alias("sap_id")
    )
    requests = stage(
        per_order.groupBy("sap_id", *SHIFT_KEYS, "hex_id").agg(
            F.count("*").alias("requests")
        )
    )
    demand = checkpoint(
        _estimate_demand(requests, week_start)
        .join(cells, "hex_id")
        .join(shifts, "shift_code")
    )

    is_recent = weeks_ago.between(0, active_weeks - 1)
    shift_signups = sign_ups(registrations, shifts)
    profiles = driver_info.filter(to_date("updated_at") < lit(week_start))
    home_cells = cells.select(
        col("hex_id").alias("home_hex_id"),
        "province",
        struct(*CELL_SORT_COLUMNS).alias("home"),
    )
    usual_shifts = shifts.selectExpr(
        "shift_code AS usual_shift_code", "start_hour AS usual_start"
    )
    drivers = stage(
        _get_available_drivers(
            requests.filter(is_recent),
            shift_signups.filter(is_recent),
            profiles,
            active_weeks,
        )
        .join(home_cells, "home_hex_id", "left")
        .join(usual_shifts, "usual_shift_code")
    )
    is_shared = col("sap_id").isin(*SHARED_PROFILE_IDS)
    assignments = stage(
        _assign_shifts(drivers.filter(~is_shared & isnotnull("home_hex_id")), demand)
    )

    reason = when(is_shared, "shared_profile").when(isnull("days"), "idle")
    driver_ids = union_all(
        df.select("sap_id") for df in (requests, shift_signups, driver_info)
    ).filter("sap_id != ''")
    unplanned_drivers = (
        driver_ids.distinct()
        .join(assignments, "sap_id", "anti")
        .join(drivers, "sap_id", "left")
        .withColumn(
            "unplanned_reason",
            reason.when(isnull("home_hex_id"), "no_home_cell").otherwise("no_demand"),
        )
    )
    return union_all([_assign_cells(assignments, demand), unplanned_drivers]).select(
        "sap_id",
        *SHIFT_KEYS,
        "province",
        "hex_id",
        "depot",
        "contract_type",
        "usual_shift_code",
        "home_hex_id",
        col("weight").cast("double").alias("expected_requests"),
        "planned_drivers",
        "unplanned_reason",
    )


def _aggregate_demand(demand: DataFrame, *columns: str) -> DataFrame:
    return demand.groupBy("province", *columns).agg(F.sum("weight").alias("weight"))


def _assign_shifts(drivers: DataFrame, demand: DataFrame) -> DataFrame:
    # A driver working k days gets k evenly spaced positions in the week, starting at a per-driver offset.
    slots = (
        assign_positions(drivers, ["province", "days"], ["sap_id"])
        .withColumn("turn", expr("explode(sequence(0, days - 1))"))
        .withColumn("position", expr("(turn + position) / days"))
        .drop("turn")
    )
    by_day = allocate_by_weight(
        slots, _aggregate_demand(demand, "shift_date"), ["province"], ["shift_date"]
    ).distinct()
    shift_demand = _aggregate_demand(demand, *SHIFT_KEYS, "start_hour", "end_hour")
    day_keys = ["province", "shift_date"]
    by_shift = allocate_by_weight(
        assign_positions(by_day, day_keys, ["usual_start", "sap_id"]),
        shift_demand,
        day_keys,
        ["start_hour", "shift_code"],
    )
    return _enforce_min_rest(
        by_shift.selectExpr("sap_id", *day_keys, "shift_code AS dealt"), shift_demand
    ).join(drivers, "sap_id")


def _assign_cells(assignments: DataFrame, demand: DataFrame) -> DataFrame:
    group_keys = ["province", *SHIFT_KEYS]
    cell_demand = _aggregate_demand(demand, "shift_code", *CELL_SORT_COLUMNS)
    by_cell = allocate_by_weight(
        assign_positions(assignments, group_keys, ["home", "sap_id"]),
        cell_demand,
        ["province", "shift_code"],
        CELL_SORT_COLUMNS,
    )
    driver_counts = assignments.groupBy(group_keys).agg(
        F.count("*").alias("planned_drivers")
    )
    return by_cell.join(
        driver_counts.join(_aggregate_demand(demand, *SHIFT_KEYS), group_keys),
        group_keys,
    )


def _weeks_before(week_start: date | None) -> Column:
    return floor((datediff(lit(week_start), "shift_date") - 1) / 7)


def _estimate_demand(requests: DataFrame, week_start: date | None) -> DataFrame:
    """Compute `weight`, the recency-weighted mean of past requests, per cell and shift of the planned week."""
    weeks_ago = _weeks_before(week_start)
    num_weeks = requests.agg(F.max(weeks_ago) + 1).scalar()
    week_weight = (
        F.pow(WEEKLY_DECAY, weeks_ago)
        * (1 - WEEKLY_DECAY)
        / (1 - F.pow(WEEKLY_DECAY, num_weeks))
    )
    # Decimal sums are exact, so the allocation ranges have no gaps or overlaps.
    return (
        requests.groupBy(*SHIFT_KEYS, "hex_id")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("weight", (col("requests") * week_weight).cast("decimal(18,6)"))
        .withColumn(
            "shift_date", date_add("shift_date", 7 * (weeks_ago + 1).cast("int"))
        )
        .groupBy(*SHIFT_KEYS, "hex_id")
        .agg(F.sum("weight").alias("weight"))
    )


def _get_available_drivers(
    requests: DataFrame, shift_signups: DataFrame, profiles: DataFrame, num_weeks: int
) -> DataFrame:
    """Return each recently active driver's depot, contract, usual shift, home cell and number of `days` to plan."""
    assigned_requests = requests.filter("sap_id != ''")
    active_shifts = (
        assigned_requests.select("sap_id", *SHIFT_KEYS)
        .unionByName(shift_signups.filter("sap_id != ''"))
        .distinct()
    )
    latest_profiles = keep_last(
        profiles, ["sap_id"], ["updated_at", "record_id"]
    ).select("sap_id", "depot", "contract_type")
    drivers = stage(
        active_shifts.groupBy("sap_id")
        .agg(ceil(count_distinct("shift_date") / num_weeks).alias("days"))
        .join(
            _get_mode_by_key(active_shifts, "sap_id", "shift_code", "usual_shift_code"),
            "sap_id",
        )
        .join(
            _get_mode_by_key(assigned_requests, "sap_id", "hex_id", "home_hex_id"),
            "sap_id",
            "left",
        )
        .join(latest_profiles, "sap_id", "left")
    )
    contract_limits = map_from_arrays(
        lit(list(WEEKLY_SHIFT_LIMITS)), lit(list(WEEKLY_SHIFT_LIMITS.values()))
    )
    shift_limit = coalesce(
        contract_limits[col("contract_type")], lit(DEFAULT_WEEKLY_SHIFT_LIMIT)
    )
    return (
        drivers.join(
            _get_mode_by_key(drivers, "depot", "home_hex_id", "depot_hex_id"),
            "depot",
            "left",
        )
        .withColumns(
            {
                "home_hex_id": coalesce("home_hex_id", "depot_hex_id"),
                "days": least("days", shift_limit),
            }
        )
        .drop("depot_hex_id")
    )


def _get_mode_by_key(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    counts = df.dropna(subset=[key, column]).groupBy(key, column).count()
    return keep_last(counts, [key], ["count"]).select(key, col(column).alias(alias))


def _enforce_min_rest(assignments: DataFrame, shift_demand: DataFrame) -> DataFrame:
    """Scan each driver's days in order, replacing a shift that violates the minimum rest with the busiest valid one."""
    shift_start = unix_date("shift_date") * 24 + col("start_hour")
    rest_end = (
        shift_start + expr("pmod(end_hour - start_hour - 1, 24) + 1") + MIN_REST_HOURS
    )
    sort_keys = col("shift_code") != col("dealt"), -col("weight")
    candidate = struct(
        "shift_date",
        *sort_keys,
        "shift_code",
        shift_start.alias("start"),
        rest_end.alias("rested"),
    )

    def append_if_valid(acc: Column, shift: Column) -> Column:
        prev = try_element_at(acc, lit(-1))
        is_valid = prev.isNull() | (
            (shift["shift_date"] > prev["shift_date"])
            & (shift["start"] >= prev["rested"])
        )
        return when(is_valid, concat(acc, array(shift))).otherwise(acc)

    return (
        assignments.join(shift_demand, ["province", "shift_date"])
        .groupBy("sap_id")
        .agg(sort_array(collect_list(candidate)).alias("choices"))
        .select(
            "sap_id",
            inline(aggregate("choices", F.slice("choices", 1, 0), append_if_valid)),
        )
        .select("sap_id", *SHIFT_KEYS)
    )
