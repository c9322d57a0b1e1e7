"""Spatial demand reports on a hexagonal grid with one cell per ward."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, hour

from fareline.functions.places import ward
from fareline.functions.statuses import is_cancelled, is_completed
from fareline.operators.barriers import with_pushdown_barrier
from fareline.operators.components import connected_components
from fareline.operators.measures import CountDistinct, aggregate_measures
from fareline.operators.random_walk import compute_pagerank
from fareline.operators.unions import union_and_sum
from fareline.plans.staging import staged_orders
from fareline.reports.common import filter_dated_orders
from fareline.workspace import checkpoint


def with_cell(
    df: DataFrame,
    cells: DataFrame,
    address_col: str,
    output_col: str = "hex_id",
    how: str = "inner",
) -> DataFrame:
    """Add the cell id for `address_col` as `output_col`. Unmatched rows are dropped; a 'left' join keeps them."""
    wards = cells.select(col("ward").alias("_ward"), col("hex_id").alias(output_col))
    return (
        with_pushdown_barrier(df.withColumn("_ward", ward(address_col)), "_ward")
        .join(wards, "_ward", how)
        .drop("_ward")
    )


def get_neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Return the (`hex_id`, `near_id`) pairs within grid distance 1, including self-pairs."""
    offsets = [(dq, dr) for dq in (-1, 0, 1) for dr in (-1, 0, 1) if abs(dq + dr) <= 1]
    neighbour_coords_sql = ", ".join(
        f"hex_q + {dq}, hex_r + {dr}" for dq, dr in offsets
    )
    return (
        cells.selectExpr(
            "hex_id AS near_id",
            f"stack({len(offsets)}, {neighbour_coords_sql}) AS (hex_q, hex_r)",
        )
        .join(cells, ["hex_q", "hex_r"])
        .select("hex_id", "near_id")
    )


def hex_demand(orders: DataFrame, cells: DataFrame) -> DataFrame:
    """Count requests, cancellations, arrivals and requests within grid distance 1, per cell and hour of day."""
    keys = ["hex_id", "hour_of_day"]
    trip_endpoints = (
        filter_dated_orders(staged_orders(orders))
        .withColumn("hour_of_day", hour("created_at"))
        .selectExpr(
            "*",
            "stack(2, true, pickup_address, false, dropoff_address) AS (is_pickup, address)",
        )
    )
    is_pickup = col("is_pickup")
    counts = checkpoint(
        aggregate_measures(
            with_cell(
                trip_endpoints.filter(is_pickup | is_completed()), cells, "address"
            ),
            keys,
            requests=CountDistinct("order_id", is_pickup),
            cancelled_orders=CountDistinct("order_id", is_pickup & is_cancelled()),
            arrivals=CountDistinct("order_id", ~is_pickup),
        )
    )
    nearby_counts = counts.join(get_neighbour_pairs(cells), "hex_id").selectExpr(
        "near_id AS hex_id", "hour_of_day", "requests AS nearby_requests"
    )
    return union_and_sum(
        keys,
        counts,
        nearby_counts,
        cells.selectExpr("hex_id", "explode(sequence(0, 23)) AS hour_of_day"),
    )


def cancellation_hotspots(
    orders: DataFrame,
    cells: DataFrame,
    min_requests: int = 5,
    min_lift: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Group cells with a cancellation rate of at least `min_lift` times the overall rate into contiguous areas."""
    counts = checkpoint(
        aggregate_measures(
            with_cell(orders, cells, "pickup_address"),
            ["hex_id"],
            requests=CountDistinct("order_id"),
            cancelled_orders=CountDistinct("order_id", is_cancelled()),
        )
    )
    # Cross-multiply the rates to avoid rounding, so that a cell exactly at the threshold counts as a hotspot.
    requests, cancelled = (
        col(name).cast("decimal(19,0)") for name in ("requests", "cancelled_orders")
    )
    total_requests, total_cancelled = counts.agg(
        F.sum("requests"), F.sum("cancelled_orders")
    ).first()
    hotspots = counts.filter(
        (requests >= min_requests)
        & (
            cancelled * total_requests * min_lift.denominator
            >= requests * total_cancelled * min_lift.numerator
        )
    )
    components = connected_components(
        get_neighbour_pairs(cells.join(hotspots, "hex_id", "semi")).toDF("a", "b")
    )
    areas = components.groupBy("component").agg(
        F.min("node").alias("area_id"), count("*").alias("area_cells")
    )
    area_assignments = components.join(areas, "component").selectExpr(
        "node AS hex_id", "area_id", "area_cells"
    )
    return hotspots.join(area_assignments, "hex_id")


def vehicle_drift_by_hex(
    orders: DataFrame, cells: DataFrame, damping_factor: float = 0.85
) -> DataFrame:
    """Compute each cell's pickup share and its steady-state vehicle share, using PageRank on the trip graph.

    A vehicle follows an outgoing trip with probability `damping_factor`, and is otherwise relocated according
    to the pickup distribution. Vehicles accumulate where `vehicle_share` exceeds `pickup_share`.
    """
    pickups = with_cell(
        orders.filter(is_completed()), cells, "pickup_address", "source"
    )
    trips = with_cell(pickups, cells, "dropoff_address", "target")
    edges = trips.groupBy("source", "target").agg(
        count_distinct("order_id").alias("weight")
    )
    shares = compute_pagerank(edges, damping_factor).toDF(
        "hex_id", "pickup_share", "vehicle_share"
    )
    return cells.select("hex_id").join(shares, "hex_id", "left").fillna(0.0)
