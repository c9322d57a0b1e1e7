"""Detect groups of drivers and customers linked by repeated discounted trips, a sign of promotion abuse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fareline.functions.statuses import is_completed
from fareline.operators.components import connected_components
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import lookup_join, salted_join
from fareline.plans.staging import filter_known_customers


def find_discount_links(
    orders: DataFrame, mapping: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Return the (`sap_id`, `phone`) pairs that share at least `min_orders` discounted, completed orders.

    Joining on a hot placeholder ID would produce a Cartesian product of its drivers and phone numbers.
    The `min_orders - 1` hottest IDs cannot meet the threshold on their own, so they are deferred and
    joined only for candidate pairs already matched on other IDs.
    """
    discounted = filter_known_customers(mapping).filter("discount > 0")
    trips = (
        orders.filter(is_completed())
        .filter("sap_id != ''")
        .select("order_id", "sap_id")
        .distinct()
    )
    customers = discounted.selectExpr(
        "order_id", "customer_phone_number AS phone"
    ).distinct()
    hot_keys = find_hot_keys(discounted, "order_id")
    is_deferred = col("order_id").isin(
        sorted(hot_keys, key=hot_keys.get, reverse=True)[: min_orders - 1]
    )

    matches = salted_join(
        trips.filter(~is_deferred),
        customers.filter(~is_deferred),
        "order_id",
        "inner",
        right_hot=hot_keys,
    )
    if hot_keys:
        candidates = (
            matches.select("sap_id", "phone")
            .distinct()
            .join(trips.filter(is_deferred), "sap_id")
        )
        matches = matches.unionByName(
            candidates.join(customers.filter(is_deferred), ["order_id", "phone"])
        )
    return (
        matches.groupBy("sap_id", "phone")
        .count()
        .filter(col("count") >= min_orders)
        .drop("count")
    )


def discount_rings(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Assign each linked driver and customer to a ring, a connected component of the discount link graph."""
    edges = find_discount_links(orders, mapping).selectExpr(
        "'d' || sap_id AS a", "'c' || phone AS b"
    )
    members = connected_components(edges).selectExpr(
        "if(startswith(node, 'd'), 'driver', 'customer') AS member_type",
        "substr(node, 2) AS member_id",
        "component",
    )
    rings = members.groupBy("component").agg(
        expr("min(member_id) FILTER (WHERE member_type = 'driver') AS ring_id"),
        expr("count_if(member_type = 'driver') AS ring_drivers"),
        expr("count_if(member_type = 'customer') AS ring_customers"),
    )
    return lookup_join(members, rings, "component").drop("component")
