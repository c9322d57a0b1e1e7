"""Segments customers by how often they order, cancel, pay cash and use discounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
)

from fareline.functions.statuses import is_cancelled, is_cash
from fareline.operators.hot_keys import find_hot_keys
from fareline.operators.joins import repartition_for_join, salted_join
from fareline.plans.staging import filter_known_customers
from fareline.workspace import checkpoint, stage

SHARE_FEATURES = {
    "cancel_share": "cancelled",
    "cash_share": "in_cash",
    "discount_share": "discounted",
}


def build_customer_features(orders: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the distinct order count and the cancelled, cash and discounted shares per phone number."""
    hot_keys = find_hot_keys(filter_known_customers(mapping), "order_id")
    known_customers = repartition_for_join(
        filter_known_customers(mapping), "order_id", hot_keys
    )
    order_flags = orders.groupBy("order_id").agg(
        bool_or(is_cancelled()).alias("cancelled"), bool_or(is_cash()).alias("in_cash")
    )
    bookings = known_customers.groupBy("order_id", "customer_phone_number").agg(
        expr("bool_or(discount > 0) AS discounted")
    )
    share_exprs = (
        expr(f"avg(int({flag})) AS {name}") for name, flag in SHARE_FEATURES.items()
    )
    return (
        salted_join(order_flags, bookings, "order_id", "inner", right_hot=hot_keys)
        .groupBy("customer_phone_number")
        .agg(count("*").alias("requests"), *share_exprs)
    )


def with_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add `segment` by running k-means on the standardised log request count and three share features.

    Customers with identical features are clustered as one weighted point, so the iterations run over far
    fewer rows than there are customers.
    """
    customers = stage(customers)
    features = [ln("requests"), *map(col, SHARE_FEATURES)]
    num_customers, *stats = customers.agg(
        count("*"), *(struct(avg(x), stddev_pop(x)) for x in features)
    ).first()
    if not num_customers:
        return customers.withColumn("segment", lit(0))

    scaled_features = (
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats)
    )
    feature_vector = array_to_vector(array(*scaled_features))
    weighted_points = checkpoint(
        customers.groupBy("requests", *SHARE_FEATURES)
        .count()
        .sortWithinPartitions("requests", *SHARE_FEATURES)
    )
    # The default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        tol=1e-2,
        solver="row",
    )
    model = kmeans.fit(weighted_points.withColumn("features", feature_vector))
    return model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )
