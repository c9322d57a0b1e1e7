"""Splits the order fact into dimension tables and a keyed fact table for the dashboard.

A dimension member's surrogate key is a hash of its value. Fact keys can therefore be computed per row,
without six joins on skewed columns where one value (cash, the shared fleet profile) dominates, and keys
are stable across builds.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count,
    element_at,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from fareline.concurrency import run_concurrently
from fareline.operators.unions import union_all
from fareline.sources.warehouse import Warehouse
from fareline.workspace import stage

DIMENSIONS = (
    "sap_id",
    "customer_phone_number",
    "service_name",
    "payment_method",
    "platform",
    "cancel_reason",
)

# Ten billion members produce only a few 64-bit hash collisions. Any over this limit are deferred to the next pass.
COLLISIONS_PER_PASS = 1000

KeyHash = Callable[[Column, Column], Column]


class ReferentialIntegrityError(ValueError):
    """Raised when a foreign key in the fact table matches zero or multiple dimension rows."""


def build_star_schema(
    fact: DataFrame, warehouse: Warehouse, key_hash: KeyHash = xxhash64
) -> DataFrame:
    """Write `dim_<column>` for each dimension and `fact_orders_keyed`, then validate referential integrity.

    The tables form the `star_schema` release, which is published only after validation passes.
    Returns every member with its key, and the count and GMV of the fact rows that reference it.
    """
    members = stage(
        fact.unpivot([], list(DIMENSIONS), "dimension", "member").distinct()
    )
    build_key = _resolve_key_collisions(members, key_hash)

    keyed_fact = fact.select(
        *(
            build_key(col(name)).alias(f"{name}_key") if name in DIMENSIONS else name
            for name in fact.columns
        )
    )
    member_key = build_key(col("member")).alias("member_key")
    with warehouse.release("star_schema") as release:
        write_tasks = {
            "fact": partial(release.table("fact_orders_keyed").replace, keyed_fact)
        }
        for name in DIMENSIONS:
            dimension_df = members.filter(col("dimension") == name).select(
                member_key, "member"
            )
            write_tasks[name] = partial(
                release.table(f"dim_{name}").replace, dimension_df
            )
        tables = run_concurrently(warehouse.spark, write_tasks)
        return validate_foreign_keys(
            tables["fact"].read(), {name: tables[name].read() for name in DIMENSIONS}
        )


def validate_foreign_keys(
    keyed_fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return fact row counts and GMV per member. Raise unless every fact key has exactly one dimension row."""
    foreign_keys = (
        keyed_fact.select(
            "gmv_raw", *(col(f"{name}_key").alias(name) for name in dimensions)
        )
        .unpivot("gmv_raw", list(dimensions), "dimension", "member_key")
        .withColumn("in_fact", lit(True))
    )
    dimension_dfs = (
        df.withColumn("dimension", lit(name)) for name, df in dimensions.items()
    )
    key_usage = stage(
        union_all([foreign_keys, *dimension_dfs])
        .groupBy("dimension", "member_key", "member", "in_fact")
        .agg(count("*").alias("n_rows"), F.sum("gmv_raw").alias("gmv"))
        .groupBy("dimension", "member_key")
        .agg(
            F.max("member").alias("member"),
            expr("sum(if(in_fact, n_rows, 0)) AS fact_rows"),
            expr("sum(if(in_fact, 0, n_rows)) AS dimension_rows"),
            F.sum("gmv").alias("gmv"),
        )
    )
    if violation := key_usage.filter("dimension_rows != 1").first():
        raise ReferentialIntegrityError(
            f"{violation.dimension} key {violation.member_key} has {violation.dimension_rows} dimension rows"
        )
    return key_usage.select("dimension", "member", "member_key", "fact_rows", "gmv")


def _resolve_key_collisions(
    members: DataFrame, key_hash: KeyHash
) -> Callable[[Column], Column]:
    """Return a function that builds keys unique within each dimension, rehashing members that collide."""
    collisions: list[list[int]] = []
    build_key = partial(_build_surrogate_key, key_hash, collisions)
    while True:
        key_counts = members.groupBy(
            "dimension", build_key(col("member")).alias("key")
        ).count()
        duplicate_keys = key_counts.filter("count > 1").take(COLLISIONS_PER_PASS)
        if not duplicate_keys:
            return build_key
        collisions.append([row.key for row in duplicate_keys])


def _build_surrogate_key(
    key_hash: KeyHash, collisions: Sequence[Sequence[int]], member: Column
) -> Column:
    initial_key = key_hash(lit(0), member)
    if not collisions:
        return initial_key
    return aggregate(
        sequence(lit(1), lit(len(collisions))),
        initial_key,
        lambda current_key, attempt: when(
            array_contains(element_at(lit(collisions), attempt), current_key),
            key_hash(attempt, member),
        ).otherwise(current_key),
    )
