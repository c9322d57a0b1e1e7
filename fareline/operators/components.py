"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fareline.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with columns `a` and `b`.

    Returns `node` and `component`. Each component is labelled with an arbitrary one of its nodes.

    Each iteration merges every node into its lowest-ranked neighbour, until no edges remain. The ranking
    alternates between node order, which contracts a star in one step, and a hash, which shrinks any graph by a
    constant factor on average. High-degree nodes only appear in aggregations or on the splittable side of a join.
    """
    edges = stage(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage(_find_min_neighbours(edges, turn=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        propagated = mapping.join(
            labels.withColumnRenamed("node", "merged_into"), "merged_into", "left"
        )
        labels = propagated.select(
            "node", coalesce("component", "merged_into").alias("component")
        )
    return stage(labels) if mappings else labels


def _find_min_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(turn), endpoint) if turn % 2 else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("merged_into"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
