"""PageRank: the stationary distribution of a random walk with restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fareline.operators.ranking import with_share
from fareline.operators.unions import union_and_sum, union_all
from fareline.workspace import stage

# Iterations between convergence checks. Each is a join and an aggregation.
STEPS_PER_JOB = 12


def compute_pagerank(
    edges: DataFrame, damping: float, tolerance: float = 1e-12
) -> DataFrame:
    """Compute weighted PageRank from distinct non-null `source` and `target` pairs with a `weight`.

    With probability `damping`, the walk follows an outgoing edge chosen in proportion to its weight.
    Otherwise, and always at a dangling node, it restarts at a node sampled by `start_share`, the
    node's share of all outgoing weight. Returns `node`, `start_share` and `share`.

    Restarts pass through a virtual null node, so no iteration needs a global aggregate. Iteration stops
    once the L1 change over `STEPS_PER_JOB` iterations is at most `tolerance`.
    """
    edges = stage(edges.selectExpr("source AS node", "target", "double(weight)"))
    out_weights = stage(edges.groupBy("node").agg(F.sum("weight").alias("outgoing")))
    restart_probs = with_share(out_weights, "outgoing", "start_share").drop("outgoing")
    dangling_nodes = (
        edges.selectExpr("target AS node").distinct().join(out_weights, "node", "anti")
    )
    transitions = stage(
        union_all(
            [
                edges.join(out_weights, "node").selectExpr(
                    "node", "target", f"{damping}D * weight / outgoing AS chance"
                ),
                out_weights.select("node", lit(1 - damping).alias("chance")),
                dangling_nodes.withColumn("chance", lit(1.0)),
                restart_probs.selectExpr("node AS target", "start_share AS chance"),
            ]
        ).withColumnRenamed("node", "source")
    )

    ranks = restart_probs.withColumnRenamed("start_share", "mass")
    l1_change = 1.0
    while l1_change > tolerance:
        previous_ranks = ranks
        for _ in range(STEPS_PER_JOB):
            contributions = ranks.join(transitions, expr("node <=> source"))
            ranks = contributions.groupBy(col("target").alias("node")).agg(
                expr("sum(mass * chance) AS mass")
            )
        ranks = stage(ranks)
        deltas = union_and_sum(
            ["node"], ranks, previous_ranks.withColumn("mass", -col("mass"))
        )
        l1_change = deltas.agg(F.sum(F.abs("mass"))).first()[0] or 0.0
    return union_and_sum(
        ["node"],
        restart_probs,
        with_share(ranks.dropna(subset="node"), "mass", "share").drop("mass"),
    )
