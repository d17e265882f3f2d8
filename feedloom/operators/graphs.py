"""Connected components and PageRank over edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_lookup
from feedloom.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the undirected edges ``(a, b)`` with its ``component``, a representative node.

    Each iteration contracts every node into the highest-degree node in its neighbourhood, breaking ties with a
    reseeded hash. Stars collapse in one iteration and chains shrink by a constant factor, so few iterations are
    needed and each is cheaper than the last.
    """
    components = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    contractions = []
    while True:
        edges, (edge_count,) = materialize_with_metrics(
            edges.filter(F.col("a") != F.col("b")).distinct(), F.count("*")
        )
        if edge_count == 0:
            break
        contraction = materialize(_merge_into_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(contraction.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    for contraction in reversed(contractions):
        final_components = components.toDF("component", "final")
        components = contraction.join(final_components, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "candidate")
    )
    degrees = neighbours.groupBy("candidate").agg(F.count("*").alias("degree"))
    # Each node is a merge candidate for all of its neighbours and for itself.
    candidates = join_lookup(neighbours, degrees, ["candidate"]).withColumn(
        "node", F.explode(F.array("node", "candidate"))
    )
    priority = F.struct("degree", F.xxhash64(F.lit(seed), "candidate"), "candidate")
    return candidates.groupBy("node").agg(
        F.max(priority)["candidate"].alias("component")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from weighted edges ``(node, target, weight)``. The ranks sum to 1.

    Dangling nodes distribute their rank uniformly. Both inputs are read repeatedly and should be persisted or
    materialized. Each iteration is one join and one aggregation, with convergence measured in the same pass.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    damped_weight = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = materialize(
        join_lookup(edges, out_weights, ["node"]).select(
            "node", "target", damped_weight
        )
    )
    # A node's rank is its incoming contributions plus a uniform share of the teleport and dangling-node mass.
    state = nodes.select("node", F.lit(0.0).alias("received"))
    propagated_mass, delta = 0.0, 1.0
    while True:
        ranks = state.select(
            "node",
            (F.col("received") + (1 - (propagated_mass or 0)) / node_count).alias(
                "rank"
            ),
        )
        if (delta or 0) <= tolerance:
            return ranks
        contributions = ranks.join(transitions, "node").selectExpr(
            "target AS node", "rank * share AS received", "0D AS before"
        )
        totals = (
            contributions.union(state.selectExpr("node", "0D", "received"))
            .groupBy("node")
            .sum("received", "before")
        )
        state, (propagated_mass, delta) = materialize_with_metrics(
            totals.toDF(*contributions.columns),
            F.sum("received"),
            F.sum(F.abs(F.col("received") - F.col("before"))),
        )
