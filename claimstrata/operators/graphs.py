"""Iterative graph algorithms implemented with joins and aggregations.

Every pass is checkpointed to shared storage, which truncates the lineage and limits recomputation
after an executor failure to the current pass. High-degree nodes are pre-aggregated or salted to
avoid skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, xxhash64

from claimstrata.operators.joins import SkewedRows, lookup_join
from claimstrata.sources.scratch import ScratchFolder, materialize

STEPS_PER_PASS = 6
MAX_PASSES = 200


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node or neighbour with the lowest seeded hash."""

    def rank_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    leader = least(F.min(rank_key("other")), rank_key("node"))
    return edges.groupBy("node").agg(leader["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders. Each join swaps the endpoints."""
    for _ in range(2):
        joined = lookup_join(edges, leaders, ["node"], spread_by=["other"])
        edges = joined.selectExpr("other AS node", "leader AS other").distinct()
    return edges.filter("node <> other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each non-isolated node in a two-column edge list.

    Every pass merges each node into a pseudo-randomly chosen neighbour. That shrinks any graph by
    a constant factor on average, so even a chain of n nodes takes about log n passes. A component
    is identified by one of its nodes.
    """
    directed = edges.toDF("node", "other").filter("node <> other")
    undirected = materialize(
        directed.union(directed.select("other", "node")).distinct()
    )
    leaders_by_pass: list[DataFrame] = []
    while not undirected.isEmpty():
        leaders_by_pass.append(_select_leaders(undirected, seed=len(leaders_by_pass)))
        undirected = materialize(_contract_edges(undirected, leaders_by_pass[-1]))

    components = undirected.toDF("node", "component")
    for depth, leaders in enumerate(reversed(leaders_by_pass), 1):
        leader_components = components.toDF("leader", "component")
        joined = lookup_join(
            leaders, leader_components, ["leader"], "left", spread_by=["node"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        if depth > 1:
            components = materialize(components)
    return components


def _error_bound_factor(num_nodes: int, damping: float) -> float:
    """Return a score's error bound as a multiple of the last step's largest relative change.

    No later step changes a score by more, and the residual mass decays by ``damping`` each step
    until it is below the minimum possible score. Normalising to a sum of 1 can double the error.
    """
    decay_steps = math.log(num_nodes / (1 - damping)) / -math.log(damping)
    return 2 * (decay_steps + 1 / (1 - damping))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Edges must be distinct, with ``source``, ``target`` and a positive ``weight``. Scores sum to 1,
    and a node without outgoing edges distributes its score over all nodes. Every score converges
    to within the relative ``tolerance`` of the exact solution. A pass chains several steps in one
    plan so that they reuse a single shuffle of the edges.
    """
    endpoints = edges.selectExpr("source AS node", "weight").union(
        edges.selectExpr("target", "0")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, num_sinks = nodes.agg(count("*"), count_if(col("outgoing") == 0)).first()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))

    out_edges = edges.withColumnRenamed("source", "node")
    weighted = lookup_join(out_edges, nodes, ["node"], spread_by=["target"])
    transitions = materialize(
        weighted.selectExpr("node", "target", "weight / outgoing AS share")
    )
    # Spark infers this filter for all steps but the last, which would then need its own shuffle.
    links = SkewedRows(
        transitions.filter("target IS NOT NULL"), ["node"], spread_by=["target"]
    )

    def propagate(scores: DataFrame, node_attrs: DataFrame, base: float) -> DataFrame:
        """Propagate scores along the edges once, preserving the other columns of ``node_attrs``."""
        contribs = links.join(
            scores.select("node", "score"), strategy="shuffle_hash"
        ).selectExpr("target AS node", f"{damping}D * share * score AS score")
        combined = node_attrs.withColumn("score", lit(base)).unionByName(contribs, True)
        attr_aggs = (
            F.max(name).alias(name) for name in node_attrs.columns if name != "node"
        )
        return combined.groupBy("node").agg(F.sum("score").alias("score"), *attr_aggs)

    scores, sink_mass = (
        nodes.withColumn("score", lit(1 / num_nodes)),
        num_sinks / num_nodes,
    )
    previous_folder = None
    for _ in range(MAX_PASSES):
        # Holding the uniform base score fixed within a pass only rescales the solution.
        base = (1 - damping + damping * sink_mass) / num_nodes
        for _ in range(STEPS_PER_PASS - 1):
            scores = propagate(scores, nodes, base)
        folder = ScratchFolder(edges.sparkSession)
        scores = folder.keep(
            propagate(scores, scores.withColumnRenamed("score", "before"), base)
        )
        if previous_folder:
            previous_folder.discard()
        total_mass, sink_mass, max_change = scores.selectExpr(
            "sum(score)",
            "sum(IF(outgoing = 0, score, 0)) / sum(score)",
            "max(abs(score / before - 1))",
        ).first()
        scores, previous_folder = (
            scores.withColumn("score", col("score") / total_mass),
            folder,
        )
        if max_change * _error_bound_factor(num_nodes, damping) <= tolerance:
            return scores.select("node", "score")
    raise ArithmeticError(
        f"PageRank did not settle in {MAX_PASSES * STEPS_PER_PASS} steps"
    )
