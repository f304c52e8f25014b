"""Weighted PageRank implemented with joins and aggregations.

Edges are specified as *routes*. A route is a sequence of hops, each a table of ``source``, ``target``
and an integer ``weight``. The edge weight between its endpoints is the product of the hop weights,
summed over all paths. A plain edge list is a single-hop route. Multi-hop routes can represent
all-to-all edges between two sets of nodes with only one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.joins import skew_join, union_all
from rollbook.plans.lineage import materialize, release

Route = Sequence[DataFrame]

# ID of the virtual node that holds the total score of the dangling nodes.
_DANGLING_POOL_ID = -1

_STEPS_PER_PLAN = 5


def pagerank(
    nodes: DataFrame, routes: Sequence[Route], num_iterations: int, damping: float
) -> DataFrame:
    """Return each ``node`` with its ``score`` after exactly ``num_iterations``, starting from uniform scores.

    ``nodes`` has one column of distinct values. The first route must have a single hop, and all
    hops are read more than once. Dangling nodes (no outgoing edges) distribute their score evenly
    to all nodes. Their total is held in a virtual pool node, so nothing is collected to the driver
    between iterations, and several iterations run as one plan that shuffles the edges once.
    """
    nodes = materialize(_with_out_weight(nodes.toDF("node"), routes))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("out_weight") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    uniform_score = (
        F.when(F.col("node") == _DANGLING_POOL_ID, num_dangling).otherwise(1)
        / num_nodes
    )
    pool = nodes.sparkSession.range(
        _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1, numPartitions=1
    )
    scores = (
        nodes.select("place")
        .union(pool)
        .toDF("node")
        .withColumn("amount", uniform_score)
    )
    pool_edges = scores.selectExpr(
        f"{_DANGLING_POOL_ID}L AS source", "node AS target", "amount AS weight"
    )

    (direct_edges,), *other_routes = (
        _normalize_route_weights(route, nodes) for route in routes
    )
    transitions = [
        [materialize(hop) for hop in route]
        for route in [[direct_edges.unionByName(pool_edges)], *other_routes]
    ]
    last_materialized = scores
    for iteration in range(1, num_iterations + 1):
        scores = _propagate_scores(transitions, scores).withColumn(
            "amount", (1 - damping) * uniform_score + damping * F.col("amount")
        )
        # Truncate lineage: each route reads the scores, so multiple routes would grow the plan exponentially.
        if other_routes or iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
            release(last_materialized)
            last_materialized = scores
    return nodes.join(scores.toDF("place", "score"), "place").select("node", "score")


def _with_out_weight(nodes: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add each node's total outgoing edge weight and ``place``, a numeric surrogate key for cheaper joins."""
    reversed_routes = [
        [
            hop.selectExpr("target AS source", "source AS target", "weight")
            for hop in reversed(route)
        ]
        for route in routes
    ]
    return nodes.join(
        _propagate_scores(reversed_routes, nodes.withColumn("amount", F.lit(1))),
        "node",
        "left",
    ).select(
        "node",
        F.monotonically_increasing_id().alias("place"),
        F.coalesce("amount", F.lit(0)).alias("out_weight"),
    )


def _normalize_route_weights(route: Route, nodes: DataFrame) -> Route:
    """Map the route's endpoints to surrogate keys and normalize by each source's total outgoing weight.

    Edges into a dangling node are also copied to the pool node.
    """
    hops = list(route)
    source_nodes = nodes.filter("out_weight > 0").withColumnRenamed("node", "source")
    hops[0] = skew_join(hops[0], source_nodes, "source").selectExpr(
        "place AS source", "target", "weight / out_weight AS weight"
    )
    target_ids = F.when(F.col("out_weight") > 0, F.array("place")).otherwise(
        F.array("place", F.lit(_DANGLING_POOL_ID))
    )
    hops[-1] = skew_join(
        hops[-1], nodes.withColumnRenamed("node", "target"), "target"
    ).select("source", F.explode(target_ids).alias("target"), "weight")
    return hops


def _propagate_scores(routes: Sequence[Route], scores: DataFrame) -> DataFrame:
    """Propagate scores along all routes and return the total ``amount`` received by each ``node``."""

    def send_messages(hop: DataFrame, node_scores: DataFrame) -> DataFrame:
        scored_edges = skew_join(
            hop, node_scores.withColumnRenamed("node", "source"), "source"
        )
        return scored_edges.selectExpr("target AS node", "weight * amount AS amount")

    def sum_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("node").agg(F.sum("amount").alias("amount"))

    route_messages = []
    for *leading_hops, last_hop in routes:
        node_scores = scores
        for hop in leading_hops:
            node_scores = sum_messages(send_messages(hop, node_scores))
        route_messages.append(send_messages(last_hop, node_scores))
    return sum_messages(union_all(route_messages))
