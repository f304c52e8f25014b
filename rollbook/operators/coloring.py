"""Greedy graph coloring, highest-degree nodes first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.ordered import SLICE, OrderedGroups, total
from rollbook.plans.joins import skew_join, union_all
from rollbook.plans.lineage import materialize, release

_ENDPOINT_COLUMNS = ("one", "other")
_PRIORITY_COLUMNS = ["rank", "shuffle", "node"]


def color_greedily(edges: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the lowest ``color``, from 1, unused by earlier neighbors.

    Clique nodes are colored first. The rest follow in descending order of log degree, with ties
    broken by hash, so high-degree nodes have few dependencies and dependency chains stay short
    (Hasenplaugh et al., "Ordering heuristics for parallel graph coloring", 2014).

    A large region is range-partitioned into slices by priority. In each iteration, every slice colors
    the nodes whose earlier neighbors are colored, so the longest dependency chain bounds the number
    of iterations regardless of the slice count. Edges are materialized once; each iteration rewrites
    only one row per pending node. The result is independent of partitioning.

    Args:
        edges: Distinct edges as ``one`` and ``other``, with a ``region`` containing both endpoints.
        cliques: ``region`` and ``node``. Nodes listed for the same region are all adjacent,
            whether or not ``edges`` connects them. Read more than once.
    """
    cliques = materialize(_color_cliques(cliques))
    edges = materialize(_get_non_clique_edges(cliques, edges))
    degrees = materialize(_compute_degrees(edges, cliques))

    dependencies = materialize(_build_dependencies(edges, degrees))
    pending = OrderedGroups.of(dependencies, "region", _PRIORITY_COLUMNS).transform(
        _build_pending_nodes
    )
    if pending.is_split:
        pending = pending.transform(materialize)
    colored = [cliques.select("node", "color")]
    while True:
        candidates = pending.transform(
            lambda nodes: nodes.filter("pending <= size(nearby)")
        )
        colors = materialize(
            candidates.walk(_color_ready_nodes, "node string, color int")
        )
        colored.append(colors)
        if not pending.is_split:
            break
        previous = pending.rows
        pending = pending.transform(
            partial(_update_pending_nodes, dependencies, colors)
        )
        release(previous)
        if pending.rows.isEmpty():
            break
    return degrees.select("node", "degree").join(union_all(colored), "node")


def _color_cliques(cliques: DataFrame) -> DataFrame:
    """Assign consecutive colors from 1 to each clique's nodes and add their ``degree`` within the clique."""
    node_count = total(F.lit(1))
    ranked = OrderedGroups.of(cliques, "region", "node").with_preceding(
        before=node_count
    )
    return ranked.with_following(after=node_count).rows.selectExpr(
        "region", "node", "int(before + 1) AS color", "before + after AS degree"
    )


def _get_non_clique_edges(cliques: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with an endpoint outside the cliques. ``taken`` is the clique endpoint's color, if any."""
    for endpoint in _ENDPOINT_COLUMNS:
        edges = skew_join(
            edges,
            cliques.selectExpr(f"node AS {endpoint}", f"color AS {endpoint}_color"),
            endpoint,
            "left",
        )
    non_clique_edges = edges.filter("one_color IS NULL OR other_color IS NULL")
    return non_clique_edges.select(
        "region",
        *_ENDPOINT_COLUMNS,
        F.coalesce("one_color", "other_color").alias("taken"),
    )


def _compute_degrees(edges: DataFrame, cliques: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "region",
        F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
        F.lit(1).alias("degree"),
    )
    return (
        union_all([endpoints, cliques])
        .groupBy("region", "node")
        .agg(
            F.sum("degree").alias("degree"), F.max("color").isNull().alias("uncolored")
        )
    )


def _build_dependencies(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return one row per uncolored node, plus one per ``earlier`` neighbor with that neighbor's priority."""
    # Break ties by hash; otherwise a sequentially numbered path would form one long dependency chain.
    priority = F.expr(
        "struct(uncolored, -length(bin(degree)) AS rank, hash(node) AS shuffle, node)"
    )
    for endpoint in _ENDPOINT_COLUMNS:
        edges = skew_join(
            edges,
            degrees.select(
                F.col("node").alias(endpoint), priority.alias(f"{endpoint}_turn")
            ),
            endpoint,
        )
    later = F.greatest("one_turn", "other_turn")
    earlier = F.least("one_turn", "other_turn")
    dependencies = edges.select(
        "region", later.alias("turn"), earlier.alias("earlier"), "taken"
    )
    uncolored_nodes = degrees.filter("uncolored").select(
        "region", priority.alias("turn")
    )
    return union_all([dependencies, uncolored_nodes]).select(
        "region", "turn.*", "earlier", "taken"
    )


def _build_pending_nodes(waits: DataFrame) -> DataFrame:
    """Aggregate each node's ``taken`` colors, ``pending`` dependency count and same-slice (``nearby``) dependencies."""
    slice_start = F.min(F.struct("uncolored", *_PRIORITY_COLUMNS)).over(
        Window.partitionBy("region", SLICE)
    )
    return (
        waits.withColumn(
            "nearby", F.when(F.col("earlier") >= slice_start, F.col("earlier.node"))
        )
        .groupBy("region", SLICE, *_PRIORITY_COLUMNS)
        .agg(
            F.collect_set("taken").alias("taken"),
            F.count_if("earlier.uncolored").alias("pending"),
            F.collect_list("nearby").alias("nearby"),
        )
    )


def _update_pending_nodes(
    waits: DataFrame, colors: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the remaining uncolored nodes, updated with the ``colors`` just assigned to their neighbors."""
    edges = waits.select("node", F.col("earlier.node").alias("neighbor"))
    neighbor_updates = (
        skew_join(edges, colors.toDF("neighbor", "color"), "neighbor")
        .groupBy("node")
        .agg(F.collect_set("color").alias("fresh"), F.count("*").alias("settled"))
    )
    updated_columns = {
        "taken": F.expr("array_union(taken, coalesce(fresh, array()))"),
        "pending": F.expr("pending - coalesce(settled, 0)"),
    }
    pending = nodes.join(colors, "node", "left_anti").join(
        neighbor_updates, "node", "left"
    )
    return materialize(pending.withColumns(updated_columns).drop("fresh", "settled"))


def _color_ready_nodes(rows: Iterator[Any]) -> Iterator[tuple[str, int]]:
    colors = {}
    for row in rows:
        neighbor_colors = [
            colors[neighbor] for neighbor in row.nearby if neighbor in colors
        ]
        if len(neighbor_colors) == row.pending:
            used_colors = {*row.taken, *neighbor_colors}
            colors[row.node] = next(
                color for color in count(1) if color not in used_colors
            )
            yield row.node, colors[row.node]
