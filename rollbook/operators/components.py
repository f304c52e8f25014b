"""Connected components by randomized contraction.

Each iteration rehashes the nodes and merges each into its lowest-hash neighbor, which shrinks any
graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). A path therefore takes O(log n) iterations, and high-degree nodes are
only ever aggregated or joined. Once the remaining edges fit in one task, union-find labels them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.walks import map_sorted_groups
from rollbook.plans.joins import skew_join
from rollbook.plans.lineage import materialize, release
from rollbook.plans.sizing import group_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` that has an edge to another node.

    ``edges`` must have two non-null columns of the same type. The label is an arbitrary node of the component.
    """
    contractions = []
    edges = _simplify_edges(edges)
    while edges.count() > group_rows(edges.sparkSession):
        mapping = materialize(_find_min_hash_neighbors(edges, seed=len(contractions)))
        contractions.append(mapping)
        previous = edges
        for endpoint in ("one", "other"):
            edges = skew_join(
                edges, mapping.toDF(endpoint, f"merged_{endpoint}"), endpoint
            )
        edges = _simplify_edges(edges.select("merged_one", "merged_other"))
        release(previous)

    labels = _label_remaining_components(edges)
    for mapping in reversed(contractions):
        relabeled = skew_join(
            mapping, labels.toDF("component", "label"), "component", "left"
        )
        labels = relabeled.select(
            "node", F.coalesce("label", "component").alias("component")
        )
    labels = materialize(labels)
    release(edges, *contractions)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = edges.columns
    oriented = edges.select(
        F.least(*endpoints).alias("one"), F.greatest(*endpoints).alias("other")
    )
    return materialize(oriented.filter("one < other").distinct())


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbors."""
    endpoints = F.array("one", "other")
    hashed = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id"))
        for name in edges.columns
    ]
    return (
        edges.select(
            F.explode(endpoints).alias("node"), F.least(*hashed).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    node_type = edges.dtypes[0][1]
    single_group = edges.withColumn("remainder", F.lit(0))
    return map_sorted_groups(
        single_group,
        ["remainder"],
        [],
        _union_find,
        f"node {node_type}, component {node_type}",
    )


def _union_find(edges: Iterator[Any]) -> Iterator[tuple]:
    parent = {}

    def find_root(node: Any) -> Any:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        parent[find_root(edge.other)] = find_root(edge.one)
    return ((node, find_root(node)) for node in parent)
