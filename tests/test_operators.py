"""Test the core operators against plain Python references, with and without skewed groups."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.operators.coloring import color_greedily
from rollbook.operators.components import connected_components
from rollbook.operators.numbering import with_serial_ids
from rollbook.operators.ordered import (
    SLICE,
    OrderedGroups,
    running_min,
    nearest_non_null,
    total,
)
from rollbook.operators.walks import map_sorted_groups
from rollbook.plans.joins import skew_join, prefilter_by_keys, tiled_join
from rollbook.plans.sizing import GROUP_ROWS_SETTING
from tests.support.plans import get_physical_plan
from tests.support.tables import index_by_key, make_df, values

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}


@pytest.mark.parametrize("partitions", [1, 13])
def test_serial_ids_are_independent_of_input_partitioning(spark, configure, partitions):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    rows = [
        (name, number)
        for name in (None, "", "Z", "a", "￿", "𠀀")
        for number in range(50)
    ]
    shuffled_df = make_df(
        spark, "name number", Random(0).sample(rows, len(rows))
    ).repartition(partitions, "number")
    numbered_df = with_serial_ids(
        shuffled_df, "id", ["name", "number"], after=spark.range(2**40 - 3, 2**40)
    )
    assert values(numbered_df, "id name number") == [
        (serial_id, *row) for serial_id, row in enumerate(rows, 2**40)
    ]


def test_running_aggregates_match_sequential_scan(spark, any_group_size):
    rng = Random(1)
    keys = ["hot"] * 8 + [None] * 3 + [f"cold{i}" for i in range(12)]
    rows = [
        (rng.choice(keys), position, rng.choice([None] * 9 + [rng.randint(-50, 50)]))
        for position in range(300)
    ]
    value_col = F.col("value")
    groups = (
        OrderedGroups.of(make_df(spark, "key place value", rows), "key", "place")
        .with_preceding(
            sum=total(value_col),
            least=running_min(value_col),
            previous=nearest_non_null(value_col),
        )
        .with_following(next=nearest_non_null(value_col))
    )

    expected = []
    for key, position, _ in rows:
        frames = rows[:position], rows[position + 1 :]
        preceding, following = (
            [v for k, _, v in frame if k == key and v is not None] for frame in frames
        )
        neighbors = next(reversed(preceding), None), next(iter(following), None)
        expected.append(
            (position, sum(preceding), min(preceding, default=None), *neighbors)
        )
    assert values(groups.rows, "place sum least previous next") == expected


def test_only_skewed_groups_are_sliced(spark, configure):
    configure({GROUP_ROWS_SETTING: 2_000})
    df = spark.range(60_000).selectExpr("greatest(id, 20000) AS key", "id")
    slice_counts = (
        OrderedGroups.of(df, "key", "id")
        .split_groups()
        .rows.groupBy("key", SLICE)
        .count()
        .collect()
    )
    assert {row["key"] for row in slice_counts} == {20_000}
    assert max(row["count"] for row in slice_counts) < 20_000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_and_splits_hot_key(spark, configure, how):
    configure(NO_BROADCAST_OR_COALESCE_CONF | TINY_PARTITIONS_CONF)
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "string(nullif(greatest(id, 19900), 19999)) AS key", "id"
    )
    lookup_df = (
        spark.range(19_000, 19_950)
        .selectExpr("string(nullif(id, 19000)) AS key")
        .distinct()
    )

    # With a plain join, both the upstream distinct and the downstream aggregation would share the join's shuffle.
    sums_df = skew_join(df, lookup_df, "key", how).groupBy("key").sum("id")
    assert Counter(sums_df.collect()) == Counter(
        df.join(lookup_df, "key", how).groupBy("key").sum("id").collect()
    )
    assert "skew=true" in get_physical_plan(sums_df)


def test_nested_skew_join_on_same_key_splits_hot_key(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF | TINY_PARTITIONS_CONF)
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "greatest(id, 19900) AS key", "id"
    )
    lookup_df = skew_join(
        spark.range(19_000, 19_950).toDF("key"),
        spark.range(19_500).toDF("key"),
        "key",
        "left_anti",
    )
    joined_df = skew_join(df, lookup_df, "key")
    assert len(joined_df.collect()) == 19_950
    assert "skew=true" in get_physical_plan(joined_df)


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, configure
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    columns = ["id", "string(id div 7) AS name", "int(id % 7) AS number"]
    df = spark.range(400_000, numPartitions=3).selectExpr(*columns)
    filtered_df = prefilter_by_keys(
        df, spark.range(0, 400_000, 4).selectExpr(*columns), ["name", "number"]
    )
    assert filtered_df.filter("id % 4 = 0").count() == 100_000
    assert filtered_df.count() < 101_000
    assert filtered_df.rdd.getNumPartitions() == 3


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark, configure):
    configure({GROUP_ROWS_SETTING: 100})
    left_df = spark.range(120).selectExpr("greatest(id, 100) AS key", "id AS one")
    right_df = spark.range(40, 110).selectExpr(
        "greatest(id, 100) AS key", "id AS other"
    )
    joined_df = tiled_join(left_df, right_df, "key")
    assert values(joined_df) == values(left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_map_sorted_groups_passes_exact_python_values_in_order(spark):
    rows = [
        ("a", 2, None, None, ""),
        ("b", 1, 0, False, None),
        ("a", 1, 2**63 - 1, True, "𠀀"),
    ]

    def format_group(group):
        yield (repr([tuple(row) for row in group]),)

    result_df = map_sorted_groups(
        make_df(spark, "key place number flag text", rows),
        ["key"],
        ["place"],
        format_group,
        "seen string",
    )
    assert values(result_df) == [(repr([rows[2], rows[0]]),), (repr([rows[1]]),)]


def test_coloring_needs_far_fewer_passes_than_slices(spark, configure, monkeypatch):
    ring_df = spark.range(600).selectExpr(
        "'all' AS region", "string(id) AS one", "string((id + 1) % 600) AS other"
    )
    clique_df = make_df(spark, "region node", [("all", "0"), ("all", "1")])
    unsliced_colors = index_by_key(color_greedily(ring_df, clique_df), "node", "color")
    for node in range(600):
        neighbor_colors = {
            unsliced_colors[str((node + offset) % 600)] for offset in (-1, 1)
        }
        assert unsliced_colors[str(node)] == min({1, 2, 3} - neighbor_colors)

    slices_per_pass = []
    original_walk = OrderedGroups.walk

    def spy_on_walk(groups, *args):
        slices_per_pass.append(values(groups.rows.select(SLICE).distinct()))
        return original_walk(groups, *args)

    monkeypatch.setattr(OrderedGroups, "walk", spy_on_walk)
    configure({GROUP_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": 48})
    assert (
        index_by_key(color_greedily(ring_df, clique_df), "node", "color")
        == unsliced_colors
    )
    assert len(set().union(*slices_per_pass)) == 48
    assert len(slices_per_pass) < 8


def test_connected_components_of_long_chain_star_and_pairs(spark, any_group_size):
    chain = Random(2).sample(range(300), 300)
    star = range(1_000, 1_100)
    edges = [
        *pairwise(chain),
        *((1_050, node) for node in star),
        (2_000, 2_001),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in index_by_key(
        connected_components(make_df(spark, "a b", edges)), "node", "component"
    ).items():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {2_000, 2_001},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
