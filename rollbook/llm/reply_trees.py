"""Convert reply trees into training conversations using only built-in Spark functions.

Ancestors are found by pointer jumping: each self-join of the messages doubles the jump length, so a
depth of d takes log2(d) joins. The resulting jump tables are used first to score every root-to-leaf
path without expanding it, and then to expand only the selected paths into messages. Texts are joined
only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rollbook.llm.chat_template import render_conversation
from rollbook.llm.common.tables import (
    materialize_and_cleanup,
    text_or_empty,
    with_struct_fields,
)
from rollbook.operators.ordered import OrderedGroups, find_skewed_groups, total
from rollbook.plans.joins import skew_join, union_all
from rollbook.plans.lineage import release

_MESSAGE_KEY = ["tree", "message_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a log of ``conv_id``, ``turn``, ``role`` and ``text`` into messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Ties on turn are broken by role and then
    text, and null turns sort last.

    If a conversation's turns are consecutive integers, they are used as its ``message_id`` and its
    texts are not shuffled. Other conversations are sorted and renumbered from 0.
    """
    turn_number = (
        F.col("turn")
        if isinstance(turns.schema["turn"].dataType, IntegralType)
        else F.lit(None)
    )
    rows = turns.select(
        F.struct("conv_id").alias("tree"),
        F.when(turn_number >= 0, turn_number).cast("bigint").alias("message_id"),
        F.isnull("turn").alias("unplaced"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    id_counts = rows.groupBy(_MESSAGE_KEY).agg(F.count("*").alias("uses"))
    is_consecutive = "sum(uses) = count(message_id) AND max(message_id) - min(message_id) = count(*) - 1 AS in_step"
    irregular_trees = materialize_and_cleanup(
        id_counts.groupBy("tree")
        .agg(F.expr(is_consecutive))
        .filter("NOT in_step")
        .select("tree")
    )
    if irregular_trees.isEmpty():
        release(irregular_trees)
        return _link_to_previous_turn(rows)

    order_cols = ["unplaced", "turn", "role", "text"]
    groups = OrderedGroups.of(
        skew_join(rows, irregular_trees, "tree", "left_semi"),
        "tree",
        order_cols,
        sized_like=rows,
    )
    renumbered = materialize_and_cleanup(
        _link_to_previous_turn(groups.with_preceding(message_id=total(F.lit(1))).rows)
    )
    return _link_to_previous_turn(
        skew_join(rows, irregular_trees, "tree", "left_anti")
    ).union(renumbered)


def _link_to_previous_turn(numbered_turns: DataFrame) -> DataFrame:
    parent_expr = "nullif(message_id - 1, -1) AS parent_id"
    return numbered_turns.selectExpr(
        "tree.conv_id", "message_id", parent_expr, "role", "text", "0D AS score"
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths in each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths
    are ranked by mean message score, then by length, then by lowest leaf id. Returns
    ``conv_id``, a 1-based ``branch``, ``leaf_id``, ``score``, and the ``formatted`` text with its
    ``loss_spans``, as described in ``rollbook.llm.chat_template``.

    A message whose parent is null or missing is a root. Null roles and texts are treated as empty, a
    null score as 0, and a null conversation id as a regular key. Messages without an id are ignored.
    Duplicate ids resolve to the first row ordered by parent, score, role and text. Cycles have no
    root and produce no path. A tree may be of any size, but each path must fit in a single row.
    """
    nodes = messages.filter("message_id IS NOT NULL").select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("tree"),
        "message_id",
        F.col("parent_id").alias("above"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("gain"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    edges = nodes.groupBy(_MESSAGE_KEY).agg(
        F.min(F.struct("above", "gain")).alias("link")
    )
    jump_tables, cyclic_nodes = _build_jump_tables(
        edges.select(*_MESSAGE_KEY, "link.*")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    ranked_paths = _score_leaf_paths(jump_tables, cyclic_nodes).withColumn(
        "branch", F.row_number().over(rank_window)
    )
    top_paths = materialize_and_cleanup(
        ranked_paths.filter(F.col("branch") <= branches)
    )
    steps = materialize_and_cleanup(_expand_paths(top_paths, jump_tables))
    release(*jump_tables, cyclic_nodes, top_paths)

    contents = nodes.select(
        *_MESSAGE_KEY, F.struct("above", "gain", "role", "text").alias("said")
    )
    rows = union_all(
        [
            contents,
            steps.select(
                *_MESSAGE_KEY,
                F.struct("branch", "leaf_id", "score", "height").alias("step"),
            ),
        ]
    )
    # Texts are normally shuffled once, by tree. Skewed trees are partitioned by message first.
    is_skewed = F.xxhash64("tree").isin(list(find_skewed_groups(nodes, ["tree"])))
    paths = _collect_turns(rows.filter(~is_skewed).repartition("tree")).union(
        _collect_turns(rows.filter(is_skewed))
    )
    return with_struct_fields(
        paths, render_conversation(F.col("turns"), loss_roles)
    ).drop("turns")


def _collect_turns(rows: DataFrame) -> DataFrame:
    """Collect each path's ``turns``, root first, from rows of message content (``said``) or path position (``step``)."""
    messages = rows.groupBy(_MESSAGE_KEY).agg(
        F.min("said").alias("said"), F.collect_list("step").alias("steps")
    )
    return (
        messages.select("tree", "said.role", "said.text", F.inline("steps"))
        .groupBy("tree", "branch", "leaf_id", "score")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("height", "role", "text")), asc=False
            ).alias("turns")
        )
        .select("tree.conv_id", "branch", "leaf_id", "score", "turns")
    )


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build a table per level k of each message ending a chain of 2^k, the chain's total ``gain`` and the id ``above`` it.

    Also returns the messages in or descended from a cycle, whose ancestor chains never end.
    """
    jump_tables = [materialize_and_cleanup(edges)]
    row_counts = [jump_tables[0].count()]
    while row_counts[-1] and row_counts[-2:-1] != row_counts[-1:]:
        lower_half = jump_tables[-1].toDF("tree", "lowest", "message_id", "lower_gain")
        joined = skew_join(lower_half, jump_tables[-1], _MESSAGE_KEY)
        jump_tables.append(
            materialize_and_cleanup(
                joined.selectExpr(
                    "tree", "lowest AS message_id", "above", "lower_gain + gain AS gain"
                )
            )
        )
        row_counts.append(jump_tables[-1].count())
    return jump_tables[:-1] or jump_tables, jump_tables[-1]


def _score_leaf_paths(
    jump_tables: list[DataFrame], cyclic_nodes: DataFrame
) -> DataFrame:
    """Compute the ``length`` and ``score`` of each leaf's path to the root, taking the longest jumps first."""
    excluded = (
        jump_tables[0]
        .select("tree", F.col("above").alias("message_id"))
        .union(cyclic_nodes.select(_MESSAGE_KEY))
    )
    leaves = jump_tables[0].join(excluded.distinct(), _MESSAGE_KEY, "left_anti")
    paths = leaves.selectExpr(
        *_MESSAGE_KEY, "message_id AS leaf_id", "0L AS length", "0D AS gained"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        paths = skew_join(paths, jump_table, _MESSAGE_KEY, "left").selectExpr(
            "tree",
            "nvl2(gain, above, message_id) AS message_id",
            "leaf_id",
            f"length + nvl2(gain, {2**level}L, 0L) AS length",
            "gained + nvl(gain, 0D) AS gained",
        )
    return paths.selectExpr("tree", "leaf_id", "length", "gained / length AS score")


def _expand_paths(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each path to one row per message, with its ``height`` above the leaf. Each join doubles the rows found."""
    steps = paths.withColumns(
        {"message_id": F.col("leaf_id"), "height": F.lit(0).cast("bigint")}
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("height") + 2**level).alias("height"),
        )
        candidates = F.array(F.struct("message_id", "height"), ancestor)
        steps = (
            skew_join(steps, jump_table, _MESSAGE_KEY, "left")
            .select(*paths.columns, F.inline(candidates))
            .filter("height < length")
        )
    return steps
