"""Cluster exact and near-duplicate documents.

Identical texts collapse into one node. Nodes whose BagMinHash signatures match in an LSH band share
a bucket, and texts in a bucket get an edge if their exact shingle similarity meets the threshold.
Duplicate classes are the connected components of that graph. Bucket sizes are not capped, and
candidate pairs are never enumerated:

1. Compare each text with the leader (the member with the most neighbors) of each of its buckets.
   This connects a near-duplicate cluster of any size at linear cost.
2. Prune oversized buckets, which arise when many otherwise dissimilar documents quote the same passage.
   Shingle counts rule out texts with too much unique content to match, without pairwise comparison.
3. In buckets that still span multiple components, compare the texts outside the leader's component
   with all other members, so no edge that could change a class is missed.

Texts are compared in tiles: bounded-size sets that are each processed by a single task, which emits
a spanning forest of the tile's edges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.bagminhash import compute_signatures
from rollbook.llm.common.arrays import to_list_array, lengths_to_offsets, salt_hashes
from rollbook.llm.common.batches import (
    Batches,
    run_slices,
    iter_text_chunks,
    chunked_text_udf,
    align_batches_to_groups,
)
from rollbook.llm.common.tables import (
    materialize_and_cleanup,
    text_digest,
    text_or_empty,
    unique_column_name,
)
from rollbook.llm.shingles import build_shingle_multisets, pairwise_jaccard
from rollbook.operators.components import connected_components
from rollbook.operators.ordered import OrderedGroups, total
from rollbook.plans.joins import skew_join, prefilter_by_keys
from rollbook.plans.lineage import release
from rollbook.plans.sizing import get_shuffle_partitions, get_rows_per_tile

# Each text occupies one slot in a block, plus one more per this many bytes.
_BYTES_PER_SLOT = 4_096

# Counting a text's shingles costs about as much as comparing it with a few blocks, so smaller buckets are not pruned.
_CROWDED_BLOCKS = 4

# Slack on overlap bounds, in shingles, so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pair
    with similarity s is missed with probability (1 - s ** band_rows) ** bands. With the defaults,
    the false negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between the texts' shingle multisets.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands. Each text is assigned to one bucket per band.
        band_rows: Number of signature values per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise UsageError(
                "need 0 < threshold <= 1, and shingle_words, bands and band_rows of at least 1"
            )

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return one hash per signature band for each text, or an empty list if the text has no words."""
        multisets = build_shingle_multisets(texts, self.shingle_words)
        signature_size = self.bands * self.band_rows
        has_words = np.bincount(multisets.owners, minlength=multisets.count) > 0
        hashes = salt_hashes(
            compute_signatures(multisets, signature_size)[has_words],
            np.arange(signature_size),
        )
        return to_list_array(
            lengths_to_offsets(has_words * self.bands),
            hashes.reshape(-1, self.band_rows).sum(1).view(np.int64),
        )

    def link_tiles(self, batches: Batches) -> Batches:
        """Emit an edge from each ``node`` to the first node of its connected component within the ``tile``."""
        for batch in align_batches_to_groups(batches, "tile"):
            nodes, texts = batch["node"].to_numpy(), batch["text"]
            roots = np.concatenate(
                [
                    nodes[tile][self._roots(texts[tile])]
                    for tile in run_slices(batch["tile"].to_numpy())
                ]
            )
            yield pa.record_batch(
                {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
            )

    def list_shingles(self, batches: Batches) -> Batches:
        """Explode each ``text`` into one row per ``shingle``, with its ``weight``."""
        for chunk in iter_text_chunks(batches):
            multisets = build_shingle_multisets(chunk["text"], self.shingle_words)
            parent_rows = chunk.drop_columns("text").take(multisets.owners)
            shingles = parent_rows.append_column(
                "shingle", pa.array(multisets.elements.view(np.int64))
            )
            yield shingles.append_column("weight", pa.array(multisets.weights))

    def _roots(self, texts: pa.Array) -> np.ndarray:
        adjacency = (
            pairwise_jaccard(build_shingle_multisets(texts, self.shingle_words))
            >= self.threshold
        )
        roots, min_labels = None, np.arange(len(texts))
        while not np.array_equal(roots, min_labels):
            roots = min_labels[min_labels]
            min_labels = np.where(adjacency, roots, len(texts)).min(axis=1)
        return roots


def assign_duplicate_classes(
    docs: DataFrame, config: Likeness = Likeness()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` among transitive exact and near duplicates, and ``class_size``.

    A text shorter than one shingle is treated as a single shingle. A text with no words matches only
    identical texts, and null is treated as empty. Every row counts toward the size, including duplicate
    rows. Null ids are ignored, so a class has a null id only if all of its documents do.
    """
    digest_col = unique_column_name(docs, "digest")
    class_col = unique_column_name(docs, "found")
    classes = (
        _compute_classes(docs, config)
        .select("digest", F.struct("class_id", "class_size"))
        .toDF(digest_col, class_col)
    )
    labels = {
        "class_id": F.coalesce(f"{class_col}.class_id", "doc_id"),
        "class_size": F.coalesce(f"{class_col}.class_size", F.lit(1)),
    }
    return (
        skew_join(
            docs.withColumn(digest_col, text_digest()), classes, digest_col, "left"
        )
        .withColumns(labels)
        .drop(digest_col, class_col)
    )


def drop_near_duplicates(docs: DataFrame, config: Likeness = Likeness()) -> DataFrame:
    """Keep exactly one unmodified row per duplicate class, choosing one whose ``doc_id`` is the class id."""
    classes = _compute_classes(docs, config)
    rows = docs.select(text_digest().alias("digest"), F.struct("*").alias("row"))
    canonical_keys = classes.filter("is_first").select("digest", "class_id")
    canonical_rows = skew_join(
        prefilter_by_keys(rows, canonical_keys, "digest"), canonical_keys, "digest"
    ).filter("row.doc_id <=> class_id")
    deduplicated = canonical_rows.groupBy("digest").agg(
        F.min_by("row", F.sha1(F.col("row").cast("string"))).alias("row")
    )
    return (
        skew_join(rows, classes.select("digest"), "digest", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_classes(docs: DataFrame, config: Likeness) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``is_first`` for each distinct text in a multi-row class."""
    buckets = chunked_text_udf(config.buckets, "array<bigint>")("text")
    slots = F.floor(F.octet_length(text_or_empty()) / _BYTES_PER_SLOT) + 1
    nodes = materialize_and_cleanup(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            slots.alias("places"),
            buckets.alias("buckets"),
        )
        .groupBy("digest", "places", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_candidate_buckets(nodes)
    texts = _get_node_texts(
        docs,
        materialize_and_cleanup(
            nodes.join(members, "node", "left_semi").select("digest", "node")
        ),
    )

    edges = _find_similarity_edges(_build_leader_tiles(members), texts, config)
    components = connected_components(edges)
    unresolved = _prune_oversized_buckets(
        _find_unresolved_members(members, components), texts, config
    )
    if not unresolved.isEmpty():
        components = connected_components(
            edges.union(
                _find_similarity_edges(_remaining_tiles(unresolved), texts, config)
            )
        )

    labeled = _with_component(
        nodes.select("node", "digest", "doc_id", "copies"), components
    )
    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    class_stats = (
        labeled.groupBy("component")
        .agg(canonical_doc, F.sum("copies").alias("class_size"))
        .filter("class_size > 1")
    )
    columns = [
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS is_first",
    ]
    classes = materialize_and_cleanup(
        skew_join(labeled, class_stats, "component").selectExpr(*columns)
    )
    release(nodes, members, texts, unresolved)
    return classes


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` in each multi-node ``bucket``, with the bucket's ``leader``."""
    exploded = nodes.select("node", "places", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_and_cleanup(
        exploded.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    members = materialize_and_cleanup(
        skew_join(
            prefilter_by_keys(exploded, shared_buckets, "bucket"),
            shared_buckets,
            "bucket",
        )
        .groupBy("node", "places")
        .agg(
            F.sum("others").alias("neighbors"),
            F.collect_list("bucket").alias("buckets"),
        )
        .select("node", "places", "neighbors", F.explode("buckets").alias("bucket"))
    )
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("neighbors", "node", "places")).alias("leader")
    )
    members_with_leader = materialize_and_cleanup(
        skew_join(members.drop("neighbors"), leaders, "bucket")
    )
    release(shared_buckets, members)
    return members_with_leader


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the ``text`` of each given ``node`` without shuffling the other documents."""
    texts = prefilter_by_keys(
        docs.select(text_digest().alias("digest"), "text"), nodes, "digest"
    )
    return materialize_and_cleanup(
        texts.dropDuplicates(["digest"]).join(nodes, "digest").select("node", "text")
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    tile_texts = (
        skew_join(tiles.distinct(), texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return materialize_and_cleanup(
        tile_texts.mapInArrow(config.link_tiles, "one bigint, other bigint")
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Group each leader with its followers, splitting leaders with many neighbors across multiple tiles."""
    num_tiles = F.ceil(
        F.col("leader.neighbors")
        * F.col("leader.places")
        / get_rows_per_tile(members.sparkSession)
    )
    tile = F.xxhash64("leader.node", F.pmod(F.xxhash64("node"), num_tiles))
    followers = (
        members.filter("node != leader.node").select("node", "leader").distinct()
    )
    return followers.select(
        tile.alias("tile"), F.explode(F.array("node", "leader.node")).alias("node")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that may yield more edges, with their ``component`` and the leader's as ``main``.

    ``is_crowded`` flags oversized buckets, whose texts fill more than ``_CROWDED_BLOCKS`` blocks.
    """
    labeled = _with_component(members, components)
    unresolved_buckets = (
        labeled.groupBy("bucket")
        .agg(
            F.expr("max(component) FILTER (WHERE node = leader.node) AS main"),
            F.expr("count(*) > 2 AND min(component) < max(component) AS is_open"),
            (F.sum("places") > _CROWDED_BLOCKS * _slots_per_block(members)).alias(
                "is_crowded"
            ),
        )
        .filter("is_open")
    )
    return materialize_and_cleanup(
        skew_join(labeled, unresolved_buckets.drop("is_open"), "bucket")
    )


def _slots_per_block(rows: DataFrame) -> int:
    return 2 * get_rows_per_tile(rows.sparkSession)


def _prune_oversized_buckets(
    unsettled: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    """Drop texts from oversized buckets if they provably cannot match a member of another component."""
    oversized = unsettled.filter("is_crowded")
    if oversized.isEmpty():
        return unsettled
    surpluses = _compute_overlap_surpluses(
        texts.join(oversized.select("node", "component").distinct(), "node"), config
    )
    candidates = oversized.join(surpluses, "node")
    max_surpluses = candidates.groupBy("bucket").agg(F.max("surplus").alias("best"))
    eligible = skew_join(candidates, max_surpluses, "bucket").filter(
        F.col("surplus") + F.col("best") >= -_TOLERANCE
    )
    pruned = materialize_and_cleanup(
        unsettled.filter("NOT is_crowded").union(eligible.select(unsettled.columns))
    )
    release(unsettled, surpluses)
    return pruned


def _compute_overlap_surpluses(texts: DataFrame, config: Likeness) -> DataFrame:
    """Compute the overlap ``surplus`` of each ``node`` that could match a node in another ``component``.

    The overlap of two texts is bounded by the number of shingles either shares with all other components.
    To reach threshold t, that bound must be at least t times the text's own shingle count, and
    2t / (1 + t) times the pair's mean count. The surplus is the bound minus 2t / (1 + t) times the
    text's own count, so the surpluses of a near-duplicate pair sum to at least 0.
    """
    node_shingles = texts.select("node", "component", "text").mapInArrow(
        config.list_shingles,
        "node bigint, component bigint, shingle bigint, weight bigint",
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = materialize_and_cleanup(
        node_shingles.groupBy("shingle").agg(is_common).filter("is_common")
    )
    total_weight = F.sum("weight")
    shared_weight = F.expr("sum(if(is_common, weight, 0))")
    threshold = config.threshold
    surpluses = materialize_and_cleanup(
        skew_join(node_shingles, common_shingles, "shingle", "left")
        .groupBy("node")
        .agg(
            (shared_weight - threshold * total_weight >= -_TOLERANCE).alias("may_link"),
            (shared_weight - 2 * threshold / (1 + threshold) * total_weight).alias(
                "surplus"
            ),
        )
        .filter("may_link")
        .drop("may_link")
    )
    release(common_shingles)
    return surpluses


def _remaining_tiles(unsettled: DataFrame) -> DataFrame:
    """Build tiles that compare every text outside a bucket's main component with all other members.

    Each text is assigned to one block, alongside texts with the same leader. A tile covers a pair of
    blocks across all buckets they share, so texts that match in many bands are compared only once.
    """
    group_key = F.struct(
        "leader", (F.col("component") == F.col("main")).alias("is_linked")
    )
    node_groups = materialize_and_cleanup(
        unsettled.groupBy("node", "places").agg(
            F.xxhash64(F.max(group_key)).alias("home")
        )
    )
    slot_offsets = (
        OrderedGroups.of(node_groups, "home", "node")
        .with_preceding(taken=total(F.col("places")))
        .rows
    )
    block = F.xxhash64("home", F.floor(F.col("taken") / _slots_per_block(node_groups)))
    block_members = materialize_and_cleanup(
        unsettled.join(slot_offsets.select("node", block.alias("block")), "node")
    )

    bucket_blocks = block_members.groupBy("bucket", "block").agg(
        F.collect_list("node").alias("nodes")
    )
    unmatched_blocks = (
        block_members.filter("component != main")
        .groupBy("bucket", "block")
        .agg(F.collect_list("node"))
    )
    block_pairs = skew_join(
        bucket_blocks,
        unmatched_blocks.toDF("bucket", "stray_block", "strays"),
        "bucket",
    )
    tile = F.xxhash64(
        F.least("block", "stray_block"), F.greatest("block", "stray_block")
    )
    tile_nodes = F.array_distinct(
        F.flatten(F.collect_list(F.concat("nodes", "strays")))
    )
    # An explicit partition count stops Spark from coalescing partitions that are small only until texts are joined.
    repartitioned = block_pairs.withColumn("tile", tile).repartition(
        get_shuffle_partitions(node_groups.sparkSession), "tile"
    )
    return (
        repartitioned.groupBy("tile")
        .agg(tile_nodes.alias("guests"))
        .select("tile", F.explode("guests").alias("node"))
    )
