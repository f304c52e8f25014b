"""Check BagMinHash against exact weighted Jaccard similarity, and duplicate clusters against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.bagminhash import Bags, compute_signatures
from rollbook.llm.common.arrays import mix64
from rollbook.llm.near_duplicates import drop_near_duplicates, assign_duplicate_classes
from rollbook.llm.shingles import build_shingle_multisets, pairwise_jaccard
from rollbook.plans.sizing import GROUP_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_documents_df,
    replace_words,
    preserves_extra_columns,
    generate_text,
)


def make_multisets(*weight_lists):
    entries = [
        (bag_id, element, weight)
        for bag_id, bag_weights in enumerate(weight_lists)
        for element, weight in enumerate(bag_weights, 1)
        if weight
    ]
    bag_ids, elements, weights = map(np.array, zip(*entries))
    return Bags(len(weight_lists), bag_ids, mix64(elements.astype(np.uint64)), weights)


def shingles(text):
    words = alphanumeric_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def expected_duplicate_groups(rows):
    bags = {text or "": shingles(text) for _, text in rows}
    clusters = {text: {text} for text in bags}
    for left, right in combinations(bags, 2):
        if (
            not bags[left].keys().isdisjoint(bags[right].keys())
            and jaccard(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    members = {
        text: [doc_id for doc_id, doc_text in rows if (doc_text or "") in texts]
        for text, texts in clusters.items()
    }
    return {
        text: (min(set(ids) - {None}, default=None), len(ids))
        for text, ids in members.items()
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_text = generate_text(200, seed=1)
    passage = generate_text(60, seed=2)
    long_text = generate_text(20_000, seed=3)
    texts = [
        *(
            replace_words(base_text, rng.sample(range(200), rng.randint(1, 9)))
            for _ in range(60)
        ),
        *(
            replace_words(generate_text(200, seed=4), range(5, 5 + 20 * step, 5))
            for step in range(9)
        ),
        *(
            f"{passage} {generate_text(rng.randint(4, 14), seed)}"
            for seed in range(100, 140)
        ),
        *[generate_text(40, seed=5)] * 50,
        *(generate_text(30, seed) for seed in range(200, 220)),
        *("one two three four five " * repeats for repeats in (10, 12, 30)),
        *(
            long_text,
            long_text[: len(long_text) // 2],
            long_text.upper().replace("É", "é").replace("Ñ", "ñ") + " end",
        ),
        *("Too short!", "too, short", "too short too", "?", "?", "!"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [2]),
        ([3], [4]),
        ([5, 0, 7], [6, 2, 7]),
        ([1000, 1], [700, 1]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    size = 20_000
    similarity = sum(map(min, one, other)) / sum(map(max, one, other))
    left_signature, right_signature = compute_signatures(
        make_multisets(one, other), size
    )
    assert (
        abs(np.mean(left_signature == right_signature) - similarity)
        < 4 * (similarity * (1 - similarity) / size) ** 0.5
    )


def test_signature_is_independent_of_other_bags_in_batch():
    rng = random.Random(2)
    weight_lists = [rng.choices([1, 1, 2, 9], k=rng.randint(1, 50)) for _ in range(60)]
    batched = compute_signatures(make_multisets(*weight_lists), 64)
    assert (
        batched.all()
        and (
            batched
            == [
                compute_signatures(make_multisets(weights), 64)[0]
                for weights in weight_lists
            ]
        ).all()
    )


def test_pairwise_jaccard_matches_multiset_reference(rows):
    texts = sorted({text for _, text in rows if text}, key=len)
    texts = texts[::9] + texts[-4:]
    actual = pairwise_jaccard(build_shingle_multisets(pa.array(texts), 5))
    bags = list(map(shingles, texts))
    assert all(
        actual[i, j] == jaccard(bags[i], bags[j])
        for i, j in combinations(range(len(texts)), 2)
    )


@pytest.mark.parametrize(
    "group_rows", [100_000, 100], ids=["large tiles", "small tiles"]
)
def test_clusters_match_all_pairs_comparison(spark, configure, rows, group_rows):
    configure({GROUP_ROWS_SETTING: group_rows})
    actual = assign_duplicate_classes(make_documents_df(spark, rows)).collect()
    expected = expected_duplicate_groups(rows)
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    assert [(row.class_id, row.class_size) for row in actual] == [
        expected[row.text or ""] for row in actual
    ]


def test_prunes_candidates_that_only_share_a_passage(spark, configure, monkeypatch):
    configure({GROUP_ROWS_SETTING: 100})
    monkeypatch.setattr(near_duplicates, "_CROWDED_BLOCKS", 1)
    # The passage has 96 shingles, so two texts are near duplicates if their suffixes total at most 24 words.
    passage = generate_text(100, seed=1)
    suffix_lengths = [10, 12, 14, *[15] * 100, *[25] * 100]
    rows = [
        (i, " ".join([passage, *(f"w{i}x{j}" for j in range(length))]))
        for i, length in enumerate(suffix_lengths)
    ]
    original_remaining_tiles = near_duplicates._remaining_tiles
    hot_bucket_node_counts = []

    def spy_remaining_tiles(candidates):
        hot_bucket_node_counts.append(
            candidates.filter("is_crowded").select("node").distinct().count()
        )
        assert candidates.groupBy("bucket").count().filter("count > 20").isEmpty()
        return original_remaining_tiles(candidates)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    actual = {
        row.doc_id: row.class_id
        for row in assign_duplicate_classes(make_documents_df(spark, rows)).collect()
    }
    assert actual == {doc_id: doc_id if doc_id > 2 else 0 for doc_id, _ in rows}
    assert sum(hot_bucket_node_counts) <= 3


def test_pruning_every_bucket_preserves_clusters(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CROWDED_BLOCKS", 0)
    rng = random.Random(3)
    passage = generate_text(100, seed=7)
    # Suffixes with a common prefix form small near-duplicate clusters that exclude the leader of the passage's buckets.
    suffixes = [
        generate_text(rng.randint(12, 60), seed=rng.randrange(300, 340))
        for _ in range(120)
    ]
    rows = [
        *rows,
        *((20_000 + i, f"{passage} {suffix}") for i, suffix in enumerate(suffixes)),
    ]
    actual = assign_duplicate_classes(make_documents_df(spark, rows)).collect()
    expected = expected_duplicate_groups(rows)
    assert [(row.class_id, row.class_size) for row in actual] == [
        expected[row.text or ""] for row in actual
    ]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(100, seed=1)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (2, replace_words(text, [50])),
            (None, text),
            (2, text),
            (4, generate_text(100, seed=2)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 4, 9001, 9003, 9004, 9005, 9006, 9006, None, 9007]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
