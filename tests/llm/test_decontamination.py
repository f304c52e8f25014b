"""Tests for benchmark contamination detection, checked against a brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.decontamination import drop_contaminated, find_contamination
from rollbook.llm.wu_manber import WuManber
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
)

QUESTION = generate_text(30, seed=1)
ITEMS = [
    (10, QUESTION),
    (9, f"{generate_text(12, seed=2)} {QUESTION}"),
    (9, "Été 😀"),
    (3, "same ROW"),
    (3, "same ROW"),
    (4, "id"),
    (None, "second text"),
    (5, None),
    (6, "?!"),
    (7, "a b a b a b a b a b b"),
]


def make_benchmark_df(spark, items=ITEMS):
    return create_literal_df(spark, "item_id bigint, text string", items)


def expected_overlap(text):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = alphanumeric_words(item_text)
        width = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@settings(deadline=None)
@given(
    st.integers(1, 7),
    st.lists(st.integers(0, 2), min_size=7, max_size=20),
    st.integers(0, 300),
    st.randoms(),
)
def test_wu_manber_finds_all_occurrences(length, symbols, text_length, rng):
    text = random.Random(rng.random()).choices(range(3), k=text_length)
    starts = range(len(symbols) - length + 1)
    actual = WuManber(np.array(symbols), np.array(starts), length).search(
        np.array(text, int)
    )
    expected = [
        (i, start)
        for i in range(len(text))
        for start in starts
        if text[i : i + length] == symbols[start : start + length]
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize(
    "block_chars", [2**20, 150], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_search(spark, block_chars):
    words = QUESTION.split()
    texts = [
        generate_text(50, seed=3),
        f"{generate_text(5, seed=4)}\n{', '.join(words[5:19]).title()}.",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        f"{generate_text(30_000, seed=5)} {QUESTION}",
        " ".join(random.Random(6).choices("aab", k=3_000)) + " a b" * 20,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark),
        block_chars=block_chars,
    ).collect()
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == expected_overlap(row.text)
        assert (
            sum(
                len(alphanumeric_words(row.text[start:end]))
                for start, end in row.hit_spans
            )
            == row.n_hit
        )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = make_documents_df(
        spark, [(1, "one two"), (1, "three four"), (2, "é, Two-three!")]
    ).coalesce(1)
    contaminated = find_contamination(
        docs, make_benchmark_df(spark, [(1, "two three")])
    ).filter("contaminated")
    assert [
        (row.doc_id, list(map(tuple, row.hit_spans))) for row in contaminated.collect()
    ] == [(2, [(3, 12)])]


def test_handles_empty_benchmark_or_corpus(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, []))
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
