"""Tests for bin packing against optimal and per-item references, and for packed sequences against the tokenizer."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from rollbook.errors import UsageError
from rollbook.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from rollbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from rollbook.llm.tokens import BatchTokenizer, read_tokenizer
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    preserves_extra_columns,
    generate_text,
)


def count_bins(plan):
    return sum(num_bins for _, num_bins in plan)


def optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(index, residuals):
        if index == len(lengths):
            return len(residuals)
        candidates = [
            (*residuals[:i], free - lengths[index], *residuals[i + 1 :])
            for i, free in enumerate((*residuals, capacity))
        ]
        return min(
            min_bins(index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if min(candidate) >= 0
        )

    return min_bins(0, ())


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(1), Counter()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([1, 6, 8]), 20) for _ in range(rng.randint(0, 9))
        ]
        fixed, remaining = reduce_by_dominance(Counter(lengths), 30)
        assert count_bins(fixed) + optimal_bin_count(
            list(Counter(remaining).elements()), 30
        ) == optimal_bin_count(lengths, 30)
        bin_sizes.update(sum(count for _, count in pattern) for pattern, _ in fixed)
    assert bin_sizes.keys() == {1, 2, 3}


def test_dominance_reduction_fixes_exact_fits_and_leaves_ambiguous_items():
    fixed, remaining = reduce_by_dominance({100: 5, 70: 3, 30: 2, 11: 9, 8: 9}, 100)
    assert fixed == [(((100, 1),), 5), (((70, 1), (30, 1)), 2)]
    assert remaining == {70: 1, 11: 9, 8: 9}


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_covers_all_pieces_and_best_fit_matches_reference(lengths):
    plan, loads = plan_bins(Counter(lengths), 24), []
    assert sorted(
        length
        for pattern, num_bins in plan
        for length, count in pattern
        for _ in range(count * num_bins)
    ) == sorted(lengths)
    assert all(
        sum(length * count for length, count in pattern) <= 24 for pattern, _ in plan
    )
    for length in sorted(lengths, reverse=True):
        if best_load := max((load for load in loads if load + length <= 24), default=0):
            loads.remove(best_load)
        loads.append(best_load + length)
    best_fit = best_fit_decreasing(Counter(lengths), 24)
    assert sorted(
        sum(map(np.prod, pattern))
        for pattern, num_bins in best_fit
        for _ in range(num_bins)
    ) == sorted(loads)


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(2)
    plan = plan_bins(
        {length: rng.randrange(10**13 // length) for length in range(1, 1025)}, 1024
    )
    assert len(plan) < 4 * 1024


@pytest.mark.parametrize("cuts_words", [True, False])
def test_batch_tokenizer_matches_whole_text_encoding(spark, cuts_words):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(spark))
    if not cuts_words:
        reference_tokenizer.normalizer = normalizers.Strip()
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x1c",
        "the",
        "s",
        "'",
        "'ll",
        "é",
        "7",
        ",",
        ".",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    tokenizer = BatchTokenizer(reference_tokenizer.to_str())
    actual = [
        token_ids.tolist()
        for _, batch_ids, counts in tokenizer.encode(pa.array(texts))
        for token_ids in np.split(batch_ids, np.cumsum(counts)[:-1])
    ]
    assert tokenizer.cuts_words == cuts_words
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequences_contain_exactly_the_document_tokens(spark):
    rng = random.Random(4)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(spark))
    rows = [
        (doc_id, generate_text(rng.randint(1, 50), doc_id)) for doc_id in range(300)
    ] + [
        (300, " a" * 63),
        (301, " a" * 64),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), capacity=64
    ).withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumn("offset", F.lit("stale")), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    assigned_rows = assigned_df.collect()
    assert preserves_extra_columns(assigned_rows)
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in assigned_rows
    )
    total_tokens = sum(row.length for row in assigned_rows)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and len(sequences) <= total_tokens / 64 + 15
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        assign_pieces_to_sequences(
            tokenize_and_split(make_documents_df(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(UsageError, match="length from 1 to 8"):
        assign_pieces_to_sequences(
            create_literal_df(
                spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]
            ),
            capacity=8,
        )
