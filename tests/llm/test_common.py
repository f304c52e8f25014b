"""Tests for the array utilities and span expressions shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm.common.arrays import dense_rank_tuples
from rollbook.llm.common.batches import chunk_slices, iter_group_batches
from rollbook.llm.common.spans import matches, merge_spans, redact_spans, prefix_scan
from rollbook.llm.common.tables import limit_arrow_batch_size
from rollbook.llm.common.words import ALPHANUMERIC, TokenizedTexts
from rollbook.sources.database import create_literal_df
from tests.llm.corpus import alphanumeric_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb1 .\né😀", max_size=40)))
def test_tokens_match_regex_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [alphanumeric_words(text) for text in texts]
    tokens = [token.decode() for token in tokenized.spelled().to_pylist()]
    assert tokens == sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, tokenized.hashes())))
        == len(set(tokens))
        == len(set(tokenized.hashes()))
    )


@settings(deadline=None)
@given(
    st.integers(1, 4), st.lists(st.tuples(*[st.sampled_from([0, 1, 2**32 - 1])] * 4))
)
def test_tuples_are_ranked_in_sorted_order(width, rows):
    rows = [row[:width] for row in rows]
    ranks, unique_indices = dense_rank_tuples(
        np.array(rows, np.uint32).reshape(-1, width).T
    )
    assert [rows[index] for index in unique_indices] == sorted(set(rows))
    assert [rows[index] for index in unique_indices[ranks]] == rows


@settings(deadline=None)
@given(st.lists(st.integers(-2, 3), min_size=1).map(sorted), st.integers(1, 5))
def test_reassembles_groups_across_batches(keys, batch_size):
    groups = iter_group_batches(pa.table({"key": keys}).to_batches(batch_size), "key")
    assert [group["key"].to_pylist() for group in groups] == [
        [key] * keys.count(key) for key in sorted(set(keys))
    ]


def test_chunks_cover_all_rows_and_exceed_size_limit_by_at_most_one_text():
    texts = pa.array(
        ["x" * size for size in (10, 9_000, 0, 700, 700, 700, 50)] + [None]
    )
    chunks = [texts[row_slice].to_pylist() for row_slice in chunk_slices(texts, 1_000)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[:-1])) <= 1_000 for chunk in chunks)


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_literal_df(
        spark, "numbers array<int>", [(numbers,) for numbers in arrays]
    )
    assert [row[0] for row in df.select(prefix_scan(F.col("numbers"))).collect()] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_spans_use_code_point_offsets_and_merge_when_overlapping_or_adjacent(spark):
    input_spans = [
        {"start": start, "end": end}
        for start, end in [(7, 8), (0, 1), (3, 6), (4, 5), (6, 7)]
    ]
    df = create_literal_df(
        spark,
        "text string, spans array<struct<start: int, end: int>>",
        [("😀﻿b12é345", input_spans)],
    )
    text, spans = F.col("text"), F.col("spans")
    matched, merged, redacted = df.select(
        matches(text, "[0-9]+"), merge_spans(spans), redact_spans(text, spans, "_")
    ).first()
    assert list(map(tuple, matched)) == [
        (3, 5, "12", "😀﻿b", "é"),
        (6, 9, "345", "é", ""),
    ]
    assert list(map(tuple, merged)) == [(0, 1), (3, 8)]
    assert redacted == "_﻿b_5"


def test_arrow_batch_size_limit_applies_only_inside_context(spark):
    def get_max_batch_bytes():
        df = spark.range(500, numPartitions=1).selectExpr(
            "rpad(string(id), 10000, 'x') AS text"
        )
        sizes = df.mapInArrow(
            lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
            "size bigint",
        )
        return max(row.size for row in sizes.collect())

    with limit_arrow_batch_size(spark, megabytes=1):
        assert get_max_batch_bytes() < 1_100_000
    assert get_max_batch_bytes() >= 5_000_000
