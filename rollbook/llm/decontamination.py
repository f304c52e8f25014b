"""Detect benchmark contamination in a corpus to keep test data from leaking into training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    dense_rank_tuples,
)
from rollbook.llm.common.batches import CHUNK_BYTES, chunked_text_udf
from rollbook.llm.common.spans import let, merge_spans, total_length
from rollbook.llm.common.tables import (
    materialize_and_cleanup,
    text_digest,
    unique_column_name,
    with_struct_fields,
)
from rollbook.llm.common.words import ALPHANUMERIC, TokenizedTexts
from rollbook.llm.wu_manber import WuManber
from rollbook.plans.joins import skew_join, union_all

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HITS_TYPE = f"struct<n_words: bigint, words: {_SPANS_TYPE}, chars: {_SPANS_TYPE}, items: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_chars: int = 2**23,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``hit_spans``, the merged spans of those matches; ``item_ids``, the IDs of the matched
    items as sorted strings; and ``contaminated``. A null text has no words.
    Item IDs are deduplicated, and a null ID is treated as the empty string.

    Documents are searched map-side, without a shuffle. At most ``block_chars`` characters of the
    benchmark, plus one item, are held in memory and sent to tasks at a time. A larger benchmark
    requires one pass per block and a join, and produces the same result.
    """
    if window_words < 1:
        raise UsageError("window_words must be at least 1")
    searches = (
        _BenchmarkIndex(block, window_words).column()
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    )
    first = next(searches)
    second = next(searches, None)
    if second is None:
        return with_struct_fields(docs, let(first, _summarize_hits))

    digest_col = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "hits")
    block_hits = [
        materialize_and_cleanup(
            docs.select(text_digest().alias(digest_col), first.alias("hits"))
        )
    ]
    for search in chain([second], searches):
        block_hits.append(
            materialize_and_cleanup(
                docs.select(
                    text_digest().alias(digest_col), search.alias("hits")
                ).filter("size(hits.items) > 0")
            )
        )
    array_aggs = [
        F.flatten(F.collect_set(f"hits.{name}")).alias(name)
        for name in ("words", "chars", "items")
    ]
    hits_by_digest = (
        union_all(block_hits)
        .groupBy(digest_col)
        .agg(
            F.struct(F.max("hits.n_words").alias("n_words"), *array_aggs).alias(
                hits_col
            )
        )
    )
    joined = skew_join(
        docs.withColumn(digest_col, text_digest()), hits_by_digest, digest_col
    )
    return with_struct_fields(joined, _summarize_hits(F.col(hits_col))).drop(
        digest_col, hits_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Filter out documents flagged by ``find_contamination``, preserving the input columns."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("row.*")


def _summarize_hits(hits: Column) -> Column:
    return F.struct(
        hits["n_words"].alias("n_words"),
        total_length(merge_spans(hits["words"])).alias("n_hit"),
        merge_spans(hits["chars"]).alias("hit_spans"),
        F.sort_array(F.array_distinct(hits["items"])).alias("item_ids"),
        (F.size(hits["items"]) > 0).alias("contaminated"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield blocks of ``(item_id, text)`` pairs. Always yields at least one block."""
    items = benchmark.filter("text != ''").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text"
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(item_id) + len(text)
    yield block


class _WindowIndex:
    """An inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> None:
        window_ids, unique_indices = dense_rank_tuples(
            [symbols[starts + offset] for offset in range(length)]
        )
        self.patterns = WuManber(
            symbols, starts[unique_indices].astype(np.int32), length
        )
        postings = np.unique(window_ids << 32 | items)
        self.items = postings.astype(np.uint32)
        self.item_bounds = lengths_to_offsets(np.bincount(postings >> 32)).astype(
            np.int32
        )

    def search(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of matches and the matched (text, item) pairs, packed as ``text << 32 | item``."""
        starts, window_ids = self.patterns.search(symbols)
        text_ids = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + self.patterns.length <= bounds[text_ids + 1]
        text_ids, window_ids = np.divmod(
            np.unique(text_ids[in_bounds] << 32 | window_ids[in_bounds]), 2**32
        )
        offsets = self.item_bounds[window_ids]
        num_items = self.item_bounds[window_ids + 1] - offsets
        return (
            starts[in_bounds],
            np.repeat(text_ids, num_items) << 32
            | self.items[concat_ranges(offsets, num_items)],
        )


class _BenchmarkIndex:
    """A search index for one benchmark block. Words are dictionary-encoded, so there are no hash collisions."""

    def __init__(self, items: Sequence[tuple[str, str]], window_words: int) -> None:
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = TokenizedTexts.of(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC
        )
        encoded = words.spelled().dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()

        # The shortest pattern caps every Wu-Manber shift, so build separate tables for each length.
        self.windows = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            counts = words.counts[item_indices] - length + 1
            starts = concat_ranges(words.bounds[item_indices], counts)
            self.windows.append(
                _WindowIndex(
                    symbols,
                    starts,
                    item_indices[lengths_to_segment_ids(counts)],
                    length,
                )
            )

    def column(self) -> Column:
        # Arrow rehashes the vocabulary for every chunk, so chunks must be large enough to amortize the cost.
        return chunked_text_udf(
            self._search, _HITS_TYPE, max(CHUNK_BYTES, 2 * self.vocabulary.nbytes)
        )("text")

    def _search(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        symbols = (
            pc.index_in(words.spelled(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        match_lengths = np.zeros(len(symbols), np.int32)
        text_item_pairs = [np.zeros(0, np.int64)]
        for window_index in self.windows:
            starts, pairs = window_index.search(symbols, words.bounds)
            match_lengths[starts] = window_index.patterns.length
            text_item_pairs.append(pairs)

        text_ids, items = np.divmod(np.unique(np.concatenate(text_item_pairs)), 2**32)
        item_lists = to_list_array(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
            self.item_ids.take(items),
        )
        fields = [
            words.counts,
            *_merge_overlapping_matches(words, match_lengths),
            item_lists,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_words", "words", "chars", "items"]
        )


def _merge_overlapping_matches(
    words: TokenizedTexts, match_lengths: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Merge each text's overlapping matches into word and code point spans, given the longest match at each word."""
    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    is_span_start = starts >= np.concatenate([[0], max_ends])[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    bounds = np.searchsorted(starts, words.bounds)
    text_ids = lengths_to_segment_ids(np.diff(bounds))

    def build_spans(*endpoints: np.ndarray) -> pa.ListArray:
        return to_list_array(
            bounds,
            pa.StructArray.from_arrays(
                [pos.astype(np.int32) for pos in endpoints], ["start", "end"]
            ),
        )

    start_bytes = words.starts[starts]
    end_bytes = words.ends[ends - 1]
    return (
        build_spans(starts - words.bounds[text_ids], ends - words.bounds[text_ids]),
        build_spans(
            words.code_points_before(start_bytes, text_ids),
            words.code_points_before(end_bytes, text_ids),
        ),
    )
