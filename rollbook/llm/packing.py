"""Pack documents into training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import UsageError
from rollbook.llm.bin_packing import plan_bins
from rollbook.llm.common.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from rollbook.llm.common.batches import Batches, iter_text_chunks
from rollbook.llm.common.tables import materialize_and_cleanup, unique_column_name
from rollbook.llm.tokens import BatchTokenizer, read_tokenizer
from rollbook.operators.numbering import with_serial_ids
from rollbook.sources.database import create_literal_df

SEQUENCE_TOKENS = 1024
END_ID = 2

# Larger batches contain more repeated words, which makes tokenization more efficient.
_BATCH_BYTES = 48 * 2**20


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, a zero-based
    ``piece`` index, ``start`` and ``length`` in tokens, and ``token_ids`` as little-endian unsigned
    32-bit integers. Every row is treated as a document, including duplicates and rows with a null id.
    Null or empty text produces only ``end_id``.
    """
    if capacity < 1:
        raise UsageError("capacity must be at least 1")
    texts_df = docs_df.select("doc_id", "text")
    split_batches = partial(
        _tokenize_and_split_batches,
        definition=read_tokenizer(docs_df.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    return texts_df.mapInArrow(
        split_batches,
        f"doc_id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, token_ids binary",
    )


def assign_pieces_to_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within the sequence. Both are zero-based, with no gaps.

    Packing is planned globally from a histogram of at most ``capacity`` distinct lengths (see
    ``rollbook.llm.bin_packing``). Pieces of equal length fill the planned slots in ``doc_id`` and
    ``piece`` order. They are numbered with a distributed sort, so common lengths do not cause skew.
    """
    spark = pieces_df.sparkSession
    row_id_col = unique_column_name(pieces_df, "row")
    pieces_df = materialize_and_cleanup(
        pieces_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise UsageError(f"every piece needs a length from 1 to {capacity}")

    sort_cols = ["length", "doc_id", "piece"]
    numbered_df = with_serial_ids(
        pieces_df.select(*sort_cols, row_id_col), "serial", [*sort_cols, row_id_col]
    )
    slot_schema = "length bigint, first bigint, last bigint, first_sequence bigint, each bigint, first_offset bigint"
    # The plan is safe to broadcast: it has only a few patterns per length, regardless of corpus size.
    slots_df = F.broadcast(
        create_literal_df(spark, slot_schema, _plan_slots(histogram, capacity))
    )
    assignments_df = (
        numbered_df.join(slots_df, "length")
        .filter("serial BETWEEN first AND last")
        .selectExpr(
            row_id_col,
            "first_sequence + (serial - first) div each AS sequence_id",
            "first_offset + (serial - first) % each * length AS offset",
        )
    )
    return pieces_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("token_ids", token_ids)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split_batches(
    batches: Batches, definition: str, capacity: int, end_id: int
) -> Batches:
    tokenizer = None
    for batch in iter_text_chunks(batches, _BATCH_BYTES):
        tokenizer = tokenizer or BatchTokenizer(definition)
        for rows, ids, token_counts in tokenizer.encode(batch["text"]):
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4")
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": batch["doc_id"][rows].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": to_binary_array(
                    lengths_to_offsets(lengths) * ids.itemsize, ids
                ),
            }
            yield pa.record_batch(columns)


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece serial ids and their target slots for each length in each packing pattern."""
    next_serial, serial = {}, 1
    for length, count in sorted(histogram.items()):
        next_serial[length] = serial
        serial += count

    sequence_id = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, pieces_per_bin in pattern:
            first_serial = next_serial[length]
            next_serial[length] += num_bins * pieces_per_bin
            yield length, first_serial, next_serial[
                length
            ] - 1, sequence_id, pieces_per_bin, offset
            offset += pieces_per_bin * length
        sequence_id += num_bins
