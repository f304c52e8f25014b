"""Block representation of the corpus as word ids, and compact encodings for shuffling those ids.

One row per token would be many times larger than the text. A block stores a few million tokens
in a single row, and only its distinct words are joined with the vocabulary.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common.arrays import to_list_array, lengths_to_offsets, concat_ranges
from rollbook.llm.common.batches import Batches, iter_text_chunks
from rollbook.llm.common.tables import materialize_and_cleanup
from rollbook.llm.common.words import NOT_WHITESPACE, TokenizedTexts

# Each document is wrapped in start and end tokens. The start token is never predicted, so it has an
# id but no count. The end token is counted like a word, using a string that cannot collide with one.
UNKNOWN_ID, START_ID = 0, 1
SPECIAL_TOKENS = (b" ", b"\n")

# Tabs never occur in words or special tokens.
_SEPARATOR = b"\t"


def build_word_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Materialize blocks whose ``tokens`` index a block-local ``words`` dictionary, with training ``counts`` per word."""
    texts = docs.select(
        "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("training")
    )
    schema = f"{_document_schema(texts.dtypes[0][1])}, words binary, counts binary, n_words bigint"
    blocks = texts.mapInArrow(
        partial(_tokenize_blocks, block_bytes=block_bytes), schema
    )
    return materialize_and_cleanup(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def get_word_counts(
    block: pa.RecordBatch | pa.Table, word_ids: np.ndarray
) -> np.ndarray:
    """Return the training count for each word id. All ids must occur in the block."""
    step_indices = np.searchsorted(cell(block, "step_ids"), word_ids, "right")
    return np.concatenate([[0], cell(block, "step_counts")])[step_indices]


def extract_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int, training_only: bool = False
) -> np.ndarray:
    """Return the n-gram starting at each token in a block, zero-padded past the end of its document."""
    word_ids = unpack_integers(block["tokens"][0].as_py())
    lengths = cell(block, "lengths")
    if training_only:
        is_training = cell(block, "training")
        word_ids = word_ids[np.repeat(is_training, lengths)]
        lengths = lengths[is_training]
    ngrams = np.zeros((order, len(word_ids)), np.uint32)
    ngrams[0] = word_ids
    for position in range(1, order):
        ngrams[position, :-1] = ngrams[position - 1, 1:]
        ngrams[position, np.cumsum(lengths) - 1] = 0
    return ngrams


def cell(row: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Return a single row's list column value as a NumPy array."""
    return row[column][0].values.to_numpy(zero_copy_only=False)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap values in a single-row list column. Inverse of ``cell``."""
    return to_list_array(np.array([0, len(values)]), values)


def iter_row_batches(batches: Batches) -> Batches:
    """Yield each row as a single-row batch."""
    return (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    )


def pack_words(offsets: np.ndarray, words: pa.BinaryArray) -> pa.BinaryArray:
    """Join the words between consecutive offsets into one binary value to avoid per-word overhead in Spark."""
    return pc.binary_join(to_list_array(offsets, words), _SEPARATOR)


def unpack_words(packed: pa.BinaryArray) -> pa.ListArray:
    """Split the output of ``pack_words`` into words. An empty list round-trips as one empty word."""
    return pc.split_pattern(packed, _SEPARATOR)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers by splitting them into byte planes and encoding each plane separately."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.shape[-1], values.itemsize)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    flush = partial(stream.flush, zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return (
        b"".join(
            stream.compress(plane.copy()) + flush() for row in planes for plane in row.T
        )
        + stream.flush()
    )


def unpack_integers(
    packed: bytes, dtype: type = np.uint32, rows: int | None = None
) -> np.ndarray:
    """Decompress the output of ``pack_integers`` into a flat array, or a 2D array if ``rows`` is given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        rows or 1, np.dtype(dtype).itemsize, -1
    )
    values = np.stack(list(planes.swapaxes(0, 1)), axis=-1).view(dtype)
    return values.reshape(rows, -1) if rows else values.ravel()


def pack_ngrams(ngrams: np.ndarray) -> bytes:
    """Compress sorted n-grams, delta-encoding each word id whose prefix matches the previous n-gram's."""
    deltas = ngrams.copy()
    same_prefix = np.ones(ngrams.shape[1] - 1, bool)
    for word_ids, delta in zip(ngrams, deltas):
        delta[1:] -= word_ids[:-1] * same_prefix
        same_prefix &= delta[1:] == 0
    return pack_integers(deltas)


def unpack_ngrams(packed: bytes, order: int) -> np.ndarray:
    """Decompress the output of ``pack_ngrams``."""
    ngrams = unpack_integers(packed, rows=order)
    new_prefix = np.zeros(ngrams.shape[1], bool)
    for deltas in ngrams:
        running_sums = np.cumsum(deltas)
        word_ids = running_sums - np.maximum.accumulate(
            (running_sums - deltas) * new_prefix
        )
        new_prefix |= deltas != 0
        deltas[:] = word_ids
    return ngrams


def _document_schema(id_type: str) -> str:
    return f"doc_ids array<{id_type}>, training array<boolean>, lengths array<bigint>, tokens binary"


def _tokenize_blocks(batches: Batches, block_bytes: int) -> Batches:
    for block in iter_text_chunks(batches, block_bytes):
        token_arrays = [pa.array(SPECIAL_TOKENS)]
        token_counts = []
        for chunk in iter_text_chunks([block]):
            tokenized = TokenizedTexts.of(chunk["text"], NOT_WHITESPACE)
            token_arrays.append(tokenized.spelled())
            token_counts.append(tokenized.counts)
        encoded = pa.concat_arrays(token_arrays).dictionary_encode()
        lengths = np.concatenate(token_counts) + 2

        offsets = lengths_to_offsets(lengths)
        local_ids = np.zeros(offsets[-1], np.uint32)
        local_ids[offsets[1:] - 1] = 1
        local_ids[concat_ranges(offsets[:-1] + 1, lengths - 2)] = (
            encoded.indices.to_numpy()[2:]
        )
        training_mask = np.repeat(
            block["training"].to_numpy(zero_copy_only=False), lengths
        ) & (local_ids != 0)
        n_words = len(encoded.dictionary)
        columns = {
            "doc_ids": to_single_row_list(block["doc_id"]),
            "training": to_single_row_list(block["training"]),
            "lengths": to_single_row_list(lengths),
            "tokens": [pack_integers(local_ids)],
            "words": [
                zstandard.compress(
                    pack_words(np.array([0, n_words]), encoded.dictionary)[0].as_py(), 1
                )
            ],
            "counts": [
                pack_integers(
                    np.bincount(local_ids[training_mask], minlength=n_words).astype(
                        np.uint32
                    )
                )
            ],
            "n_words": [n_words],
        }
        yield pa.record_batch(columns)
