"""Count corpus words and assign ids, using hash buckets so the vocabulary need not fit on one machine.

Each block sends one row per bucket, containing all of its words that hash to that bucket, and gets
their ids back in one row. A frequent word is therefore shuffled only once per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from rollbook.llm.common.arrays import to_binary_array, is_run_start
from rollbook.llm.common.batches import Batches
from rollbook.llm.common.tables import materialize_and_cleanup
from rollbook.llm.common.words import NOT_WHITESPACE, TokenizedTexts
from rollbook.llm.ngrams.blocks import (
    SPECIAL_TOKENS,
    START_ID,
    UNKNOWN_ID,
    to_single_row_list,
    pack_integers,
    pack_words,
    iter_row_batches,
    unpack_integers,
    unpack_words,
)


def bucket_count(blocks_df: DataFrame, words_per_bucket: int) -> int:
    """Return the number of buckets needed for each to receive about ``words_per_bucket`` words."""
    return blocks_df.selectExpr(
        f"coalesce(sum(n_words), 0) div {words_per_bucket} + 1"
    ).first()[0]


def count_words(blocks_df: DataFrame, buckets: int) -> DataFrame:
    """Count the training words in each ``bucket``, returning ``words`` sorted by descending ``counts``.

    Each row also includes the bucket's ``n_words`` and ``n_tokens``.
    """
    schema = "bucket int, words binary, counts binary, n_words bigint, n_tokens bigint"
    return (
        _partition_words_by_bucket(blocks_df, buckets)
        .select("home", "words", "counts")
        .groupBy("home")
        .applyInArrow(_count_bucket, schema)
    )


def word_id(rank: np.ndarray | int, bucket_id: int, buckets: int) -> np.ndarray | int:
    """Return the id of the word at ``rank`` in a bucket. Buckets are interleaved, so frequent words get small ids."""
    return rank * buckets + bucket_id + START_ID + 1


def encode_blocks(
    blocks_df: DataFrame, vocabulary_df: DataFrame, buckets: int
) -> DataFrame:
    """Encode each block's ``tokens`` as vocabulary ids and materialize the result.

    Word counts are run-length encoded: each entry of ``step_ids`` starts a range of ids whose count
    is the corresponding entry of ``step_counts``.
    """

    def lookup_ids(uses: pa.Table, bucket_vocab: pa.Table) -> pa.Table:
        return _lookup_word_ids(uses, bucket_vocab, buckets)

    cogrouped = (
        _partition_words_by_bucket(blocks_df, buckets)
        .drop("counts")
        .groupBy("home")
        .cogroup(vocabulary_df.groupBy("bucket"))
    )
    word_ids_df = cogrouped.applyInArrow(
        lookup_ids, "used_in bigint, codes binary, ids binary, counts binary"
    )
    tokens_df = blocks_df.drop("words", "counts", "n_words")
    schema = (
        f"{tokens_df.schema.toDDL()}, step_ids array<bigint>, step_counts array<bigint>"
    )
    return materialize_and_cleanup(
        tokens_df.groupBy("block")
        .cogroup(word_ids_df.groupBy("used_in"))
        .applyInArrow(_replace_codes_with_ids, schema)
    )


def _partition_words_by_bucket(blocks_df: DataFrame, buckets: int) -> DataFrame:
    """Return one row per block and bucket (``home``), with its ``words`` and block-local ``codes`` and ``counts``."""
    schema = "home int, used_in bigint, words binary, codes binary, counts binary"
    return blocks_df.select("block", "words", "counts").mapInArrow(
        partial(_bucket_block_words, buckets), schema
    )


def _bucket_block_words(buckets: int, batches: Batches) -> Batches:
    for block in iter_row_batches(batches):
        packed_words = pa.array([zstandard.decompress(block["words"][0].as_py())])
        # Special tokens are stored as whitespace, so tokenization skips them. Padding assigns them to bucket 0.
        bucket_ids = np.pad(
            TokenizedTexts.of(packed_words, NOT_WHITESPACE, lower_case=False).hashes()
            % buckets,
            (len(SPECIAL_TOKENS), 0),
        )
        codes = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts = np.flatnonzero(is_run_start(bucket_ids[codes]))
        offsets = np.append(starts, len(codes))
        columns = {
            "home": bucket_ids[codes[starts]].astype(np.int32),
            "used_in": pa.repeat(block["block"][0], len(starts)),
            "words": pack_words(offsets, unpack_words(packed_words).values.take(codes)),
            "codes": _encode_segments(offsets, codes.astype(np.uint32)),
            "counts": _encode_segments(
                offsets, unpack_integers(block["counts"][0].as_py())[codes]
            ),
        }
        yield pa.record_batch(columns)


def _count_bucket(uses: pa.Table) -> pa.Table:
    encoded = unpack_words(uses["words"].combine_chunks()).values.dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), _decode_segments(uses["counts"], np.uint32)
    ).astype(np.int64)
    order = np.argsort(-counts)[: np.count_nonzero(counts)]
    columns = {
        "bucket": uses["home"][:1],
        "words": pack_words(np.array([0, len(order)]), encoded.dictionary.take(order)),
        "counts": [counts[order].tobytes()],
        "n_words": [len(order)],
        "n_tokens": [counts.sum()],
    }
    return pa.table(columns)


def _lookup_word_ids(uses: pa.Table, bucket_vocab: pa.Table, buckets: int) -> pa.Table:
    query_words, vocab_words = (
        unpack_words(table["words"].combine_chunks()) for table in (uses, bucket_vocab)
    )
    ranks = (
        pc.index_in(query_words.values, vocab_words.values)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    bucket_id = (bucket_vocab["bucket"] if len(bucket_vocab) else uses["home"])[
        0
    ].as_py()
    ids = np.where(ranks < 0, UNKNOWN_ID, word_id(ranks, bucket_id, buckets)).astype(
        np.uint32
    )
    counts = np.append(_decode_segments(bucket_vocab["counts"], np.int64), 0)[ranks]
    offsets = query_words.offsets.to_numpy()
    result = uses.select(["used_in", "codes"])
    return result.append_column("ids", _encode_segments(offsets, ids)).append_column(
        "counts", _encode_segments(offsets, counts)
    )


def _replace_codes_with_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    word_ids = _decode_segments(answers["ids"], np.uint32)
    counts = _decode_segments(answers["counts"], np.int64)
    ids_by_code = np.empty_like(word_ids)
    ids_by_code[_decode_segments(answers["codes"], np.uint32)] = word_ids
    ids_by_code[0] = START_ID
    order = np.argsort(word_ids)[np.count_nonzero(word_ids == UNKNOWN_ID) :]
    run_starts = order[is_run_start(counts[order])]
    tokens = pack_integers(ids_by_code[unpack_integers(block["tokens"][0].as_py())])
    return (
        block.set_column(
            block.column_names.index("tokens"), "tokens", pa.array([tokens])
        )
        .append_column(
            "step_ids", to_single_row_list(word_ids[run_starts].astype(np.int64))
        )
        .append_column("step_counts", to_single_row_list(counts[run_starts]))
    )


def _encode_segments(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment of ``values`` between consecutive offsets as one binary value."""
    return to_binary_array(offsets * values.itemsize, values)


def _decode_segments(segments: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize binary segments into one concatenated array."""
    return np.frombuffer(b"".join(segments.to_pylist()), dtype)
