"""Train the n-gram model on a full corpus and score documents with it.

The model is unpruned, so it is about as large as the corpus and is never loaded on a single machine.
Its sorted n-grams are range-partitioned into shards of roughly equal size, each stored as a trie file.
A shard boundary may split the successors of a word or phrase, so frequent contexts do not cause skew.
To score, each block sends its distinct n-grams to the matching shards and receives their quantized
probabilities.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.errors import UsageError
from rollbook.llm.common.tables import eager_shuffle_cleanup, materialize_and_cleanup
from rollbook.llm.ngrams.blocks import build_word_blocks
from rollbook.llm.ngrams.shards import (
    NgramModel,
    answer,
    ask,
    count_in_blocks,
    count_in_shards,
    sample_ngrams,
    score_block,
    write_tries,
)
from rollbook.llm.ngrams.trie import SMOOTHING_STATS_TYPE, Smoothing
from rollbook.llm.ngrams.vocabulary import (
    bucket_count,
    count_words,
    encode_blocks,
    word_id,
)
from rollbook.operators.numbering import with_serial_ids
from rollbook.plans.lineage import release, new_scratch_path
from rollbook.sources import files
from rollbook.sources.database import Folder

_SAMPLES_PER_SHARD = 100


@dataclass(frozen=True)
class TaskSizes:
    """Target sizes for the data a task holds in memory. These do not affect scores.

    The defaults need about 300 MB per task. Increase them as the corpus grows, as far as memory
    allows, because every block shuffles one row to every shard and every bucket.

    Attributes:
        block_bytes: Bytes of text per block.
        shard_tokens: Number of training tokens whose n-grams make up a shard.
        bucket_words: Number of words sent to one vocabulary bucket, summed over all blocks.
    """

    block_bytes: int = 2**24
    shard_tokens: int = 2_000_000
    bucket_words: int = 500_000


def fit_model(
    docs: DataFrame,
    folder: Folder | None = None,
    order: int = 3,
    sizes: TaskSizes = TaskSizes(),
) -> NgramModel:
    """Fit a model on all rows, including duplicates. Pass a new ``folder`` to persist it beyond the application."""
    model, blocks = _train(docs, F.lit(True), folder, order, sizes)
    release(blocks)
    return model


def load_model(spark: SparkSession, folder: Folder) -> NgramModel:
    """Load a fitted model from a folder."""
    folder = files.qualify_path(spark, os.fspath(folder))
    return NgramModel(
        **json.loads(files.read_text(spark, f"{folder}/model.json"))
        | {"folder": folder}
    )


def score_documents(
    docs: DataFrame, model: NgramModel, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Score every row of ``docs``, including duplicates and rows with null ids. Null text is treated as empty.

    Returns only ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability of the text) and ``base_score`` (log10 probability under the unigram model alone).
    """
    word_blocks = build_word_blocks(docs, F.lit(False), sizes.block_bytes)
    blocks = encode_blocks(
        word_blocks,
        docs.sparkSession.read.parquet(f"{model.folder}/vocabulary"),
        model.word_buckets,
    )
    release(word_blocks)
    return _score_blocks(model, blocks).drop("held_out")


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: Folder | None = None,
    order: int = 3,
    sizes: TaskSizes = TaskSizes(),
) -> tuple[NgramModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true and score all rows, reading the corpus once.

    The scores have the columns of ``score_documents`` plus ``held_out``. With no training rows, all scores are 0.
    """
    model, blocks = _train(docs, is_training, folder, order, sizes)
    return model, _score_blocks(model, blocks)


def _train(
    docs: DataFrame,
    is_training: Column,
    folder: Folder | None,
    order: int,
    sizes: TaskSizes,
) -> tuple[NgramModel, DataFrame]:
    if order < 2:
        raise UsageError("order must be at least 2")
    spark = docs.sparkSession
    folder = files.qualify_path(
        spark, new_scratch_path(spark) if folder is None else os.fspath(folder)
    )
    word_blocks = build_word_blocks(docs, is_training, sizes.block_bytes)
    num_buckets = bucket_count(word_blocks, sizes.bucket_words)
    with eager_shuffle_cleanup(spark):
        count_words(word_blocks, num_buckets).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    vocab_stats = vocabulary.selectExpr(
        "sum(n_tokens)", "sum(n_words)", "max(n_words)"
    ).first()
    num_tokens, vocab_size, max_bucket_size = (stat or 0 for stat in vocab_stats)
    if word_id(max_bucket_size, 0, num_buckets) > 2**32:
        raise UsageError(f"{vocab_size} distinct words do not fit ids of 32 bits")
    blocks = encode_blocks(word_blocks, vocabulary, num_buckets)
    release(word_blocks)

    model = NgramModel(
        folder,
        order,
        num_tokens,
        vocab_size,
        num_buckets,
        _sample_shard_boundaries(blocks, order, sizes.shard_tokens),
        shards=[],
    )
    partial_counts = blocks.mapInArrow(
        partial(count_in_blocks, model), "shard int, ngrams binary, counts binary"
    )
    schema = StructType.fromDDL(
        f"shard int, ngrams binary, counts binary, tallies array<{SMOOTHING_STATS_TYPE}>"
    )
    merge_counts = partial(count_in_shards, model, to_arrow_schema(schema))
    shard_counts = materialize_and_cleanup(
        partial_counts.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_counts, schema)
    )

    # This collects only a few numbers per shard to the driver, comparable to range partition boundaries.
    smoothing = Smoothing.of(shard_counts.select(F.inline("tallies")).collect())
    trie_files = shard_counts.drop("tallies").mapInArrow(
        partial(write_tries, model, smoothing), "shard int, name string"
    )
    model = replace(model, shards=[name for _, name in sorted(trie_files.collect())])
    files.create_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    release(shard_counts)
    return model, blocks


def _sample_shard_boundaries(
    blocks: DataFrame, order: int, shard_tokens: int
) -> list[list[int]]:
    """Estimate evenly spaced shard boundaries from a sorted sample of the training n-grams."""
    samples_per_shard = min(_SAMPLES_PER_SHARD, shard_tokens)

    word_cols = [f"word_{position}" for position in range(order)]
    sampler = partial(sample_ngrams, word_cols, samples_per_shard / shard_tokens)
    samples = materialize_and_cleanup(
        blocks.mapInArrow(
            sampler, ", ".join(f"{column} bigint" for column in word_cols)
        ).distinct()
    )
    boundaries = with_serial_ids(samples, "serial", word_cols).where(
        f"serial > 1 AND serial % {samples_per_shard} = 0"
    )
    return sorted(list(boundary) for boundary in boundaries.select(word_cols).collect())


def _score_blocks(model: NgramModel, blocks: DataFrame) -> DataFrame:
    requests = blocks.mapInArrow(
        partial(ask, model), "asker bigint, shard int, ngrams binary"
    )
    # Any task can memory-map any trie, so Spark can split a hot shard's lookup requests across tasks.
    rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses = rebalanced.mapInArrow(
        partial(answer, model), "asker bigint, shard int, codes binary"
    )
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"

    def score_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return score_block(model, block, block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_cogroup, schema)
    )
