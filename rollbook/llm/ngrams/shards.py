"""Executor-side functions that process individual corpus blocks and model shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.common.arrays import (
    lengths_to_offsets,
    dense_rank_tuples,
    segment_sums,
)
from rollbook.llm.common.batches import Batches, iter_group_batches
from rollbook.llm.common.storage import attempt_path
from rollbook.llm.ngrams.blocks import (
    extract_block_ngrams,
    cell,
    pack_integers,
    pack_ngrams,
    iter_row_batches,
    unpack_integers,
    unpack_ngrams,
    get_word_counts,
)
from rollbook.llm.ngrams.trie import (
    PROBABILITIES,
    Smoothing,
    Trie,
    compute_smoothing_stats,
)


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a trained model stored in a folder.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended.
    The lowest order is a unigram model with add-one smoothing, which gives out-of-vocabulary
    words a nonzero probability.

    Attributes:
        folder: Directory containing the vocabulary and tries.
        order: Maximum n-gram length.
        train_tokens: Total number of training tokens.
        train_words: Number of distinct training tokens.
        word_buckets: Number of vocabulary buckets.
        cuts: Shard boundaries, given as the first n-gram of every shard except the first.
        shards: File name of each shard's trie.
    """

    folder: str
    order: int
    train_tokens: int
    train_words: int
    word_buckets: int
    cuts: list[list[int]]
    shards: list[str]

    def by_shard(self, ngrams: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition sorted n-grams by shard, yielding ``(shard, slice)`` for each non-empty range."""

        def to_sort_keys(rows: np.ndarray) -> np.ndarray:
            return (
                np.ascontiguousarray(rows, ">u4")
                .reshape(-1, self.order)
                .view(f"S{4 * self.order}")
                .ravel()
            )

        offsets = [
            0,
            *np.searchsorted(to_sort_keys(ngrams.T), to_sort_keys(self.cuts)).tolist(),
            ngrams.shape[1],
        ]
        return (
            (shard, slice(begin, end))
            for shard, (begin, end) in enumerate(pairwise(offsets))
            if begin < end
        )


def sample_ngrams(places: list[str], rate: float, batches: Batches) -> Batches:
    """Sample each block's training n-grams at ``rate``. ``places`` names the column for each word position."""
    for block in iter_row_batches(batches):
        ngrams = extract_block_ngrams(block, len(places), training_only=True)
        rng = np.random.default_rng(block["block"][0].as_py())
        num_ngrams = ngrams.shape[1]
        sample_indices = rng.choice(
            num_ngrams, rng.binomial(num_ngrams, rate), replace=False
        )
        yield pa.record_batch(list(ngrams[:, sample_indices].astype(np.int64)), places)


def count_in_blocks(model: NgramModel, batches: Batches) -> Batches:
    """Emit the distinct training n-grams and their counts for each block and shard."""
    for block in iter_row_batches(batches):
        ngrams = extract_block_ngrams(block, model.order, training_only=True)
        ranks, unique_indices = dense_rank_tuples(ngrams)
        ngrams, counts = ngrams.take(unique_indices, axis=1), np.bincount(ranks).astype(
            np.uint32
        )
        if runs := [
            (shard, pack_ngrams(ngrams[:, run]), pack_integers(counts[run]))
            for shard, run in model.by_shard(ngrams)
        ]:
            shards, *packed = zip(*runs)
            yield pa.record_batch(
                [pa.array(shards, pa.int32()), *map(pa.array, packed)],
                ["shard", "ngrams", "counts"],
            )


def count_in_shards(model: NgramModel, schema: pa.Schema, batches: Batches) -> Batches:
    """Merge each shard's partial counts and compute its smoothing statistics."""
    for runs in iter_group_batches(batches, "shard"):
        shard = runs["shard"][0].as_py()
        # Lookups may hit a context whose successors are all in the next shard, so add that shard's first n-gram.
        boundary_ngram = (
            np.array(model.cuts[shard : shard + 1], np.uint32)
            .reshape(-1, model.order)
            .T
        )
        ngrams = np.hstack(
            [
                *(unpack_ngrams(run.as_py(), model.order) for run in runs["ngrams"]),
                boundary_ngram,
            ]
        )
        counts = np.concatenate(
            [
                *(unpack_integers(run.as_py()) for run in runs["counts"]),
                0 * boundary_ngram[0],
            ]
        )
        ranks, unique_indices = dense_rank_tuples(ngrams)
        ngrams = ngrams.take(unique_indices, axis=1)
        counts = np.bincount(ranks, counts).astype(np.int64)
        yield pa.record_batch(
            [
                [shard],
                [pack_ngrams(ngrams)],
                [pack_integers(counts)],
                [list(compute_smoothing_stats(ngrams, counts))],
            ],
            schema,
        )


def write_tries(model: NgramModel, smoothing: Smoothing, batches: Batches) -> Batches:
    """Build and save a trie from each shard's counts, and emit its file name."""
    for row in iter_row_batches(batches):
        ngrams = unpack_ngrams(row["ngrams"][0].as_py(), model.order)
        counts = unpack_integers(row["counts"][0].as_py(), np.int64)
        path = attempt_path(f"{model.folder}/tries", ".arrow")
        Trie.of(ngrams, counts, smoothing).save(path)
        yield pa.record_batch(
            {"shard": row["shard"], "name": [path.rpartition("/")[2]]}
        )


def ask(model: NgramModel, batches: Batches) -> Batches:
    """Emit a lookup request containing the distinct n-grams for each block and shard."""
    for block in iter_row_batches(batches):
        if model.shards:
            ngrams = extract_block_ngrams(block, model.order)
            ngrams = ngrams.take(dense_rank_tuples(ngrams)[1], axis=1)
            shards, packed = zip(
                *(
                    (shard, pack_ngrams(ngrams[:, run]))
                    for shard, run in model.by_shard(ngrams)
                )
            )
            block_ids = pa.repeat(block["block"][0], len(shards))
            yield pa.record_batch(
                {
                    "asker": block_ids,
                    "shard": pa.array(shards, pa.int32()),
                    "ngrams": pa.array(packed),
                }
            )


def answer(model: NgramModel, batches: Batches) -> Batches:
    """Look up the quantized probabilities for each request in its shard's trie."""
    current_shard, trie = None, None
    for batch in batches:
        codes = []
        for shard, request in zip(batch["shard"].to_pylist(), batch["ngrams"]):
            if shard != current_shard:
                current_shard = shard
                trie = Trie.open(f"{model.folder}/tries/{model.shards[shard]}")
            codes.append(
                pack_integers(trie.look_up(unpack_ngrams(request.as_py(), model.order)))
            )
        yield batch.select(["asker", "shard"]).append_column(
            "codes", pa.array(codes, pa.binary())
        )


def score_block(model: NgramModel, block: pa.Table, responses: pa.Table) -> pa.Table:
    """Score a block's documents using the responses to all of its lookup requests."""
    ngrams = extract_block_ngrams(block, model.order)
    offsets = lengths_to_offsets(cell(block, "lengths"))
    ranks = dense_rank_tuples(ngrams)[0]
    counts = get_word_counts(block, ngrams[0])

    def sum_log_probs() -> np.ndarray:
        log_probs = np.log10(probabilities)
        log_probs[offsets[:-1]] = 0
        return np.add.reduceat(log_probs, offsets[:-1])

    probabilities = (counts + 1) / (model.train_tokens + model.train_words + 1)
    base_scores = sum_log_probs()
    if len(responses):
        packed_codes = responses.sort_by("shard")["codes"]
        codes = np.hstack(
            [
                unpack_integers(packed.as_py(), np.uint8, 2 * (model.order - 1))
                for packed in packed_codes
            ]
        )
        for position, (masses, backoffs) in enumerate(
            codes.reshape(model.order - 1, 2, -1), start=1
        ):
            probabilities[position:] *= PROBABILITIES[backoffs[ranks[:-position]]]
            probabilities[position:] += PROBABILITIES[masses[ranks[:-position]]]
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "held_out": ~cell(block, "training"),
        "n_tokens": np.diff(offsets) - 1,
        "n_known": segment_sums(counts > 0, offsets),
        "base_score": base_scores,
        "score": sum_log_probs(),
    }
    return pa.table(columns)
