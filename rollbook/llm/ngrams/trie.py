"""One model shard: a trie over a range of n-grams, using the layout of Pibiri and Venturini (2017).

Level k holds the k-grams in sorted order. A node's word is stored relative to its context, as the
word id plus the last value before that context's successors, which makes each level a single
monotonic sequence. The pointers from nodes to their successors are also monotonic, so both are
Elias-Fano encoded.

Probabilities are smoothed by interpolated absolute discounting (Ney, Essen and Kneser, 1994):

    P(word | context) = mass(context, word) + backoff(context) * P(word | shorter context)

Each node stores its probability mass and backoff weight, quantized to one byte each. N-grams are
passed sorted and deduplicated, as an array with one row per word position. Id 0 denotes a missing
or unknown word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.common.arrays import to_list_array, lengths_to_offsets, is_run_start
from rollbook.llm.common.storage import create_file, open_file
from rollbook.llm.ngrams.elias_fano import EliasFano

# Codes 0 to 254 map to probabilities from 1 down to 10^-16, with the finest resolution near 1. Code 255 maps to 0.
_DECADES, _ZERO_CODE = 16, 255
PROBABILITIES = np.append(10 ** (-_DECADES * np.linspace(0, 1, _ZERO_CODE) ** 2), 0)

# Fallback for levels with too few n-grams to estimate a discount.
_DEFAULT_DISCOUNT = 0.75


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the code of the nearest entry in ``PROBABILITIES``."""
    scaled_neg_log = np.clip(-np.log10(probabilities) / _DECADES, 0, 1)
    return np.rint(np.sqrt(scaled_neg_log) * (_ZERO_CODE - 1)).astype(np.uint8)


class _Prefixes(NamedTuple):
    """The distinct prefixes of one length, each with its first n-gram index, last word and parent prefix."""

    firsts: np.ndarray
    words: np.ndarray
    parents: np.ndarray
    of_ngram: np.ndarray


def _iter_prefixes(ngrams: np.ndarray) -> Iterator[_Prefixes]:
    is_new_prefix = np.zeros(ngrams.shape[1], bool)
    prefix_ids = np.zeros(ngrams.shape[1], np.int32)
    for words in ngrams:
        is_new_prefix |= is_run_start(words)
        starts = np.flatnonzero(is_new_prefix)
        parents = prefix_ids[starts]
        prefix_ids = np.cumsum(is_new_prefix, dtype=np.int32) - 1
        yield _Prefixes(starts, words[starts], parents, prefix_ids)


def compute_smoothing_stats(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Yield the smoothing statistics for each level of one shard.

    Only the first and last node of a level can span shards, so these boundary nodes are listed in
    ``edges``. For the interior nodes, the statistics record how many occur ``once`` and ``twice``,
    and how many are ``siblings`` of each boundary node.
    """
    for length, level in enumerate(_iter_prefixes(ngrams), start=1):
        prefix_counts, is_interior = (
            np.add.reduceat(counts, level.firsts),
            level.words != 0,
        )
        is_interior[[0, -1]] = False
        singletons, doubletons = (
            int(np.count_nonzero(prefix_counts[is_interior] == count))
            for count in (1, 2)
        )
        boundary_nodes = []
        for node in {0, len(prefix_counts) - 1}:
            is_sibling = is_interior & (level.parents == level.parents[node])
            is_interior &= ~is_sibling
            if level.words[node]:
                prefix = ngrams[:length, level.firsts[node]].tolist()
                boundary_nodes.append(
                    {
                        "prefix": prefix,
                        "seen": int(prefix_counts[node]),
                        "siblings": int(is_sibling.sum()),
                    }
                )
        yield {
            "length": length,
            "once": singletons,
            "twice": doubletons,
            "edges": boundary_nodes,
        }


SMOOTHING_STATS_TYPE = (
    "struct<length: int, once: bigint, twice: bigint,"
    " edges: array<struct<prefix: array<bigint>, seen: bigint, siblings: bigint>>>"
)


@dataclass(frozen=True)
class Smoothing:
    """The discount per n-gram length, plus global occurrence and successor counts for shard boundary nodes."""

    discounts: dict[int, float]
    seen: dict[tuple, int]
    successors: dict[tuple, int]

    @classmethod
    def of(cls, shard_stats: Iterable) -> Smoothing:
        """Merge the statistics of all shards, making the model independent of the shard boundaries."""
        prefix_counts = Counter()
        successor_counts = Counter()
        counts_of_counts = Counter()
        lengths = set()
        for level in shard_stats:
            lengths.add(level["length"])
            counts_of_counts.update(
                {
                    (level["length"], 1): level["once"],
                    (level["length"], 2): level["twice"],
                }
            )
            for boundary_node in level["edges"]:
                prefix_counts[tuple(boundary_node["prefix"])] += boundary_node["seen"]
                successor_counts[tuple(boundary_node["prefix"][:-1])] += boundary_node[
                    "siblings"
                ]
        successor_counts.update(prefix[:-1] for prefix in prefix_counts)
        counts_of_counts.update(
            (len(prefix), count) for prefix, count in prefix_counts.items()
        )

        def estimate_discount(singletons: int, doubletons: int) -> float:
            return (
                singletons / (singletons + 2 * doubletons)
                if singletons and doubletons
                else _DEFAULT_DISCOUNT
            )

        return cls(
            {
                length: estimate_discount(
                    counts_of_counts[length, 1], counts_of_counts[length, 2]
                )
                for length in lengths
            },
            prefix_counts,
            successor_counts,
        )


class _TrieLevel(NamedTuple):
    """The n-grams of one length. ``pointers`` and ``backoffs`` have an entry for each node of the parent level."""

    pointers: EliasFano
    words: EliasFano
    backoffs: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class Trie:
    """The trie levels of one shard, starting with unigrams."""

    levels: list[_TrieLevel]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, smoothing: Smoothing) -> Trie:
        """Build a trie from n-grams and their counts."""
        levels = []
        # For each prefix of the parent level: its first n-gram index, its count, and whether it is a node.
        context_starts = np.zeros(1, int)
        context_counts = counts.sum(keepdims=True)
        is_context = np.ones(1, bool)
        for length, level in enumerate(_iter_prefixes(ngrams), start=1):
            prefix_counts = np.add.reduceat(counts, level.firsts)
            is_node = level.words != 0
            parents = level.parents[is_node]
            words = level.words[is_node].astype(np.int64)
            successor_counts = np.bincount(parents, minlength=len(is_context))
            pointers = EliasFano.of(lengths_to_offsets(successor_counts[is_context]))
            for boundary in (0, -1):
                prefix_counts[boundary] = smoothing.seen.get(
                    tuple(ngrams[:length, level.firsts[boundary]].tolist()), 1
                )
                successor_counts[boundary] = smoothing.successors.get(
                    tuple(ngrams[: length - 1, context_starts[boundary]].tolist()), 0
                )

            discount = smoothing.discounts[length]
            backoffs = quantize(
                np.where(
                    successor_counts > 0,
                    discount * successor_counts / context_counts,
                    1,
                )[is_context]
            )
            masses = quantize(
                (prefix_counts[is_node] - discount) / context_counts[parents]
            )
            words -= np.roll(words, 1) * ~is_run_start(parents)
            levels.append(
                _TrieLevel(
                    pointers, EliasFano.of(lengths_to_offsets(words)), backoffs, masses
                )
            )
            context_starts = level.firsts
            context_counts = prefix_counts
            is_context = is_node
        return cls(levels)

    def save(self, path: str) -> None:
        """Write the trie to an Arrow file with one record batch per level."""
        batches = []
        for level in self.levels:
            arrays = [*level.pointers, *level.words, level.backoffs, level.masses]
            names = [
                f"{sequence}_{field}"
                for sequence in ("pointers", "words")
                for field in EliasFano._fields
            ]
            columns = [
                to_list_array(np.array([0, len(array)]), array) for array in arrays
            ]
            batches.append(pa.record_batch(columns, [*names, "backoffs", "masses"]))
        with create_file(path) as file, pa.ipc.new_file(
            file, batches[0].schema
        ) as writer:
            writer.write_table(pa.Table.from_batches(batches))

    @classmethod
    def open(cls, path: str) -> Trie:
        """Memory-map a saved trie, or read it into memory if the storage does not support mapping."""
        levels, num_fields = [], len(EliasFano._fields)
        with open_file(path, mapped=True) as file:
            for batch in pa.ipc.open_file(file).read_all().to_batches():
                arrays = [column.values.to_numpy() for column in batch.columns]
                levels.append(
                    _TrieLevel(
                        EliasFano(*arrays[:num_fields]),
                        EliasFano(*arrays[num_fields:-2]),
                        *arrays[-2:],
                    )
                )
        return cls(levels)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the quantized mass and backoff weight for each word of each n-gram, given its context.

        The axes are word position (starting at the second word), mass or backoff weight, and n-gram.
        An unseen word has zero mass, and an unseen context has backoff weight 1.
        """
        codes, contexts = [], np.zeros(1, int)
        for level, queries in zip(self.levels, _iter_prefixes(ngrams)):
            known_indices = np.flatnonzero(contexts >= 0)
            bases, ends = np.zeros((2, len(contexts)), int)
            bases[known_indices] = level.words.at(
                level.pointers.at(contexts[known_indices])
            )
            ends[known_indices] = level.pointers.at(contexts[known_indices] + 1)
            backoffs = np.zeros(len(contexts), np.uint8)
            backoffs[known_indices] = level.backoffs[contexts[known_indices]]

            candidates = np.flatnonzero(
                (contexts[queries.parents] >= 0) & (queries.words != 0)
            )
            parents = queries.parents[candidates]
            # Subtract 1 because the word sequence has a leading 0 that is not a node.
            nodes = level.words.find(bases[parents] + queries.words[candidates]) - 1
            is_match = (nodes >= 0) & (nodes < ends[parents])
            contexts = np.full(len(queries.words), -1)
            masses = np.full(len(queries.words), _ZERO_CODE, np.uint8)
            contexts[candidates[is_match]], masses[candidates[is_match]] = (
                nodes[is_match],
                level.masses[nodes[is_match]],
            )
            codes.append(
                [masses[queries.of_ngram], backoffs[queries.parents][queries.of_ngram]]
            )
        return np.array(codes[1:])
