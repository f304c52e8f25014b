"""Build multisets of word shingles from texts and compute their exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rollbook.llm.bagminhash import Bags
from rollbook.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    factorize,
    lengths_to_segment_ids,
    concat_ranges,
    salt_hashes,
)
from rollbook.llm.common.batches import run_slices
from rollbook.llm.common.words import ALPHANUMERIC, TokenizedTexts

_SHINGLES_PER_PRODUCT = 4_096


def build_shingle_multisets(texts: pa.Array, width: int) -> Bags:
    """Return each text's shingles of ``width`` words, weighted by frequency. A shorter text yields one shingle."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    # Zero-pad each text so that a short one still fills a shingle.
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset - width]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_ids = lengths_to_segment_ids(counts)
    shingles = mix64(rolling_hashes[concat_ranges(text_starts, counts)])
    codes, unique_indices = factorize(salt_hashes(shingles, text_ids))
    return Bags(
        len(texts),
        text_ids[unique_indices],
        shingles[unique_indices],
        np.bincount(codes),
    )


def pairwise_jaccard(bags: Bags) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix for a small number of bags, with 1 on the diagonal.

    Numbering the occurrences of each element converts the multisets into sets with the same
    intersection sizes, which are then computed by blockwise products of the incidence matrix.
    """
    element_indices = lengths_to_segment_ids(bags.weights)
    bag_ids = bags.owners[element_indices]
    occurrence_ids, _ = factorize(
        salt_hashes(bags.elements[element_indices], concat_ranges(0, bags.weights))
    )
    sizes = np.bincount(bag_ids, minlength=bags.count)

    is_shared = np.bincount(occurrence_ids) > 1
    shared_mask = is_shared[occurrence_ids]
    block_ids, columns = np.divmod(
        np.cumsum(is_shared)[occurrence_ids[shared_mask]] - 1, _SHINGLES_PER_PRODUCT
    )
    order = np.argsort(block_ids, kind="stable")
    rows = bag_ids[shared_mask][order]
    columns = columns[order]

    intersections = np.zeros((bags.count, bags.count))
    for block in run_slices(block_ids[order]):
        incidence = np.zeros((bags.count, columns[block].max() + 1), np.float32)
        incidence[rows[block], columns[block]] = 1
        intersections += incidence @ incidence.T
    similarities = intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
    np.fill_diagonal(similarities, 1)
    return similarities
