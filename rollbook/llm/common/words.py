"""Vectorized word tokenization over UTF-8 bytes, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm.common.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    salt_hashes,
    segment_sums,
)

# Lookup tables marking which byte values are part of a word. Non-ASCII bytes always are.
ALPHANUMERIC = bytes(value > 127 or chr(value).isalnum() for value in range(256))
NOT_WHITESPACE = bytes(chr(value) not in string.whitespace for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words, stored as offsets into a shared byte buffer.

    Attributes:
        data: The concatenated texts, each followed by a newline, plus seven bytes of padding.
        text_bounds: The start offset of each text in ``data``.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes, lower_case: bool = True
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of ``word_bytes``, optionally lowercasing ASCII letters."""
        encoded_texts = encode_utf8(texts)
        joined = b"\n".join([*encoded_texts, b" " * 7])
        is_word_byte = np.frombuffer(joined.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        text_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        data = np.frombuffer(joined.lower() if lower_case else joined, np.uint8)
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        boundaries = np.zeros(len(self.data), bool)
        boundaries[self.starts] = boundaries[self.ends] = True
        return to_binary_array(
            lengths_to_offsets(self.ends - self.starts),
            self.data[np.logical_xor.accumulate(boundaries)],
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = long_words[lengths_to_segment_ids(num_tail_blocks)]
        offsets = 8 * concat_ranges(1, num_tail_blocks)
        blocks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            salt_hashes(mix64(blocks), offsets), lengths_to_offsets(num_tail_blocks)
        )
        return salt_hashes(hashes, lengths)

    def code_points_before(
        self, byte_offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_bounds[text_ids]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - num_continuations
