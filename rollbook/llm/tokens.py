"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.errors import UsageError
from rollbook.llm.common.arrays import to_binary_array, lengths_to_offsets, segment_sums
from rollbook.llm.common.batches import chunk_slices
from rollbook.llm.common.words import encode_utf8
from rollbook.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ASCII_ALPHANUMERIC = bytes(
    value < 128 and chr(value).isalnum() for value in range(256)
)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")

# Byte-level models map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value
    for value in range(256)
]

_IDS = pa.list_(pa.uint32())


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer definition from a file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise UsageError("name a tokenizer file, or set TOKENIZER_DIR")
        path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return files.read_text(spark, os.fspath(path))


class BatchTokenizer:
    """Batch encoder that produces the same ids as the library does for each full text, without adding special tokens.

    Byte-level tokenizers never merge across word boundaries. For these, texts are split at word
    boundaries and each distinct fragment is encoded once per batch, which saves most of the work.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                token.content.isalpha() or re.search("[ ,.]", token.content)
                for token in added_tokens
            )
        )
        self.merge = self.tokenizer.model.tokenize

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text token counts for each chunk of texts."""
        chunks = chunk_slices(texts)
        fragments, text_offsets = zip(
            *(self._fragments(texts[rows]) for rows in chunks)
        )
        fragments = pa.chunked_array(fragments).unify_dictionaries().chunks
        pa.default_memory_pool().release_unused()
        ids = self._encode_each(fragments[0].dictionary)
        for rows, chunk_fragments, offsets in zip(
            chunks, fragments, text_offsets, strict=True
        ):
            chunk_tokens = ids.take(chunk_fragments.indices)
            yield rows, chunk_tokens.flatten().to_numpy(), segment_sums(
                chunk_tokens.value_lengths().to_numpy(), offsets
            )

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before a space next to an ASCII letter or digit, and before a comma or period that follows one."""
        contents = encode_utf8(texts)
        joined = b"".join(contents)
        text_offsets = lengths_to_offsets(np.array(list(map(len, contents))))
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self.cuts_words:
            is_alnum = np.frombuffer(joined.translate(_ASCII_ALPHANUMERIC), bool)
            is_space = data == ord(" ")
            is_boundary[1:-1] = (
                is_alnum[:-1] & (is_space | (data == ord(",")) | (data == ord(".")))[1:]
            )
            is_boundary[:-2] |= is_space[:-1] & is_alnum[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(boundaries, data).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def _encode_each(self, fragments: pa.BinaryArray) -> pa.ListArray:
        chunks = (
            fragments[rows].to_numpy(zero_copy_only=False)
            for rows in [slice(0), *chunk_slices(fragments)]
        )
        return pa.concat_arrays(
            [pa.array(list(map(self._ids, chunk)), _IDS) for chunk in chunks]
        )

    def _ids(self, fragment: bytes) -> list[int]:
        text = fragment.decode(errors="replace")
        if self.cuts_words and _PLAIN_WORD.fullmatch(text):
            # Skip the pre-tokenizer: it would not split this word, and it is slower than the model itself.
            return [
                token.id
                for token in self.merge(
                    fragment.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self.tokenizer.encode(text, add_special_tokens=False).ids
