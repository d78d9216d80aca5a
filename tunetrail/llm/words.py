"""Vectorized tokenization of text batches into word IDs, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tunetrail.llm.batches import as_bytes, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


def build_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    separators = set(separators)
    return bytes(
        _SPACE if byte in separators else byte
        for byte in (table.lower() if lower_case else table)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch. The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    _edges: np.ndarray
    _text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def byte_ranges(self, text_index: int) -> np.ndarray:
        """Return the ``[start, end)`` byte offsets of each word, relative to the start of the given text."""
        return (
            self._edges.reshape(-1, 2)[
                self.offsets[text_index] : self.offsets[text_index + 1]
            ]
            - self._text_starts[text_index]
        )


def tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    encoded = as_bytes(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1

    # The boundaries delimit alternating separators and words. Mark separators as null so Arrow encodes only the words.
    validity_bitmap = pa.py_buffer(b"\xaa" * (len(boundaries) // 8 + 1))
    buffers = [
        validity_bitmap,
        pa.py_buffer(np.concatenate(([0], boundaries))),
        pa.py_buffer(joined),
    ]
    dict_array = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries), buffers
    ).dictionary_encode()
    ids = np.frombuffer(
        dict_array.indices.buffers()[1] or b"", np.int32, len(boundaries)
    )[1::2].copy()

    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
    return TokenizedTexts(
        ids,
        np.searchsorted(boundaries, text_starts) // 2,
        dict_array.dictionary,
        boundaries,
        text_starts,
    )
