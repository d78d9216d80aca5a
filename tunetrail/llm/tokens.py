"""Encode batches of texts as token ids, using a tokenizer file that must be readable from every executor.

Ids are little-endian 32-bit integers, and no special tokens are added.
"""

from __future__ import annotations

import re
import string
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunetrail.llm.batches import as_bytes, as_strings, to_list_array, sizes_to_offsets
from tunetrail.llm.words import WHITESPACE, tokenize, build_translation_table

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=False)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's 12  o'clock ,\n\tin McKÉ, is it not?! Yes. So: no; e.g.x,1 it's.) "
_CACHED_WORDS, _CACHED_WORD_BYTES = 250_000, 40
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.binary()})


class Encoder:
    """Encodes each text in full. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        return list(map(self._encode_text, as_strings(texts)))

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder(Encoder):
    """A caching encoder for tokenizers that drop whitespace and encode each word independently.

    Produces the same ids as ``Encoder`` several times faster. Each word is split from its trailing punctuation, encoded
    once and cached. Words of plain letters go straight to the tokenizer's model, skipping normalization and
    pre-tokenization, which dominate the runtime but amount to a per-character mapping for such words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._tokenize = tokenizer.model.tokenize
        self._known = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        normalized = {char: "".join(self._pieces(char)) for char in _LATIN_LETTERS}
        plain_chars = (
            char
            for char, form in normalized.items()
            if self._pieces(f"{char}a{char}") == [f"{form}a{form}"]
        )
        self._is_plain = frozenset(plain_chars).issuperset
        self._forms = str.maketrans(normalized)

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = tokenize(_separate_punctuation(texts), _WORD_RULE)
        indices = (
            pc.index_in(words.vocabulary, self._known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_cache_miss = indices < 0
        indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        new_words = words.vocabulary.filter(is_cache_miss)
        new_ids = pa.array(
            list(map(self._encode_word, as_strings(new_words))), pa.binary()
        )
        entries = pa.concat_batches(
            [self._known, pa.record_batch([new_words, new_ids], _CACHE_SCHEMA)]
        )

        # Frequent words tend to appear early, so keep the oldest cache entries instead of evicting them.
        if len(self._known) < _CACHED_WORDS:
            is_short = pc.less_equal(
                pc.binary_length(entries["word"]), _CACHED_WORD_BYTES
            )
            self._known = entries.filter(is_short)[:_CACHED_WORDS]
        return pc.binary_join(
            to_list_array(entries["ids"].take(indices[words.ids]), words.offsets), b""
        ).to_pylist()

    def _encode_word(self, word: str) -> bytes:
        if not self._is_plain(word):
            return self._encode_text(word)
        return _pack_ids(
            [token.id for token in self._tokenize(word.translate(self._forms))]
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


@cache
def encoder_for(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached per worker process."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fallback = Encoder(tokenizer)
    fast = WordEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_added_words = any(
        token.isalpha() or re.search(f"[A-Za-z][{_PUNCTUATION}]", token)
        for token in added_tokens
    )
    return (
        fast
        if word_suffix
        and not has_added_words
        and fast.encode(probe) == fallback.encode(probe)
        else fallback
    )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and trailing punctuation, where the tokenizer would split anyway."""
    encoded = as_bytes(texts)
    joined = b"".join(encoded)
    offsets = sizes_to_offsets([len(text) for text in encoded])
    values = np.frombuffer(joined, np.uint8)
    is_punctuation = np.frombuffer(
        joined.translate(bytes(chr(byte) in _PUNCTUATION for byte in range(256))), bool
    )
    split_points = np.flatnonzero(is_punctuation[1:]) + 1
    split_points = split_points[
        np.isin(values[split_points - 1], list(string.ascii_letters.encode()))
    ]
    buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
        values, split_points, ord(" ")
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
