"""Compute 64-bit word shingle hashes and MinHash signatures of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tunetrail.llm.words import WHITESPACE, tokenize, build_translation_table

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=True)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BLOCK = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def chain(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the columns into one order-sensitive hash per row."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined = (combined + column) * _HASH_MULTIPLIER
    return mix64(combined)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = tokenize(texts, _WORD_RULE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]

    # Zero-pad each text so that a short one still produces a full-width shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = chain(
        [padded[shift : len(padded) - width + shift] for shift in range(width)]
    )
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def compute_fingerprints(shingle_sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint of each shingle set."""
    return pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
    )


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_perm: int
) -> np.ndarray:
    """Return each set's minimum under each of ``num_perm`` permutations of the shingles' low 32 bits."""
    multipliers = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
        | 1
    )
    signatures = np.full(
        (len(shingle_sets), num_perm), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            permuted = multipliers * (
                shingles[start : start + _SHINGLES_PER_BLOCK].astype(np.uint32) | 1
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures
