"""An FM-index over integer sequences with vectorized batch search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications". The wavelet tree is stored level by
level, as in Claude and Navarro, "The Wavelet Matrix".
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet matrix that partitions symbols by one bit per level, least significant first, leaving them sorted.

    Mapping a position through all levels therefore gives the number of smaller symbols plus the symbol's own rank,
    which is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) != 0
            zeros = symbols.compress(~is_one)
            self._levels.append((BitVector(is_one), len(zeros)))
            symbols = np.concatenate((zeros, symbols.compress(is_one)))

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions through all levels using the bits of ``symbols`` (default: the symbols stored there)."""
        for bit, (bits, n_zeros) in enumerate(self._levels):
            ranks = bits.rank(positions)
            positions = np.where(
                bits[positions] if symbols is None else symbols >> bit & 1,
                n_zeros + ranks,
                positions - ranks,
            )
        return positions


class FMIndex:
    """An FM-index over positive integers. The suffix array is sampled at every ``sample_step``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size, self._greatest = len(text), text.max()
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each ``symbols[start:start + length]``."""
        bounds = np.array([np.zeros_like(starts), np.full_like(starts, self._size)])
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - step]
            in_alphabet = (symbol > 0) & (symbol <= self._greatest)
            bounds[:, active] = (
                self._preceding.descend(bounds[:, active], symbol) * in_alphabet
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until it reaches a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._is_sampled[rows]
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            rows = self._preceding.descend(rows[~found])
            pending = pending[~found]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text ending in a unique 0 sentinel, using prefix doubling (Larsson and Sadakane).

    A suffix's rank is the first slot of its tie group, and each pass sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(text))
    slots = np.arange(len(text))
    ranks, prefix_len = text.astype(np.int64), 1
    rank_bits = max(len(text), int(text.max())).bit_length()
    while len(slots):
        tied = suffixes[slots]
        keys, tied = _sort_by_key(
            ranks[tied] << rank_bits | ranks.take(tied + prefix_len, mode="clip"),
            tied,
            rank_bits,
        )
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffixes[slots] = tied
        ranks[tied] = np.maximum.accumulate(slots * is_group_start[:-1])
        slots = slots.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_len *= 2
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by keys of ``2 * value_bits`` bits. Pairs that fit are packed into one int64, much faster than argsort."""
    if 3 * value_bits < 64:
        packed = np.sort(keys << value_bits | values)
        return packed >> value_bits, packed & (1 << value_bits) - 1
    order = np.argsort(keys)
    return keys[order], values[order]
