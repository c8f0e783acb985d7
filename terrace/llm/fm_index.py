"""An FM-index over a sequence of integer symbols. All operations are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 16

# Sentinel that terminates the indexed sequence and pads short phrases to the matrix width. Real symbols are positive.
END = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. :data:`END` must occur exactly once, as the last symbol."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        order[slots] = suffixes
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], slots, 0))
        # Only re-sort suffixes that are still tied with a neighbour.
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with cumulative popcounts per word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions along ``bits`` to the next wavelet level, a stable partition with zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sample_step`` positions.

    The tree is stored level by level, least significant bit first. Descending it is thus a stable radix sort that
    maps a row to the count of smaller symbols plus the symbol's rank: the LF mapping, one step back in the text.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(symbols, END).astype(np.int32)
        order = suffix_array(text)
        self._size = len(text)
        self._greatest = int(text.max())
        is_sampled = order % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._positions = order[is_sampled]

        self._levels: list[BitVector] = []
        bwt = text[order - 1]
        for level in range(self._greatest.bit_length()):
            bits = (bwt & 1 << level).astype(bool)
            self._levels.append(BitVector(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each row of ``phrases`` and return the start and end of its suffix array range."""
        ranges = np.zeros((2, len(phrases)), np.int64)
        ranges[1] = np.where(
            phrases.max(axis=1, initial=END) <= self._greatest, self._size, 0
        )
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != END))
            rows = ranges[:, active]
            active_symbols = symbols[active]
            for level, bits in enumerate(self._levels):
                rows = bits.descend(rows, active_symbols >> level & 1)
            ranges[:, active] = rows
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every occurrence."""
        starts, ends = self.search(phrases)
        counts = ends - starts
        phrase_indices = np.repeat(np.arange(len(phrases)), counts)
        return phrase_indices, self.locate(
            np.arange(len(phrase_indices)) + (ends - np.cumsum(counts))[phrase_indices]
        )
