"""An FM-index over a sequence of word symbols, with vectorized search for batches of phrases.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000. The wavelet
tree is stored level by level, as in Claude, Navarro and Ordonez, "The Wavelet Matrix", 2015.
"""

from __future__ import annotations

import numpy as np

from pairstats.llm.arrays import expand, counts_to_offsets, run_offsets

SAMPLE_RATE = 8


class FMIndex:
    """An index over ``symbols`` in the range 1 to ``alphabet_size - 1``. Symbol 0 is the sentinel.

    It stores the Burrows-Wheeler transform in a wavelet tree, and the position of every
    ``sample_rate``-th suffix. The text and its full suffix array are not stored.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = SAMPLE_RATE
    ):
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._smaller = counts_to_offsets(np.bincount(text, minlength=alphabet_size))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start of every match. Phrases are rows with trailing 0s."""
        low, high = self._search(phrases)
        phrase_ids, offsets = expand(high - low)
        return phrase_ids, self._locate(low[phrase_ids] + offsets)

    def _search(self, phrases: np.ndarray) -> np.ndarray:
        """Find each phrase's suffix array range by backward search."""
        ranges = np.zeros((2, len(phrases)), np.int64)
        ranges[1] = self._smaller[-1]
        for column in phrases.T[::-1]:
            active = np.flatnonzero((column > 0) & (ranges[0] < ranges[1]))
            symbols = column[active]
            ranks = self._transform.rank(symbols, ranges[:, active])
            ranges[:, active] = self._smaller[symbols] + ranks
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
        return positions


class WaveletTree:
    """A symbol sequence that answers rank and access queries in one step per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            left = symbols.compress(~bits)
            right = symbols.compress(bits)
            self._levels.append((shift, BitVector(bits), len(left)))
            symbols = np.concatenate([left, right])
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, zeros in self._levels:
            is_right = bits.get(positions)
            ones = bits.rank(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, zeros + ones, positions - ones)
        return symbols, positions - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self._levels:
            ones = bits.rank(positions)
            positions = np.where(symbols >> shift & 1, zeros + ones, positions - ones)
        return positions


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones = counts_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end with its only 0.

    The initial sort key packs as many symbols as fit, and later passes sort only the tied suffixes.
    """
    size = len(text)
    symbol_bits = int(text.max() + 1).bit_length()
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for i in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - i] |= text[i:]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied[order]]
        offsets = run_offsets(keys[order])
        lengths = np.diff(offsets)
        ranks[sorted_suffixes] = np.repeat(tied[offsets[:-1]], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array
