"""FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

from skytally.llm.words import counts_to_offsets


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[blocks] + np.bitwise_count(self._words[blocks] & masks)

    def child_positions(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition that puts all zeros before all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Wavelet tree stored as one bit vector per symbol bit, with the nodes of each level concatenated.

    The tree splits on the least significant bit first, so the leaves hold the symbols in ascending order. Traversing
    from position i along the path of symbol c therefore gives the number of smaller symbols plus the rank of c at i.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_ranks(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf ranks for `symbols`, which default to the symbols stored at those positions."""
        for level, bits in enumerate(self._levels):
            positions = bits.child_positions(
                positions, bits[positions] if symbols is None else symbols >> level & 1
            )
        return positions


class FMIndex:
    """Pattern search index over a sequence of positive symbols. Stores only the Burrows-Wheeler transform and
    every `sample_rate`-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_rate == 0
        self._length = len(terminated)
        self._largest = terminated.max()
        self._transform = WaveletTree(terminated[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each pattern `symbols[start:end]`, using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._length)
        invalid_prefix_sums = counts_to_offsets(
            (symbols < 1) | (symbols > self._largest)
        )
        high[invalid_prefix_sums[starts] < invalid_prefix_sums[ends]] = 0
        active = np.flatnonzero((starts < ends) & (low < high))
        n_matched = 0
        while len(active):
            n_matched += 1
            pos = ends[active] - n_matched
            low[active], high[active] = self._transform.leaf_ranks(
                np.stack([low[active], high[active]]), symbols[pos]
            )
            active = active[(low[active] < high[active]) & (pos > starts[active])]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each suffix array row by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.leaf_ranks(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. The input must end in a unique zero sentinel."""
    length = len(symbols)
    order = np.empty(length, np.int64)
    ranks = np.empty(length, np.int64)
    slots = suffixes = np.arange(length)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
