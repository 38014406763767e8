"""An FM-index (Ferragina and Manzini, 2000) over one shard's word IDs.

Rank queries use a wavelet tree, stored level by level as a wavelet matrix (Claude and Navarro,
2012). Every operation is vectorised over an array of queries.
"""

import numpy as np

from farecraft.llm.arrays import run_starts

SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    base = max(size, int(symbols.max()) + 1)
    suffix_array = np.arange(size)
    rank = symbols.astype(np.int64)
    tied, step = np.arange(size), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * base + rank[np.minimum(suffixes + step, size - 1)]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step = step * 2
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, which orders zeros before ones."""
        ranks = self.ones_before(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """Counts and locates phrases in a sequence of positive integers without storing it."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SAMPLE_INTERVAL
    ) -> None:
        symbols = np.append(symbols, 0).astype(np.uint32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

        # Start from the lowest bit so the last level is sorted by symbol. A full descent then gives
        # a symbol's rank plus the count of all smaller symbols, which is one LF-mapping step.
        self._levels = []
        bwt = symbols[suffix_array - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate((bwt.compress(~is_set), bwt.compress(is_set)))

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrases are slices of ``symbols``, where 0 represents any symbol missing from the index.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._size
        pending = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            pending = pending[
                (lengths[pending] > n_matched)
                & (bounds[0, pending] < bounds[1, pending])
            ]
            query_symbols = symbols[starts[pending] + lengths[pending] - 1 - n_matched]
            bounds[:, pending[query_symbols == 0]] = 0
            pending = pending[query_symbols > 0]
            query_symbols = query_symbols[query_symbols > 0]
            positions = bounds[:, pending]
            for bit, level in enumerate(self._levels):
                positions = level.descend(positions, query_symbols >> bit & 1)
            bounds[:, pending] = positions
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each suffix array row's text position by stepping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            sampled_positions = self._samples[
                self._sampled.ones_before(rows[is_sampled])
            ]
            positions[pending[is_sampled]] = sampled_positions + steps
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions
