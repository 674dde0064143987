"""An FM-index of the passages in one shard (Ferragina and Manzini, FOCS 2000).

The index stores neither the text nor the suffix array. Matching statistics use backward search and
parent intervals, following Ohlebusch et al. (SPIRE 2010), vectorized across all queries.
"""

import numpy as np

from lauter.llm.support.arrays import lengths_to_bounds


class WaveletTree:
    """A wavelet tree in the pointerless matrix layout, using two bits per symbol per level.

    Each entry of a level packs a 32-bit block in its low half and the number of set bits before
    that block in its high half.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_symbols = int(symbols.max(initial=0)) + 1
        self._levels = []
        for bit in range(self.n_symbols.bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            padded = np.concatenate([is_set, np.zeros(32 - len(is_set) % 32, bool)])
            blocks = np.packbits(padded, bitorder="little").view("<u4")
            block_ranks = lengths_to_bounds(np.bitwise_count(blocks))
            self._levels.append(
                (block_ranks[:-1] << 32 | blocks, len(is_set) - block_ranks[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each position (the LF mapping)."""
        symbols = np.minimum(symbols, self.n_symbols)
        for bit, (level, n_zeros) in enumerate(self._levels):
            entries = level.take(positions >> 5)
            rank1 = (entries >> 32) + np.bitwise_count(
                entries & (1 << (positions & 31)) - 1
            )
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """An index over passages of positive `symbols`, split at `bounds`, each with an owner ID."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(symbols.astype(np.int32), bounds[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = _RangeMinSparseTable(
            np.repeat(owner_ids, np.diff(bounds) + 1)[suffix_array]
        )
        self._common = np.concatenate([[0], lcp, [0]]).astype(np.int32)
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, step) for step in (-1, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each query.

        A query only matches passages whose owner ID is below its entry in `owner_limits`.
        """
        statistics = np.zeros(len(symbols), np.int32)
        queries = np.flatnonzero(np.diff(bounds))
        positions = bounds[queries + 1] - 1
        lengths = np.zeros(len(queries), np.int32)
        intervals = np.repeat([[0], [self._size]], len(queries), axis=1)
        while len(queries):
            extended = self._transform.sorted_position(symbols[positions], intervals)
            found = extended[0] < extended[1]
            found[found] = (
                self._owners.minimum(*extended[:, found]) < owner_limits[queries[found]]
            )

            # If a match cannot be extended, trim its end (move to the parent interval) and retry.
            boundary = np.where(
                self._common[intervals[0]] > self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            should_advance = found | (lengths == 0)
            lengths = np.where(found, lengths + 1, self._common[boundary])
            intervals = np.where(found, extended, self._enclosing[:, boundary])
            statistics[positions] = lengths
            positions = positions - should_advance

            active = positions >= bounds[queries]
            queries = queries[active]
            positions = positions[active]
            lengths = lengths[active]
            intervals = intervals[:, active]
        return statistics


class _RangeMinSparseTable:
    """A sparse table for range minimum queries: entry [k, i] is the minimum of values[i:i+2**k]."""

    def __init__(self, values: np.ndarray):
        self._table = np.tile(values, (max(len(values).bit_length(), 1), 1))
        for k in range(1, len(self._table)):
            half, prev_row = 2 ** (k - 1), self._table[k - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=self._table[k, :-half])

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        k = np.frexp(ends - starts)[1] - 1
        return np.minimum(self._table[k, starts], self._table[k, ends - (1 << k)])


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each 0 is treated as a unique passage terminator, so matches never cross passage boundaries.
    """
    terminators = np.flatnonzero(text == 0)
    keys = text.astype(np.int64) + len(terminators)
    keys[terminators] = np.arange(len(terminators))
    rank_history = []
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(text):
            break
        shift = 2 ** len(rank_history)
        rank_history.append(ranks.astype(np.int32))
        keys = ranks << 32
        keys[:-shift] |= ranks[shift:]

    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(text))
    lcp = np.zeros_like(suffix_array[1:])
    for k, ranks in reversed(list(enumerate(rank_history))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * 2**k
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Find the index of each nearest smaller value in direction `step`, or that end if none."""
    end = 0 if step < 0 else len(values) - 1
    nearest = np.where(values == 0, end, np.arange(len(values)) + step).astype(np.int32)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
