"""An FM-index over sequences of word ids, with vectorized batch search.

The index stores neither the text nor its suffix array. It keeps only the Burrows-Wheeler transform and
the source of each suffix, as bit-packed wavelet trees, and the longest common prefix (LCP) array in a
range-minimum tree. The search follows Ohlebusch, Gog and Kügel, "Computing matching statistics and
maximal exact matches on compressed full-text indexes", 2010.
"""

import numpy as np

from martwright.llm.arrays import run_start_mask, lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """FM-index over the sequences ``symbols[offsets[s]:offsets[s + 1]]``, each with source id ``sources[s]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, sources: np.ndarray):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._sources, source_ranks = np.unique(sources, return_inverse=True)
        self._source_of = _WaveletTree(
            np.repeat(source_ranks.astype(np.int32), np.diff(offsets) + 1)[suffix_array]
        )
        self._preceding = _WaveletTree(text[suffix_array - 1])
        self._common = _RangeMinTree(lcp)
        self._everything = np.array([[0], [len(text)]])
        first_rows = lengths_to_offsets(np.bincount(text))[:-1]
        self._row_shift = first_rows - self._preceding.rank(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each position, among source ids below the sequence's ``before``.

        Runs a backward search on each sequence, tracking the suffix array interval of the current match.
        Each step extends the match one symbol to the left or, if no eligible source contains the extension,
        shortens it to the parent LCP interval.
        """
        lengths = np.zeros(len(symbols), np.int64)
        non_empty = np.flatnonzero(np.diff(offsets))
        pos = offsets[non_empty + 1] - 1
        starts = offsets[non_empty]
        source_limit = self._sources.searchsorted(before[non_empty])
        match_len = np.zeros_like(pos)
        intervals = np.tile(self._everything, len(pos))
        while len(pos):
            found = symbols[pos] + 1 < len(self._row_shift)
            symbol = (symbols[pos] + 1) * found
            extended = self._preceding.rank(symbol, intervals) + self._row_shift[symbol]
            found &= (extended[0] < extended[1]) & (
                self._source_of.minimum(extended) < source_limit
            )
            must_shorten = ~found & (match_len > 0)
            intervals = np.where(found, extended, intervals)
            match_len = match_len + found
            lengths[pos] = match_len
            intervals[:, must_shorten], match_len[must_shorten] = self._shortened(
                intervals[:, must_shorten]
            )
            pos -= ~must_shorten
            active = pos >= starts
            pos = pos[active]
            starts = starts[active]
            source_limit = source_limit[active]
            match_len = match_len[active]
            intervals = intervals[:, active]
        return lengths

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parent_lcp = self._common.values[intervals].max(axis=0)
        bound = np.maximum(parent_lcp, 1)
        parents = [
            self._common.nearest_below(intervals[0], bound, -1),
            self._common.nearest_below(intervals[1], bound, 1),
        ]
        return np.where(parent_lcp > 0, parents, self._everything), parent_lcp


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array with a 0 at each end.

    Each separator is treated as a unique symbol, so matches never cross sequence boundaries.
    """
    separator_ranks = np.cumsum(text == 0)
    ranks = [
        np.where(text == 0, separator_ranks, text + separator_ranks[-1]).astype(
            np.int32
        )
    ]
    while True:
        pairs = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        suffix_array = np.argsort(pairs)
        is_new_rank = run_start_mask(pairs[suffix_array])
        if is_new_rank.all():
            break
        ranks.append(np.empty_like(ranks[0]))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) << level
    return suffix_array, np.pad(lcp, 1)


class _BitVector:
    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks)).astype(
            np.int32
        )
        self._zeros = len(bits) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the 0-child and the 1-child, after a stable partition that puts zeros before ones."""
        block = positions >> 6
        ones = self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & _LOW_BIT_MASKS[positions & 63]
        )
        return positions - ones, self._zeros + ones


class _WaveletTree:
    """Wavelet tree over integers, with one bit vector per bit position that concatenates that level's nodes."""

    def __init__(self, values: np.ndarray):
        self._levels = {}
        for bit_pos in reversed(range(int(values.max()).bit_length())):
            bits = (values >> bit_pos & 1).astype(bool)
            self._levels[bit_pos] = _BitVector(bits)
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each value before its positions, plus an offset that depends only on the value."""
        for bit_pos, level in self._levels.items():
            left, right = level.children(positions)
            positions = np.where(values >> bit_pos & 1, right, left)
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range ``[bounds[0], bounds[1])``."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for bit_pos, level in self._levels.items():
            left, right = level.children(bounds)
            only_ones = left[0] == left[1]
            bounds = np.where(only_ones, right, left)
            min_values |= only_ones << bit_pos
        return min_values


class _RangeMinTree:
    """Range-minimum segment tree over small integers, in heap layout. The first and last values must be 0."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << (len(values) - 1).bit_length()
        levels = [
            np.pad(
                values.astype(np.min_scalar_type(values.max())),
                (0, self._leaves - len(values)),
            )
        ]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        self._nodes = np.concatenate([levels[-1], *reversed(levels)])
        self.values = self._nodes[self._leaves :]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the nearest value below each bound.

        The search starts at each position (inclusive) and moves right if ``step`` is 1 or left if it is -1.
        """
        node = positions + self._leaves
        search_left = step < 0
        pending = np.flatnonzero(self._nodes[node] >= bounds)
        while len(pending):
            adjacent = node[pending] + step
            node[pending] = adjacent >> (adjacent & 1 == search_left)
            pending = pending[self._nodes[node[pending]] >= bounds[pending]]
        while len(pending := np.flatnonzero(node < self._leaves)):
            near_child = 2 * node[pending] + search_left
            node[pending] = near_child + step * (
                self._nodes[near_child] >= bounds[pending]
            )
        return node - self._leaves
