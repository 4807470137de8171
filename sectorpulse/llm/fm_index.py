"""An FM-index over the word ids of one shard, with search vectorized across passages.

Matching statistics follow Ohlebusch, Gog and Kügel (SPIRE 2010): backward search that falls back to the parent
longest common prefix (LCP) interval when a match cannot be extended.
"""

import numpy as np

from sectorpulse.llm.arrays import sizes_to_offsets, parent_indices, find_run_boundaries

END_SYMBOL = 0


class RankBitVector:
    """A packed bit vector that stores a cumulative popcount per 64-bit word to answer rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def __len__(self) -> int:
        return 64 * len(self._words)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_masks = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_masks
        )


class WaveletTree:
    """A wavelet tree for rank queries over a sequence that contains every symbol from 0 to n - 1.

    Splits are balanced by symbol frequency rather than alphabet size, so frequent symbols are near the root and the
    tree uses less than entropy + 2 bits per symbol. A node's id is the smallest symbol of its right subtree, and 0
    marks a leaf. All nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        n_symbols = len(self.smaller) - 1
        self._children = np.zeros(2 * n_symbols, dtype=np.int64)
        self._first_bit = np.zeros(n_symbols, dtype=np.int64)

        lows, highs = np.array([0]), np.array([n_symbols])
        nodes = self._middles(lows, highs)
        self._root = nodes[0]
        levels = [np.zeros(0, dtype=bool)]
        while (is_internal := nodes > 0).any():
            sizes = self.smaller[highs] - self.smaller[lows]
            sequence = sequence[np.repeat(is_internal, sizes)]
            lows = lows[is_internal]
            highs = highs[is_internal]
            nodes = nodes[is_internal]
            sizes = sizes[is_internal]
            self._first_bit[nodes] = (
                sum(map(len, levels)) + sizes_to_offsets(sizes)[:-1]
            )
            levels.append(goes_right := sequence >= np.repeat(nodes, sizes))
            # The next level stores all left children before all right children, which keeps each child contiguous.
            sequence = np.concatenate(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            lows = np.append(lows, nodes)
            highs = np.append(nodes, highs)
            child_slots = np.append(2 * nodes, 2 * nodes + 1)
            nodes = self._children[child_slots] = self._middles(lows, highs)
        self.bits = RankBitVector(np.concatenate(levels))
        self._ones_before = self.bits.ones_before(self._first_bit)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks, query_indices, nodes = (
            positions.copy(),
            np.arange(len(symbols)),
            np.full(len(symbols), self._root),
        )
        while len(active := np.flatnonzero(nodes)):
            if len(active) < len(nodes):
                query_indices, nodes, symbols, positions = (
                    x[active] for x in (query_indices, nodes, symbols, positions)
                )
            ones = (
                self.bits.ones_before(self._first_bit[nodes] + positions)
                - self._ones_before[nodes]
            )
            goes_right = symbols >= nodes
            ranks[query_indices] = positions = np.where(
                goes_right, ones, positions - ones
            )
            nodes = self._children[2 * nodes + goes_right]
        return ranks

    def _middles(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        midpoint = (self.smaller[lows] + self.smaller[highs]) // 2
        upper = np.searchsorted(self.smaller, midpoint, "right")
        nearest = upper - (
            midpoint - self.smaller[upper - 1] < self.smaller[upper] - midpoint
        )
        return np.where(highs - lows > 1, np.clip(nearest, lows + 1, highs - 1), 0)


class FmIndex:
    """An FM-index of `text`, a sequence of passages that each end with `END_SYMBOL`.

    Passages use the symbols 1 to n, all of which must occur in the text. The text and suffix array are not stored.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        # LCP length of each suffix and its predecessor, with a -1 sentinel at both ends.
        self._shared = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-1 - lcp.max(initial=0))
        )
        self._less_before = _find_previous_smaller(self._shared)
        self._less_after = self.size - _find_previous_smaller(self._shared[::-1])[::-1]

    def matching_statistics(
        self, queries: np.ndarray, min_count: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest sufficiently frequent match starting at each position of `queries`.

        `queries` has the same format and alphabet as the indexed text. `min_count` gives, per passage, the number of
        times a match must occur in the index. All passages are scanned backward in lockstep.
        """
        match_lengths = np.zeros(len(queries), dtype=np.int64)
        positions = np.flatnonzero(queries == END_SYMBOL) - 1
        low, high, length = (
            np.zeros_like(positions),
            np.full_like(positions, self.size),
            np.zeros_like(positions),
        )
        while len(active := np.flatnonzero(queries[positions] != END_SYMBOL)):
            positions, low, high, length, min_count = (
                x[active] for x in (positions, low, high, length, min_count)
            )
            symbols = np.tile(queries[positions], 2)
            ranks = self.transform.rank(symbols, np.append(low, high))
            new_low, new_high = np.split(self.transform.smaller[symbols] + ranks, 2)
            can_extend = new_high - new_low >= min_count
            needs_retry = ~can_extend & (length > 0)

            low[needs_retry], high[needs_retry], length[needs_retry] = self._enclosing(
                low[needs_retry], high[needs_retry]
            )
            low, high, length = (
                np.where(can_extend, new_low, low),
                np.where(can_extend, new_high, high),
                length + can_extend,
            )
            match_lengths[positions] = length
            positions = positions - ~needs_retry
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bounds and common prefix length of each interval's parent LCP interval."""
        boundary = np.where(self._shared[low] >= self._shared[high], low, high)
        return (
            self._less_before[boundary],
            self._less_after[boundary],
            self._shared[boundary],
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP lengths of adjacent suffixes.

    Each `END_SYMBOL` is treated as unique, so the number of passes depends on the longest passage, not the whole text.
    """
    is_end = text == END_SYMBOL
    keys = np.where(is_end, np.arange(len(text)) - len(text), text)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(len(text), dtype=np.int32)
        rank[suffix_array] = parent_indices(
            np.diff(find_run_boundaries(keys[suffix_array]))
        )
        if rank[suffix_array[-1]] == len(text) - 1:
            break
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(1 << len(ranks_by_level)))
        ranks_by_level.append(rank)

    lcp = np.zeros(len(text) - 1, dtype=np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of the previous smaller value for each interior position, using pointer jumping."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    active = np.arange(1, len(values) - 1)
    while len(active := active[values[previous[active]] >= values[active]]):
        previous[active] = previous[previous[active]]
    return previous
