"""Suffix array over one shard of word ids, with vectorized search for many query suffixes."""

from collections.abc import Iterator

import numpy as np

from hazemart.llm.arrays import expand_ranges

# Sentinels that no match can span: GAP in the shard and QUERY_END in the queries.
GAP, QUERY_END = 0, -1


class SuffixArray:
    """Suffix array whose ``order`` holds all non-gap positions, sorted by their suffix up to the next gap."""

    def __init__(self, symbols: np.ndarray):
        """Build the array by prefix doubling, re-sorting only the suffixes that are still tied in each pass.

        Symbols must be positive or ``GAP``, and the last one must be ``GAP``.
        """
        self.symbols = symbols
        self.order = np.flatnonzero(symbols)
        indices = np.arange(len(symbols))
        suffix_lengths = (
            np.minimum.accumulate(
                np.where(symbols == GAP, indices, len(symbols))[::-1]
            )[::-1]
            - indices
        )
        rank = symbols.astype(np.int64)
        tied = np.arange(len(self.order))
        depth = 1
        while len(tied):
            positions = self.order[tied]
            keys = rank[positions] << 32 | rank[positions + depth]
            sort_order = np.argsort(keys)
            self.order[tied] = positions = positions[sort_order]
            is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
            rank[positions] = np.maximum.accumulate(tied * is_group_start) + 1
            depth *= 2
            is_unique = is_group_start & np.append(is_group_start[1:], True)
            tied = tied[~is_unique & (suffix_lengths[positions] >= depth)]

    def matches(
        self, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find every shard position that matches a suffix of ``queries`` for at least ``min_lengths`` symbols.

        Yields (match length, query suffix starts, shard positions) in bounded batches. Each suffix narrows its range
        of the array with two binary searches per symbol. Entries that leave the range match up to the current depth.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        depth = 0
        while len(starts):
            targets = queries[starts + depth]
            next_low = self._first_at_least(targets, low, high, depth)
            next_high = self._first_at_least(targets + 1, next_low, high, depth)
            if (meets_min := min_lengths <= depth).any():
                query_starts = np.tile(starts[meets_min], 2)
                ended_ranges = np.append(
                    low[meets_min], next_high[meets_min]
                ), np.append(next_low[meets_min], high[meets_min])
                for range_indices, order_indices in expand_ranges(*ended_ranges):
                    yield depth, query_starts[range_indices], self.order[order_indices]
            active = next_low < next_high
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low
