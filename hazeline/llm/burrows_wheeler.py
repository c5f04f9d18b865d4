"""Find equal fixed-length substrings within one task's text using the Burrows-Wheeler transform (BWT).

Uses the breadth-first interval expansion from Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), stopping at a length threshold. The text is
treated as a cyclic byte array, so no sentinel is needed.
"""

import numpy as np

from hazeline.llm.arrays import segment_positions, run_start_mask

_SYMBOL_BITS = 8
_SYMBOLS_PER_KEY = 7


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting suffixes by at least their first ``depth`` symbols."""
    keys = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | np.roll(text, -offset)
    order = np.argsort(keys).astype(np.int32)
    keys, sorted_depth = keys[order], _SYMBOLS_PER_KEY
    rank = np.empty(len(text), np.int32)
    while sorted_depth < depth:
        rank[order] = classes = np.cumsum(run_start_mask(keys))
        keys = classes << 32 | np.roll(rank, -sorted_depth)[order]
        # The keys are already sorted except for ties from the previous step, so the stable merge sort is fast.
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        keys = keys[permutation]
        sorted_depth = 2 * sorted_depth
    return order


class RunLengthTransform:
    """A run-length encoded BWT, in which many copies of a text cost little more than one."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = run_start_mask(bwt)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._start = np.flatnonzero(is_run_start).astype(np.int32)
        self._end = np.append(self._start[1:], np.int32(len(bwt)))
        symbols = bwt[self._start]
        by_symbol = np.argsort(symbols, kind="stable")
        # LF mapping: a row plus its run's shift is the row of the suffix that starts one symbol earlier.
        self._shift = np.empty_like(self._start)
        self._shift[by_symbol] = (
            np.cumsum((self._end - self._start)[by_symbol]) - self._end[by_symbol]
        )
        same_symbol_idx = np.flatnonzero(~run_start_mask(symbols[by_symbol]))
        self._previous = np.full_like(self._start, -1)
        self._previous[by_symbol[same_symbol_idx]] = by_symbol[same_symbol_idx - 1]
        self._next = np.full_like(self._start, len(symbols))
        self._next[by_symbol[same_symbol_idx - 1]] = by_symbol[same_symbol_idx]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint row intervals of substrings, return the intervals of all their one-symbol left extensions."""
        first_run = self._run_at[low]
        last_run = self._run_at[high - 1]
        interval = np.repeat(np.arange(len(low)), last_run - first_run + 1)
        runs = first_run[interval] + segment_positions(last_run - first_run + 1)
        start_idx = np.flatnonzero(self._previous[runs] < first_run[interval])
        end_idx = np.flatnonzero(self._next[runs] > last_run[interval])
        new_low = (
            np.maximum(self._start[runs[start_idx]], low[interval[start_idx]])
            + self._shift[runs[start_idx]]
        )
        new_high = (
            np.minimum(self._end[runs[end_idx]], high[interval[end_idx]])
            + self._shift[runs[end_idx]]
        )
        # The new intervals are also disjoint, so sorting the bounds independently pairs them correctly.
        return np.sort(new_low), np.sort(new_high)


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    Step ``k`` processes intervals of substrings of length ``k + 1``. An interval end not seen for any shorter
    substring has an LCP of exactly ``k``, and only those intervals need to be extended.
    """
    index = RunLengthTransform(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[[0, -1]] = 0
    low, high = np.array([0]), np.array([len(bwt)])
    for length in range(limit):
        low, high = index.extend(low, high)
        is_unvisited = lcp[high] == limit
        if not is_unvisited.any():
            break
        low, high = low[is_unvisited], high[is_unvisited]
        lcp[high] = length
    return lcp[:-1]


def string_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign equivalence class ids so two positions share an id exactly when their next ``length`` symbols match."""
    order = suffix_array(text, length)
    classes = np.empty(len(text), np.int32)
    classes[order] = np.cumsum(lcp_array(text[order - 1], length) < length)
    return classes
