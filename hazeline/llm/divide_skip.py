"""T-occurrence search over an inverted index of the sets in a single task.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). In this implementation, elements that occur in exactly the same sets share one weighted list.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from hazeline.llm.arrays import GOLDEN_RATIO_64, mix, run_start_mask, segment_sums

# Coefficient from the paper that controls how much of the threshold is allocated to the long lists.
_MU = 0.0085


class InvertedList(NamedTuple):
    """A posting list of ascending set ids, shared by ``weight`` elements."""

    sets: list[int]
    weight: int


def merge_skip(lists: list[InvertedList], threshold: int) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` for sets with a total weight of at least ``threshold``, using a skipping heap merge."""
    heap = [
        (entry.sets[0], list_id) for list_id, entry in enumerate(lists) if entry.sets
    ]
    heapify(heap)
    while heap:
        head, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == head or weight + lists[heap[0][1]].weight < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]].weight
        if weight >= threshold:
            yield head, weight
            target = head + 1
        elif heap:
            # The popped lists' total weight is below the threshold, so no set before the next head can qualify.
            target = heap[0][0]
        else:
            return
        for list_id in popped:
            set_ids = lists[list_id].sets
            if (pos := bisect_left(set_ids, target)) < len(set_ids):
                heappush(heap, (set_ids[pos], list_id))


def divide_skip(lists: list[InvertedList], threshold: int) -> Iterator[tuple[int, int]]:
    """Yield the same results as :func:`merge_skip` by merging only the short lists and probing the long ones."""
    lists = sorted(
        (entry for entry in lists if entry.sets), key=lambda entry: len(entry.sets)
    )
    if sum(entry.weight for entry in lists) < threshold:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * math.log2(len(lists[-1].sets)) + 1)
    )
    long_lists, long_weight = [], 0
    while long_weight + lists[-1].weight <= max_long_weight:
        long_lists.append(lists.pop())
        long_weight += long_lists[-1].weight
    for candidate, weight in merge_skip(lists, threshold - long_weight):
        upper_bound = weight + long_weight
        for set_ids, list_weight in reversed(long_lists):
            pos = bisect_left(set_ids, candidate)
            if (pos == len(set_ids) or set_ids[pos] != candidate) and (
                upper_bound := upper_bound - list_weight
            ) < threshold:
                break
        else:
            yield candidate, upper_bound


class _InvertedIndex:
    """An inverted index for Jaccard threshold search over sets of packed 64-bit elements."""

    def __init__(self, payloads: list[bytes], similarity: Fraction):
        sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
        self.waiting = set(range(len(sets)))
        self._sizes = [len(elements) for elements in sets]
        self._lists_of, self._smallest, self._similarity = (
            _build_inverted_lists(sets),
            min(self._sizes),
            similarity,
        )

    def withdraw(self, set_id: int) -> int:
        """Remove a set from the index, excluding it from later search results, and return its id."""
        self.waiting.remove(set_id)
        for entry in self._lists_of[set_id]:
            del entry.sets[bisect_left(entry.sets, set_id)]
        return set_id

    def partners(self, query_id: int) -> list[tuple[int, float]]:
        """Return ``(set_id, similarity)`` for each remaining set that is similar to an already removed query set."""
        size, (numerator, denominator) = (
            self._sizes[query_id],
            self._similarity.as_integer_ratio(),
        )
        min_overlap = max(
            -(-numerator * size // denominator),
            -(-numerator * (size + self._smallest) // (numerator + denominator)),
        )
        return [
            (candidate, overlap / union)
            for candidate, overlap in divide_skip(self._lists_of[query_id], min_overlap)
            if denominator * overlap
            >= numerator * (union := size + self._sizes[candidate] - overlap)
        ]


def spanning_links(
    payloads: list[bytes], similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges connecting sets with a Jaccard similarity of at least ``similarity``.

    Each payload is a set of packed 64-bit elements. A set is removed from the index when first visited and later
    used as a query, so a group of near-duplicates yields one edge per additional member.
    """
    index = _InvertedIndex(payloads, similarity)
    for root_id in range(len(payloads)):
        stack = [index.withdraw(root_id)] if root_id in index.waiting else []
        while stack and index.waiting:
            query_id = stack.pop()
            for match_id, _ in index.partners(query_id):
                stack.append(index.withdraw(match_id))
                yield query_id, match_id


def scored_links(
    payloads: list[bytes], similarity: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield each unique pair of sets with a Jaccard similarity of at least ``similarity``, along with its score."""
    index = _InvertedIndex(payloads, similarity)
    for query_id in range(len(payloads)):
        for match_id, score in index.partners(index.withdraw(query_id)):
            yield query_id, match_id, score


def _build_inverted_lists(sets: list[np.ndarray]) -> list[list[InvertedList]]:
    """Return, for each set, the inverted lists of the elements it shares with at least one other set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    offsets = np.append(np.flatnonzero(run_start_mask(elements[order])), len(order))
    shared = np.flatnonzero(np.diff(offsets) > 1)
    list_hashes = segment_sums(
        mix(set_ids.astype(np.uint64) + GOLDEN_RATIO_64), offsets
    )[shared]
    _, first_indices, weights = np.unique(
        list_hashes, return_index=True, return_counts=True
    )
    lists_by_set = [[] for _ in sets]
    for element, weight in zip(shared[first_indices].tolist(), weights.tolist()):
        entry = InvertedList(
            set_ids[offsets[element] : offsets[element + 1]].tolist(), weight
        )
        for set_id in entry.sets:
            lists_by_set[set_id].append(entry)
    return lists_by_set
