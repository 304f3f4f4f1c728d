"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu, ICDE 2008).

Two sets are similar if they share enough tokens, so a set's matches are the members that appear in
at least T of its tokens' posting lists. The short lists are merged with a heap, skipping members
that cannot reach T, and the remaining candidates are looked up in the long lists by binary search.

Two lossless optimizations keep large clusters of near-duplicates cheap: identical lists are stored
once with a weight, and a long list that contains most members is stored as its complement.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd

from oddsledger.llm import arrays

# A posting list: its members in ascending order, and its weight (the number of tokens it represents).
Postings = tuple[list[int], int]

# Coefficient from the paper that controls how many lists are treated as long.
_MU = 0.0085
_MIN_COMPLEMENT_LENGTH = 16


def merge_skip(
    lists: list[Postings], threshold: int, member_range: range
) -> Iterator[tuple[int, int]]:
    """Yield (member, total list weight) for members in ``member_range`` that reach ``threshold``."""
    heap, target = [], member_range.start
    popped = [(None, list_idx, 0) for list_idx in range(len(lists))]
    while True:
        for _, list_idx, pos in popped:
            members = lists[list_idx][0]
            pos = bisect_left(members, target, pos)
            if pos < len(members) and members[pos] < member_range.stop:
                heapq.heappush(heap, (members[pos], list_idx, pos))
        if not heap:
            return
        min_member, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == min_member:
            weight += lists[heap[0][1]][1]
            popped.append(heapq.heappop(heap))
        if weight >= threshold:
            yield min_member, weight
            target = min_member + 1
            continue
        # Lists whose combined weight is below the threshold can all skip to the next list's member.
        while heap and weight + lists[heap[0][1]][1] < threshold:
            weight += lists[heap[0][1]][1]
            popped.append(heapq.heappop(heap))
        if not heap:
            return
        target = heap[0][0]


def divide_skip(
    lists: list[Postings], threshold: int, member_range: range
) -> Iterator[tuple[int, int]]:
    """Like ``merge_skip``, but only probe the longest lists. ``lists`` must be sorted longest first."""
    if not lists or not member_range:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * math.log2(len(lists[0][0])) + 1)
    )
    long_count = long_weight = 0
    while (
        long_count < len(lists)
        and long_weight + lists[long_count][1] <= max_long_weight
    ):
        long_weight += lists[long_count][1]
        long_count += 1
    long_lists = lists[:long_count][::-1]
    for member, weight in merge_skip(
        lists[long_count:], threshold - long_weight, member_range
    ):
        upper_bound = weight + long_weight
        for members, list_weight in long_lists:
            if members[bisect_right(members, member) - 1] != member:
                upper_bound -= list_weight
                if upper_bound < threshold:
                    break
        else:
            yield member, upper_bound


def _distinct_posting_lists(
    tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Return each distinct posting list of two or more rows, with the number of tokens sharing it."""
    rows, (token_ids, vocab) = arrays.offsets_to_row_indices(offsets), pd.factorize(
        tokens
    )
    signatures = np.zeros(len(vocab), np.uint64)
    np.add.at(signatures, token_ids, arrays.mix64(rows + 1))
    shared_tokens = np.flatnonzero(np.bincount(token_ids) > 1)
    _, first_idx, weights = np.unique(
        signatures[shared_tokens], return_index=True, return_counts=True
    )
    token_to_list = np.full(len(vocab), -1)
    token_to_list[shared_tokens[first_idx]] = np.arange(len(first_idx))
    selected_idx = np.flatnonzero(token_to_list[token_ids] >= 0)
    list_ids = token_to_list[token_ids[selected_idx]]
    members = rows[selected_idx][np.argsort(list_ids, kind="stable")]
    return zip(
        np.split(members, np.cumsum(np.bincount(list_ids))[:-1]), weights.tolist()
    )


class BlockIndex:
    """Inverted index over rows of distinct tokens, for Jaccard similarity of at least ``percent``.

    Rows are renumbered as *members*, and ``rows`` maps each member to its original row. Two members
    are similar if and only if ``_unit`` times the weight of the stored lists containing both is at
    least the sum of their required scores (``_needs``). Members are numbered by ascending required
    score, so those that match without sharing any stored list come first.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, percent: int):
        num_rows = len(offsets) - 1
        required_scores = 2 * percent * np.diff(offsets)
        stored_lists = []
        self._unit = 2 * (100 + percent)
        for rows, weight in _distinct_posting_lists(tokens, offsets):
            if len(rows) >= max(_MIN_COMPLEMENT_LENGTH, num_rows // 2 + 1):
                # Store the complement: count the list for every pair, then correct rows not in it.
                rows = np.delete(np.arange(num_rows), rows)
                required_scores -= weight * self._unit // 2
                required_scores[rows] += weight * self._unit
            if len(rows) > 1:
                stored_lists.append((rows, weight))

        self.rows = np.argsort(required_scores, kind="stable")
        self._needs = required_scores[self.rows].tolist()
        self._lists: list[list[Postings]] = [[] for _ in range(num_rows)]
        row_to_member = np.argsort(self.rows)
        for rows, weight in sorted(
            stored_lists, key=lambda postings: -len(postings[0])
        ):
            postings = sorted(row_to_member[rows].tolist()), weight
            for member in postings[0]:
                self._lists[member].append(postings)

    def earlier_partners(self, member: int) -> np.ndarray:
        """Return the lower-numbered members that are similar to ``member``."""
        required = self._needs[member]
        num_guaranteed = bisect_right(self._needs, -required, 0, member)
        threshold = -(-(required + self._needs[num_guaranteed]) // self._unit)
        hits = divide_skip(
            self._lists[member], threshold, range(num_guaranteed, member)
        )
        matches = [
            hit
            for hit, weight in hits
            if weight * self._unit >= required + self._needs[hit]
        ]
        return np.concatenate([np.arange(num_guaranteed), np.array(matches, np.int64)])
