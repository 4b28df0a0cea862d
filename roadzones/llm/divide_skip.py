"""T-occurrence search over an inverted index using DivideSkip.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
2008. To find the sets that appear in at least T of a query's posting lists, the lists are divided into
long and short. The short lists are merged with a heap, and candidates that occur often enough are looked
up in the long lists by binary search. Identical posting lists are deduplicated into one weighted list.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from roadzones.llm import arrays

# The paper's coefficient for choosing the number of long lists: T / (MU * log2(longest list) + 1).
MU = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` in ascending id order for sets whose total list weight is at least ``threshold``.

    Ids with a 0 in ``candidate_mask`` are skipped. The caller may clear more entries during iteration.
    """
    heap: list[tuple[int, int]] = []
    to_advance, target = range(len(posting_lists)), 0
    while (target := candidate_mask.find(1, target)) >= 0:
        for list_id in to_advance:
            if (pos := bisect_left(posting_lists[list_id], target)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][pos], list_id))
        if not heap:
            return
        set_id, to_advance, weight = heap[0][0], [], 0
        while heap and heap[0][0] == set_id:
            to_advance.append(heappop(heap)[1])
            weight += weights[to_advance[-1]]
        if weight >= threshold:
            if candidate_mask[set_id]:
                yield set_id, weight
            target = set_id + 1
            continue
        # Skip to the head of the list that would bring the weight up to the threshold; no smaller id can qualify.
        while heap and weight + weights[heap[0][1]] < threshold:
            to_advance.append(heappop(heap)[1])
            weight += weights[to_advance[-1]]
        if not heap:
            return
        target = heap[0][0]


class InvertedIndex:
    """Maps each token to the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self._tokens, token_ids, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        postings = np.sort(
            token_ids << 32 | arrays.offsets_to_row_indices(offsets)
        ).astype(np.int32)
        encoded_lists = arrays.pack_binary(
            postings, arrays.counts_to_offsets(token_counts)
        ).dictionary_encode()
        self._list_of_token = encoded_lists.indices.to_numpy()
        set_ids, self._offsets = arrays.unpack_binary(
            encoded_lists.dictionary, np.int32
        )
        self._members = set_ids.tolist()

    def _lists_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, end offsets and weights of the query's posting lists, longest first."""
        positions = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids, weights = np.unique(
            self._list_of_token[positions[self._tokens[positions] == query]],
            return_counts=True,
        )
        starts = self._offsets[list_ids]
        ends = self._offsets[list_ids + 1]
        order = np.argsort(starts - ends)
        return starts[order], ends[order], weights[order]

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each candidate sharing at least ``min_overlaps[set_id]`` tokens with the query."""
        if 1 not in candidate_mask:
            return
        threshold = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        starts, ends, weights = self._lists_of(query)
        if weights.sum() < threshold:
            return
        max_long_weight = min(
            threshold - 1, threshold / (MU * math.log2(ends[0] - starts[0]) + 1)
        )
        n_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, "right"))
        postings = self._members
        long_weight = int(weights[:n_long].sum())
        long_lists = list(
            zip(*(values[:n_long][::-1].tolist() for values in (starts, ends, weights)))
        )
        short_lists = [
            postings[start:end]
            for start, end in zip(starts[n_long:].tolist(), ends[n_long:].tolist())
        ]

        for set_id, short_overlap in merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            threshold - long_weight,
            candidate_mask,
        ):
            max_overlap = short_overlap + long_weight
            min_overlap = int(min_overlaps[set_id])
            for start, end, weight in long_lists:
                if max_overlap < min_overlap:
                    break
                if (
                    pos := bisect_left(postings, set_id, start, end)
                ) == end or postings[pos] != set_id:
                    max_overlap -= weight
            if max_overlap >= min_overlap:
                yield set_id, max_overlap
