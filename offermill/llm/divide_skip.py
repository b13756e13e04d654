"""T-occurrence search over the inverted lists of one bounded block of sets.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (ICDE 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

from offermill.llm.batches import search_sorted, lengths_to_offsets, ranges

# Cost of probing a list relative to merging it. Probes are batched and heap operations are not,
# so the value is far below the paper's 0.0085.
_PROBE_COST = 0.0005

# Candidates and long lists are processed in growing batches, since a search often exits early.
_INITIAL_BATCH_SIZE = 8

# Approximate cost of merging one entry through the heap, where a probe counts as one step.
_STEPS_PER_MERGE = 16


def merge_skip(
    entries: list[int], offsets: list[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)``, in order, for values found in at least ``min_count`` sorted lists.

    The lists are concatenated in ``entries`` and delimited by ``offsets``. When too few lists
    contain the smallest value, the ``min_count - 1`` lists with the smallest heads skip ahead to
    the head of the next list, since no smaller value can qualify.
    """
    heap = [
        (entries[pos], pos, end) for pos, end in zip(offsets, offsets[1:]) if pos < end
    ]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(entries, target, pos, end)
            if pos < end:
                heappush(heap, (entries[pos], pos, end))


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets that contain it.

    ``n_steps`` tracks the cumulative cost of all searches.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._lengths = np.bincount(list_ids)
        self._starts = lengths_to_offsets(self._lengths)
        # Store all posting lists in one sorted array so a single call can probe many of them.
        self._postings = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )
        self._members = self._postings % len(sets)
        self.n_steps = 0

    def lists_of(self, tokens: np.ndarray, is_member: bool) -> np.ndarray:
        """Return the ids of the query's posting lists that contain another set, shortest first."""
        _, list_ids = search_sorted(self._tokens, tokens)
        list_ids = list_ids[self._lengths[list_ids] > is_member]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def search(
        self, list_ids: np.ndarray, min_counts: np.ndarray, is_eligible: np.ndarray
    ) -> Iterator[int]:
        """Yield, in order, each eligible set found in at least its ``min_counts`` of the lists."""
        is_eligible = is_eligible & (
            min_counts <= np.minimum(self.sizes, len(list_ids))
        )
        if not is_eligible.any():
            return
        threshold = int(min_counts[is_eligible].min())
        max_length = self._lengths[list_ids[-1]]
        n_long = min(
            int(threshold / (_PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])

        entries = self._members[
            ranges(self._starts[short_lists], self._lengths[short_lists])
        ]
        entry_mask = is_eligible[entries]
        offsets = lengths_to_offsets(entry_mask)[
            lengths_to_offsets(self._lengths[short_lists])
        ]
        merged = merge_skip(
            entries[entry_mask].tolist(), offsets.tolist(), threshold - n_long
        )
        self.n_steps += _STEPS_PER_MERGE * int(offsets[-1])
        batch_size = _INITIAL_BATCH_SIZE
        while candidates := list(islice(merged, batch_size)):
            set_ids, counts = np.array(candidates).T
            yield from self._probed(
                long_lists, set_ids, min_counts[set_ids] - counts
            ).tolist()
            batch_size *= 4

    def _probed(
        self, list_ids: np.ndarray, set_ids: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Binary search the lists and return the sets found in at least ``remaining`` of them."""
        batch_size = _INITIAL_BATCH_SIZE
        while len(list_ids) and len(set_ids):
            probe_keys = list_ids[:batch_size, None] * len(self.sizes) + set_ids
            list_ids = list_ids[batch_size:]
            self.n_steps += probe_keys.size
            remaining = remaining - search_sorted(self._postings, probe_keys)[0].sum(
                axis=0
            )
            set_ids = set_ids[remaining <= len(list_ids)]
            remaining = remaining[remaining <= len(list_ids)]
            batch_size *= 4
        return set_ids[remaining <= 0]
