"""T-occurrence search over the posting lists of one tile (DivideSkip; Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from lagoa.llm.arrays import search_sorted, segment_positions, run_starts

# Cost of a binary search probe relative to a merge step. Controls how many lists count as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each key to its posting list: the ascending IDs of the sets that contain it."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        set_ids = segment_positions(lengths)[0][order]
        self._sets = len(lengths)
        self._keys = keys[order[starts]]
        self._starts = starts
        self._lengths = np.diff(starts, append=len(keys))
        self._holders = memoryview(set_ids)
        # Encode all posting lists in one sorted array so that a single search can probe many.
        self._postings = segment_positions(self._lengths)[0] * self._sets + set_ids

    def search(
        self, keys: np.ndarray, thresholds: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for each candidate whose overlap with `keys` meets its threshold.

        The short lists are merged with a heap, and only sets that occur often enough in them are
        probed in the long lists. Results are ordered by set ID. The caller may clear entries of
        `candidate_mask` while iterating.
        """
        list_ids = search_sorted(self._keys, keys)[1]
        candidate_mask &= thresholds <= len(list_ids)
        if not candidate_mask.any():
            return
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        min_overlap = int(thresholds[candidate_mask].min())
        max_length = self._lengths[list_ids[-1]]
        n_long = min(
            min_overlap - 1, int(min_overlap / (PROBE_COST * math.log2(max_length) + 1))
        )
        short_list_ids, long_list_ids = np.split(list_ids, [len(list_ids) - n_long])
        probe_offsets = np.sort(long_list_ids) * self._sets
        for set_id, count in self._merge_skip(
            short_list_ids, min_overlap - n_long, candidate_mask
        ):
            count += len(search_sorted(self._postings, probe_offsets + set_id)[1])
            if count >= thresholds[set_id]:
                yield set_id, count

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, count) for each candidate found in at least `min_count` of the lists."""
        set_ids, heap, target_id = self._holders, [], 0
        starts = self._starts[list_ids]
        ends = starts + self._lengths[list_ids]
        pending_cursors = [
            (0, start, end) for start, end in zip(starts.tolist(), ends.tolist())
        ]
        while candidate_mask[target_id:].any():
            target_id += int(candidate_mask[target_id:].argmax())
            for _, position, end in pending_cursors:
                position = bisect_left(set_ids, target_id, position, end)
                if position < end:
                    heappush(heap, (set_ids[position], position, end))
            if len(heap) < min_count:
                return
            min_id, pending_cursors = heap[0][0], []
            while heap and heap[0][0] == min_id:
                pending_cursors.append(heappop(heap))
            if len(pending_cursors) >= min_count:
                if candidate_mask[min_id]:
                    yield min_id, len(pending_cursors)
                target_id = min_id + 1
            else:
                # Skip IDs below the `min_count`-th smallest list head: they occur in too few lists.
                pending_cursors += [
                    heappop(heap) for _ in range(min_count - 1 - len(pending_cursors))
                ]
                target_id = heap[0][0]
