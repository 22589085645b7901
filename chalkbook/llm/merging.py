"""Byte-pair merging with a priority queue of merge ranks over a doubly linked list of symbols."""

from collections import defaultdict
from collections.abc import Iterable
from heapq import heapify, heappop, heappush


class MergeTable:
    """Ranked BPE merge rules, each mapping a pair of integer symbol ids to a merged id."""

    def __init__(self, merge_rules: Iterable[tuple[int, int, int]]):
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        self._results: list[int] = []
        for rank, (left, right, merged) in enumerate(merge_rules):
            self._ranks[left][right] = rank
            self._results.append(merged)

    def apply(self, symbols: list[int | None]) -> int:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no rule applies. Return the merge count.

        ``symbols`` is modified in place: the merged symbol replaces the left symbol of the pair, and the
        right symbol is set to None. Runs in O(n log n) time, so it is safe for arbitrarily long words.
        """
        size = len(symbols)
        ranks = self._ranks
        results = self._results
        # Each entry packs rank and position into one integer that sorts in that order. Unranked pairs are negative.
        current_entries = [
            ranks[symbols[left]].get(symbols[left + 1], -1) * size + left
            for left in range(size - 1)
        ]
        heap = [entry for entry in current_entries if entry >= 0]
        heapify(heap)
        current_entries.append(-1)
        prev_links = [*range(-1, size)]
        next_links = [*range(1, size + 1)]
        merge_count = 0
        while heap:
            entry = heappop(heap)
            left = entry % size
            # An entry is stale once either of its symbols has been merged into another symbol.
            if current_entries[left] != entry:
                continue
            right = next_links[left]
            merged = symbols[left] = results[entry // size]
            symbols[right] = None
            current_entries[left] = current_entries[right] = -1
            merge_count += 1
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if prev_index >= 0:
                entry = current_entries[prev_index] = (
                    ranks[symbols[prev_index]].get(merged, -1) * size + prev_index
                )
                if entry >= 0:
                    heappush(heap, entry)
            if next_index < size:
                entry = current_entries[left] = (
                    ranks[merged].get(symbols[next_index], -1) * size + left
                )
                if entry >= 0:
                    heappush(heap, entry)
        return merge_count
