"""Bin packing for a single bounded shard of items: best fit decreasing, improved by local search.

A bin is a list of indexes into ``lengths``. Sets of sizes are stored as integer bitsets, so the best-fitting size is
found without a scan.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin that leaves the least free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fit_bitset := free_space_bitset >> length:
            free_space = length + (fit_bitset & -fit_bitset).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_bitset |= 1 << free_space - length
    return bins


def consolidate_bins(
    bins: Sequence[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins to reduce the bin count, and return the non-empty bins.

    In an exchange, a bin takes one or two items from another and returns up to two with a smaller total length.
    It ends up fuller than either bin was, so the sum of squared loads grows and free space concentrates in fewer bins.
    The search stops when no such exchange remains or the bin count reaches the lower bound set by the total length.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _ExchangePass(bins, lengths, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _ExchangePass:
    """One local search pass that fills each underfull bin, fullest first, from the bins still in the queue."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.fills = [sum(map(lengths.__getitem__, items)) for items in bins]
        self.queue: list[tuple[int, int]] = []
        self.offers: dict[int, dict[int, ItemGroup]] = {}
        self.offered_by: dict[int, dict[int, None]] = defaultdict(dict)
        self.offered_sizes = 0

    def run(self) -> bool:
        """Update the bins in place and return whether any exchange was made."""
        for bin_id in sorted(
            range(len(self.bins)), key=self.fills.__getitem__, reverse=True
        ):
            self._enlist(bin_id)
        changed = False
        while self.queue:
            free_space, bin_id = heapq.heappop(self.queue)
            if (
                bin_id in self.offers
                and free_space == self.capacity - self.fills[bin_id]
            ):
                self._withdraw(bin_id)
                while self._top_up(bin_id):
                    changed = True
        return changed

    def _top_up(self, target: int) -> bool:
        """Apply the exchange that best fills ``target``, if any. The source is the last bin indexed for that size."""
        free_space = self.capacity - self.fills[target]
        gain, size_taken, returned = 0, 0, ()
        for size, group in (
            {0: (), **self._handfuls(target)}.items() if free_space else ()
        ):
            largest_fit = (
                self.offered_sizes & (2 << size + free_space) - 1
            ).bit_length() - 1
            if largest_fit - size > gain:
                gain = largest_fit - size
                size_taken = largest_fit
                returned = group
        if not gain:
            return False
        source = next(reversed(self.offered_by[size_taken]))
        taken = self.offers[source][size_taken]
        self._withdraw(source)
        for bin_id, removed, added, delta in (
            (target, returned, taken, gain),
            (source, taken, returned, -gain),
        ):
            self.bins[bin_id][:] = [
                *(item for item in self.bins[bin_id] if item not in removed),
                *added,
            ]
            self.fills[bin_id] += delta
        self._enlist(source)
        return True

    def _handfuls(self, bin_id: int) -> dict[int, ItemGroup]:
        """Map each total size achievable with one or two of the bin's items to one such group."""
        items_by_length = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_length[self.lengths[item]].append(item)
        candidates = [item for items in items_by_length.values() for item in items[:2]]
        pairs = {
            self.lengths[a] + self.lengths[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {
            length: (items[0],) for length, items in items_by_length.items()
        }

    def _enlist(self, bin_id: int) -> None:
        if 0 < self.fills[bin_id] < self.capacity:
            heapq.heappush(self.queue, (self.capacity - self.fills[bin_id], bin_id))
            self.offers[bin_id] = self._handfuls(bin_id)
            for size in self.offers[bin_id]:
                self.offered_by[size][bin_id] = None
                self.offered_sizes |= 1 << size

    def _withdraw(self, bin_id: int) -> None:
        for size in self.offers.pop(bin_id):
            del self.offered_by[size][bin_id]
            if not self.offered_by[size]:
                self.offered_sizes ^= 1 << size
