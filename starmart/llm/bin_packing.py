"""Plans a bin packing from a histogram of item sizes.

Items of equal size and bins with identical contents are processed in bulk, so time and memory
depend only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``count`` bins with identical ``contents``, given as (size, item count) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix provably optimal bins by dominance reduction, then pack the rest by best-fit decreasing."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins that belong to some optimal packing, and the counts of the remaining items.

    Packing A of a bin dominates packing B if B's items can be partitioned so that each subset is
    no larger than a distinct item of A. A packing that dominates all others containing one of its
    items can be fixed (Martello and Toth, 1990). Removing items only removes alternatives, so the
    packing is repeated as many times as the remaining items allow.
    """
    remaining = _RemainingItems(counts)
    fixed_bins = []
    while True:
        previous_count = len(fixed_bins)
        for size in remaining.sizes[::-1]:
            while remaining.counts[size] and (
                packing := _find_dominant_packing(remaining, size, capacity)
            ):
                fixed_bins.append(remaining.take_all(packing))
        if len(fixed_bins) == previous_count:
            return fixed_bins, dict(+remaining.counts)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_free_space: dict[int, list[BinGroup]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bin_group(bins: BinGroup, free_space: int) -> None:
        if bins.count:
            bins_by_free_space[free_space].append(bins)
            insort(free_spaces, free_space)

    add_bin_group(BinGroup(sum(counts.values()), ()), capacity)
    for size, num_remaining in sorted(counts.items(), reverse=True):
        while num_remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, size))
            bins = bins_by_free_space[free_space].pop()
            # The chosen bin remains the best fit until it cannot hold another item of this size.
            items_per_bin = min(free_space // size, num_remaining)
            num_filled = min(bins.count, num_remaining // items_per_bin)
            add_bin_group(
                BinGroup(num_filled, (*bins.contents, (size, items_per_bin))),
                free_space - items_per_bin * size,
            )
            add_bin_group(BinGroup(bins.count - num_filled, bins.contents), free_space)
            num_remaining -= num_filled * items_per_bin
    return [
        bins
        for free_space in sorted(bins_by_free_space)
        for bins in bins_by_free_space[free_space]
        if bins.contents
    ]


class _RemainingItems:
    """A multiset of the items not yet packed. Searches skip the items in ``excluded``."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = +Counter(counts)
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, excluded: Sequence[int]) -> int:
        """Return the largest available size up to ``max_size``, or 0 if there is none."""
        for index in range(bisect_right(self.sizes, max_size) - 1, -1, -1):
            if self.counts[size := self.sizes[index]] > excluded.count(size):
                return size
        return 0

    def ascending(self, excluded: Sequence[int], above: int = 0) -> Iterator[int]:
        for index in range(bisect_right(self.sizes, above), len(self.sizes)):
            size = self.sizes[index]
            yield from repeat(size, self.counts[size] - excluded.count(size))

    def any_fit(
        self, num_items: int, free_space: int, excluded: Sequence[int], above: int = 0
    ) -> bool:
        """Return whether some ``num_items`` items larger than ``above`` together fit ``free_space``."""
        smallest = list(islice(self.ascending(excluded, above), num_items))
        return len(smallest) == num_items and sum(smallest) <= free_space

    def take_all(self, packing: Sequence[int]) -> BinGroup:
        required_counts = Counter(packing)
        num_bins = min(
            self.counts[size] // items_per_bin
            for size, items_per_bin in required_counts.items()
        )
        for size, items_per_bin in required_counts.items():
            self.counts[size] -= num_bins * items_per_bin
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinGroup(num_bins, tuple(required_counts.items()))


def _find_dominant_packing(
    remaining: _RemainingItems, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a packing of up to three items that is dominant among those containing ``size``, if any."""
    free_space = capacity - size
    second_size = remaining.largest(free_space, [size])
    if not second_size:
        return (size,)
    if second_size == free_space or not remaining.any_fit(2, free_space, [size]):
        return size, second_size
    if remaining.any_fit(3, free_space, [size]):
        return None
    if third_size := remaining.largest(free_space - second_size, [size, second_size]):
        return (
            None
            if remaining.any_fit(2, free_space, [size], above=third_size)
            else (size, second_size, third_size)
        )
    for small_size in remaining.sizes[: bisect_right(remaining.sizes, free_space // 2)]:
        is_available = remaining.counts[small_size] > (small_size == size)
        if (
            is_available
            and small_size
            + remaining.largest(free_space - small_size, [size, small_size])
            > second_size
        ):
            return None
    return size, second_size
