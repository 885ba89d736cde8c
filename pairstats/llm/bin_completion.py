"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

A branch-and-bound search fills one bin at a time, starting from the largest remaining item. It
branches on the undominated completions of that bin, fullest first. Best-fit decreasing gives the
initial incumbent, and a branch is pruned once it wastes too much space to use fewer bins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack items with sizes between 1 and ``capacity`` into bins.

    The result is optimal if the search finishes within ``steps``. Otherwise it is the best packing
    found, which never uses more bins than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins: Bins = []
    free_by_bin: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(free_by_bin, (size, 0))
        if best_fit == len(free_by_bin):
            free_by_bin.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = free_by_bin.pop(best_fit)
        bins[bin_index].append(size)
        insort(free_by_bin, (free_space - size, bin_index))
    return bins


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste."""
    items = sorted(sizes)
    small_index = 0
    large_index = len(items) - 1
    carry = 0
    waste = 0
    while small_index <= large_index and 2 * items[large_index] > capacity:
        free_space = capacity - items[large_index]
        while small_index < large_index and items[small_index] <= free_space:
            carry += items[small_index]
            small_index += 1
        waste += max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
        large_index -= 1
    return -(-(sum(items) + waste) // capacity)


def is_dominated(
    completion: Sequence[int], slack: int, remaining: Sequence[int]
) -> bool:
    """Return whether adding or swapping in an item of sorted ``remaining`` improves the bin."""
    item_sizes, subset_sums = set(), set()
    for size in completion:
        subset_sums |= {size + total for total in item_sizes | subset_sums}
        item_sizes.add(size)
    ranges = [(size + 1, size + slack) for size in item_sizes | {0}]
    ranges += [(total, total + slack) for total in subset_sums]
    return any(
        bisect_left(remaining, low) < bisect_right(remaining, high)
        for low, high in ranges
    )


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self._capacity, self._steps = capacity, steps
        self._left = sorted(sizes)
        self._total = sum(sizes)
        self._bins: Bins = []
        self._waste = 0
        self._best = best_fit_decreasing(sizes, capacity)

    def run(self) -> Bins:
        lower_bound = min_bins_lower_bound(self._left, self._capacity)
        stack = [self._completions()]
        while stack and len(self._best) > lower_bound:
            if next(stack[-1], None):
                if self._left:
                    stack.append(self._completions())
                else:
                    self._best = list(self._bins)
            elif self._steps > 0:
                stack.pop()
            else:
                greedy_bins = best_fit_decreasing(self._left, self._capacity)
                return min(self._best, self._bins + greedy_bins, key=len)
        return self._best

    def _allowed_waste(self) -> int:
        """Return how much more space can be wasted while still improving on the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total - self._waste

    def _completions(self) -> Iterator[list[int]]:
        """Apply and yield each viable completion of the next bin, backtracking between yields."""
        unpacked_size = self._total + self._waste - len(self._bins) * self._capacity
        largest = self._left.pop()
        free_space = self._capacity - largest
        slack = max(0, self._capacity - unpacked_size)
        while slack <= min(free_space, self._allowed_waste()) and self._steps > 0:
            self._steps -= 1
            for completion in self._fillings(free_space - slack):
                if slack > self._allowed_waste():
                    break
                for size in completion:
                    del self._left[bisect_left(self._left, size)]
                if not is_dominated(completion, slack, self._left):
                    self._bins.append([largest, *completion])
                    self._waste += slack
                    yield self._bins[-1]
                    self._waste -= slack
                    self._bins.pop()
                for size in completion:
                    insort(self._left, size)
            slack += 1
        self._left.append(largest)

    def _fillings(self, target: int) -> Iterator[list[int]]:
        """Yield the subsets of the remaining items that sum to ``target``.

        Subsets with fewer, more evenly sized items come first, to save the small items for later.
        """
        if target == 0:
            yield []
        min_sum = max_sum = 0
        for count in range(1, len(self._left) + 1):
            min_sum = min_sum + self._left[count - 1]
            max_sum = max_sum + self._left[-count]
            if min_sum > target:
                return
            if max_sum >= target:
                yield from self._subsets(target, count)

    def _subsets(self, target: int, count: int) -> Iterator[list[int]]:
        """Yield each distinct combination of ``count`` sizes that sums to ``target``."""
        chosen: list[int] = []
        stack = [self._largest_choices(target, count, len(self._left))]
        while stack and self._steps > 0:
            self._steps -= 1
            index = next(stack[-1], None)
            if index is None:
                stack.pop()
                del chosen[-1:]
            elif len(stack) == count:
                yield [*chosen, self._left[index]]
            else:
                chosen.append(self._left[index])
                remainder = target - sum(chosen)
                stack.append(
                    self._largest_choices(remainder, count - len(chosen), index)
                )

    def _largest_choices(self, target: int, count: int, end: int) -> Iterator[int]:
        """Yield candidate indices below ``end`` for a subset's largest item, one per size."""
        items = self._left
        high = bisect_right(items, target - sum(items[: count - 1]), hi=end)
        low = max(count - 1, bisect_left(items, target / count, hi=high))
        while low < high:
            low = bisect_right(items, items[low], low, high)
            if sum(items[low - count : low]) >= target:
                yield low - 1
