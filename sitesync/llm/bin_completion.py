"""Bin packing for a single shard using the bin completion algorithm.

See Korf, "An improved algorithm for optimal bin packing" (2003).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

Bin = tuple[int, ...]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found within ``max_steps``, never worse than best-fit decreasing.

    The search fills one bin at a time, starting from the largest remaining size, and branches only
    on undominated completions. A branch is pruned once it has wasted too much space to beat the
    incumbent. The result is optimal unless the step budget is exhausted.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    search = _BinCompletionSearch(sizes, capacity, max_steps)
    while len(best) > min_bins:
        partial_bins = search.fill(
            allowed_waste=(len(best) - 1) * capacity - sum(sizes)
        )
        candidate = partial_bins + best_fit_decreasing(
            _remaining_sizes(sizes, partial_bins), capacity
        )
        if len(candidate) >= len(best):
            break
        best = candidate
        search = _BinCompletionSearch(sizes, capacity, search.steps_left)
    return best


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each size, in descending order, into the fullest bin that can hold it."""
    bins_by_free_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        fit_mask = free_space_mask >> size
        free_space = (
            size + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else capacity
        )
        items = bins_by_free_space[free_space].pop() if fit_mask else []
        if not bins_by_free_space[free_space]:
            free_space_mask &= ~(1 << free_space)
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << (free_space - size)
    return [tuple(items) for bins in bins_by_free_space for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unavoidable waste next to large items."""
    large_sizes = [size for size in sizes if 2 * size > capacity]
    waste_deltas = Counter()
    for size in sizes:
        gap = capacity - size
        waste_deltas[min(size, gap)] += gap if size > gap else -size
    waste = max(
        accumulate((waste_deltas[space] for space in sorted(waste_deltas)), initial=0)
    )
    return max(len(large_sizes), -(-(sum(sizes) + waste) // capacity))


def _remaining_sizes(sizes: Sequence[int], bins: list[Bin]) -> Iterable[int]:
    return (Counter(sizes) - Counter(chain.from_iterable(bins))).elements()


class _BinCompletionSearch:
    """Depth-first search over the remaining sizes, which are tracked as counts and bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.steps_left = max_steps
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        # For each remaining size s, _left has bit s set and _mirrored has bit capacity - s set.
        self._left = self._mirrored = 0
        self._change(sizes, +1)

    def fill(self, allowed_waste: int) -> list[Bin]:
        """Return a full packing within ``allowed_waste``, or else the deepest partial packing."""
        bins: list[Bin] = []
        best_partial: list[Bin] = []
        stack = [self._completions(allowed_waste)]
        while stack and self.steps_left > 0:
            if (completion := next(stack[-1], None)) is not None:
                bins.append(completion)
                if not self._left:
                    return bins
                allowed_waste -= self._capacity - sum(completion)
                stack.append(self._completions(allowed_waste))
                continue
            stack.pop()
            if len(bins) > len(best_partial):
                best_partial = bins.copy()
            if bins:
                allowed_waste += self._capacity - sum(bins.pop())
        return max(best_partial, bins, key=len)

    def _completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest remaining size, fullest first.

        A yielded bin's sizes are removed from the remaining sizes until the generator resumes.
        """
        largest = self._left.bit_length() - 1
        free_space = self._capacity - largest
        self._change([largest], -1)
        for waste in range(min(free_space, allowed_waste) + 1):
            for subset in self._adding_up_to(free_space - waste):
                if not self._is_dominated(subset, waste):
                    yield (largest, *subset)
        self._change([largest], +1)

    def _adding_up_to(self, total: int) -> Iterator[list[int]]:
        """Yield each non-increasing list of remaining sizes that sums to ``total``.

        The yielded sizes are removed from the remaining sizes until the generator resumes.
        """
        subset: list[int] = []
        stack = [self._next_sizes(total, total)]
        if not total:
            yield subset
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            if size := next(stack[-1], 0):
                self._change([size], -1)
                subset.append(size)
                total -= size
                if not total:
                    yield subset
                stack.append(self._next_sizes(total, min(size, total)))
            else:
                stack.pop()
                if subset:
                    total += subset[-1]
                    self._change([subset.pop()], +1)

    def _next_sizes(self, total: int, max_size: int) -> Iterator[int]:
        """Yield candidate sizes: an exact fit, then the most balanced pairs, then largest first.

        Balanced pairs are preferred because they save small sizes for later bins.
        """
        candidates = self._left & ((2 << max_size) - 1)
        if candidates >> total:
            yield total
        smallest = (candidates & -candidates).bit_length() - 1
        half = (total + 1) // 2
        paired = (
            (candidates & self._mirrored >> (self._capacity - total)) >> half << half
        )
        unpaired = candidates & ~paired & ((2 << (total - smallest)) - 1)
        while paired:
            yield (paired & -paired).bit_length() - 1
            paired &= paired - 1
        while unpaired:
            yield (size := unpaired.bit_length() - 1)
            unpaired ^= 1 << size

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check if a remaining size can extend ``subset`` or replace items without adding waste."""
        subset_sums, multi_item_sums = 1, 0
        for size in subset:
            multi_item_sums |= (subset_sums & ~1) << size
            subset_sums |= subset_sums << size
        improvements = subset_sums << 1 if waste else 0
        width = 1
        while width < waste:
            improvements |= improvements << min(width, waste - width)
            width *= 2
        return bool(self._left & (improvements | multi_item_sums))

    def _change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            was_available = self._counts[size] > 0
            self._counts[size] += delta
            if was_available != (self._counts[size] > 0):
                self._left ^= 1 << size
                self._mirrored ^= 1 << (self._capacity - size)
