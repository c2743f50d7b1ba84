"""Bin packing by bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item and branching on the
bin's undominated completions. A branch is pruned once it has wasted too much capacity to beat the incumbent
solution, which is initialized with best-fit decreasing.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

Bin = tuple[int, ...]

# Number of completions with the same total that are buffered and sorted before the first is tried.
LOOKAHEAD = 32


def solve_bin_packing(
    sizes: Sequence[int], capacity: int, max_steps: int | None
) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, using no more bins than best-fit decreasing.

    The result is optimal unless the search stops early after trying ``max_steps`` completions.
    With None the search runs until optimality is proven, which can take exponential time.
    """
    return _BinCompletionSearch(
        sizes, capacity, math.inf if max_steps is None else max_steps
    ).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free space.
    for size in sorted(sizes, reverse=True):
        free_space, bin_items = capacity, []
        if free_space_mask >> size:
            free_space = size + _lowest_set_bit(free_space_mask >> size)
            bin_items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_items.append(size)
        bins_by_free_space[free_space - size].append(bin_items)
        free_space_mask |= 1 << (free_space - size)
    return [
        tuple(bin_items)
        for free_space in sorted(bins_by_free_space)
        for bin_items in bins_by_free_space[free_space]
    ]


def bin_count_lower_bound(
    sizes: Iterable[int] | Mapping[int, int], capacity: int
) -> int:
    """Bound the bin count from below by total size plus unavoidable waste in bins with an item over half the capacity.

    ``sizes`` may also be a mapping from size to count.
    """
    size_counts = sorted(Counter(sizes).items(), reverse=True)
    small_items = [(size, count) for size, count in size_counts if 2 * size <= capacity]
    waste = available_fill = 0
    for size, count in size_counts[: len(size_counts) - len(small_items)]:
        while small_items and small_items[-1][0] <= capacity - size:
            available_fill += math.prod(small_items.pop())
        used_fill = min(available_fill, count * (capacity - size))
        waste = waste + count * (capacity - size) - used_fill
        available_fill = available_fill - used_fill
    return -(-(sum(map(math.prod, size_counts)) + waste) // capacity)


class _BinCompletionSearch:
    """State of one branch-and-bound search. Sets of sizes and subset sums are stored as integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: float):
        self.capacity = capacity
        self.steps_left = max_steps
        self.stock = Counter(sizes)
        self.in_stock = sum(1 << size for size in self.stock)
        self.unpacked = sum(sizes)
        self.filled: list[Bin] = []
        self.best = best_fit_decreasing(sizes, capacity)
        self.bound = bin_count_lower_bound(sizes, capacity)

    def run(self) -> list[Bin]:
        stack = [self._fill_next_bin()]
        best_fit_threshold = self.unpacked // 2
        while stack and len(self.best) > self.bound and self.steps_left > 0:
            if next(stack[-1], None) is None:
                stack.pop()
                continue
            # Each time the unpacked total halves, try to improve the incumbent by finishing with best-fit decreasing.
            if self.unpacked <= best_fit_threshold:
                self.best = min(
                    self.best,
                    self.filled
                    + best_fit_decreasing(self.stock.elements(), self.capacity),
                    key=len,
                )
                best_fit_threshold = self.unpacked // 2
            if self.unpacked:
                stack.append(self._fill_next_bin())
        return self.best

    def _fill_next_bin(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first. A bin's items leave ``stock`` until resumed."""
        largest = self.in_stock.bit_length() - 1
        free_space = self.capacity - largest
        committed_space = len(self.filled) * self.capacity + self.unpacked
        self._move([largest], -1)
        for completion in self._completions(free_space):
            self.steps_left -= 1
            waste = free_space - sum(completion)
            if (
                self.steps_left < 0
                or committed_space + waste > (len(self.best) - 1) * self.capacity
            ):
                break
            self._move(completion, -1)
            if not self._is_dominated(completion, waste):
                self.filled.append((largest, *completion))
                yield self.filled[-1]
                self.filled.pop()
            self._move(completion, 1)
        self._move([largest], 1)

    def _completions(self, free_space: int) -> Iterator[Bin]:
        """Yield feasible completions, fullest first. On ties, prefer those that leave small items unused."""
        if self.stock[free_space]:
            yield (free_space,)  # An exact fit dominates every other completion.
            return
        sums_below, sums = self._reachable_sums(free_space)
        for total in _iter_set_bits_descending(sums):
            candidates = self._adding_up_to(total, total, sums_below, sums)
            while batch := list(islice(candidates, LOOKAHEAD)):
                yield from sorted(
                    batch, key=lambda candidate: candidate[-1:], reverse=True
                )

    def _reachable_sums(self, free_space: int) -> tuple[dict[int, int], int]:
        """Return subset sums up to ``free_space``: of the items below each size (until saturated), and of all items."""
        free_space_mask = (2 << free_space) - 1
        sums_below = {}
        sums = 1
        sizes = self.in_stock & free_space_mask
        while sizes:
            size = _lowest_set_bit(sizes)
            if sums >> size == free_space_mask >> size:
                break
            sums_below[size] = sums
            for _ in range(min(self.stock[size], free_space // size)):
                sums |= (sums << size) & free_space_mask
            sizes ^= 1 << size
        return sums_below, sums

    def _adding_up_to(
        self, total: int, max_size: int, sums_below: dict[int, int], sums: int
    ) -> Iterator[Bin]:
        """Yield combinations of remaining items of at most ``max_size`` that sum to ``total``, largest items first."""
        if not total:
            yield ()
        for size in _iter_set_bits_descending(
            self.in_stock & ((2 << min(total, max_size)) - 1)
        ):
            smaller_sums = sums_below.get(size, sums)
            for count in range(min(self.stock[size], total // size), 0, -1):
                if smaller_sums >> (total - count * size) & 1:
                    for rest in self._adding_up_to(
                        total - count * size, size - 1, sums_below, sums
                    ):
                        yield (size,) * count + rest
            if not smaller_sums >> total & 1:
                break

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether a remaining item could replace several items, or reduce waste by replacing zero or more."""
        sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (sums ^ 1) << size
            sums |= sums << size
        improving_sizes = sums << 1 if waste else 0
        span = 1
        while span < waste:
            improving_sizes |= improving_sizes << min(span, waste - span)
            span *= 2
        return bool(self.in_stock & (multi_item_sums | improving_sizes))

    def _move(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            previous_count = self.stock[size]
            self.stock[size] = previous_count + delta
            self.unpacked += delta * size
            if not previous_count or not previous_count + delta:
                self.in_stock ^= 1 << size


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        highest = bits.bit_length() - 1
        yield highest
        bits ^= 1 << highest
