"""Suffix arrays over word IDs. Each sequence must end with a sentinel symbol that occurs nowhere else in it."""

import numpy as np

from filinglake.llm.ragged import singleton_mask, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007): each pass sorts only the
    suffixes that are still tied, using a prefix twice as long as in the previous pass.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        starts = suffix_array[tied[key_order]]
        keys = keys[key_order]
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * run_start_mask(keys))
        still_tied = ~singleton_mask(keys)
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array


def common_prefix_lengths(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP array: the length of the prefix each suffix shares with its predecessor in the suffix array.

    Matches are extended only from the position where they start; at the next position the same match is one symbol
    shorter (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    positions = np.arange(len(suffix_array))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    is_match = (symbols == symbols[predecessor]) & (predecessor != positions)
    is_continuation = np.roll(is_match, 1) & (
        predecessor == np.roll(predecessor, 1) + 1
    )
    match_starts = np.flatnonzero(is_match & ~is_continuation)

    match_ends = positions.copy()
    match_ends[match_starts] += _match_lengths(
        symbols, match_starts, predecessor[match_starts]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def bisect_suffix_array(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each ``[low, high)`` range for the first suffix whose symbol at ``depth`` is at least its target.

    All suffixes in a range must share their first ``depth`` symbols.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below_target = symbols[suffix_array[middle] + depth] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lengths, active, width = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        windows = [
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        ]
        equal = windows[0] == windows[1]
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    return lengths
