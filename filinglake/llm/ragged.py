"""Helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each ``(start, length)`` range into its integers and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def singleton_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements that differ from both neighbours."""
    is_run_start = run_start_mask(values)
    return is_run_start & np.roll(is_run_start, -1)


def span_coverage_mask(span_lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span, given the span length at each start position."""
    positions = np.arange(len(span_lengths))
    return np.maximum.accumulate(positions + span_lengths) > positions


def to_list_array(
    values: np.ndarray | pa.Array, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group ``values`` into ``num_segments`` Arrow lists. The input must be sorted by ascending segment id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_ids, np.arange(num_segments + 1)).astype(np.int32),
        values,
    )
