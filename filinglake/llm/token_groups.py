"""A group in a token-group matrix: a few similar sets, stored as their union plus each member's indices into it."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa

from filinglake.llm.ragged import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_segment_ids,
    segment_sum,
)

TOKEN_GROUP_SCHEMA = (
    "struct<set_ids: array<long>, doc_ids: array<long>, copies: array<long>, sizes: array<long>,"
    " tokens: array<long>, bounds: array<long>, entries: array<int>>"
)
TOKENS_PER_MATMUL = 8192


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets in compressed sparse row (CSR) layout, where ``tokens`` is their sorted union.

    Member ``i`` has the tokens ``tokens[entries[bounds[i]:bounds[i + 1]]]`` and represents ``copies[i]`` documents,
    the first of which is ``doc_ids[i]``. ``sizes[i]`` is the size of its full set, even after tokens that cannot match
    have been pruned.
    """

    set_ids: np.ndarray
    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls,
        set_ids: Sequence[int],
        doc_ids: Sequence[int],
        copies: Sequence[int],
        token_sets: list[np.ndarray],
    ) -> Self:
        """Build a group from the given token sets."""
        sizes = np.array([len(tokens) for tokens in token_sets])
        tokens, entries = np.unique(np.concatenate(token_sets), return_inverse=True)
        member_arrays = map(np.array, (set_ids, doc_ids, copies))
        return cls(
            *member_arrays,
            sizes,
            tokens,
            lengths_to_offsets(sizes),
            entries.astype(np.int32)
        )

    @classmethod
    def each_in(cls, column: pa.StructArray) -> Iterator[Self]:
        """Yield one group per row of an Arrow column of type ``TOKEN_GROUP_SCHEMA``."""
        list_arrays = [column.field(field.name) for field in fields(cls)]
        buffers = [
            (values.values.to_numpy(), values.offsets.to_numpy())
            for values in list_arrays
        ]
        for row in range(len(column)):
            yield cls(
                *(
                    values[offsets[row] : offsets[row + 1]]
                    for values, offsets in buffers
                )
            )

    def narrowed(self, token_mask: np.ndarray, threshold_pct: int) -> Self:
        """Return the group pruned to the tokens in ``token_mask`` and the members that can still reach the threshold.

        This applies the token-group matrix upper bound: a set's similarity to any subset of a union is at most the
        fraction of its tokens in that union.
        """
        entry_mask = token_mask[self.entries]
        overlaps = segment_sum(entry_mask, self.bounds)
        member_mask = 100 * overlaps >= threshold_pct * self.sizes
        entries = (np.cumsum(token_mask, dtype=np.int32) - 1)[
            self.entries[entry_mask & member_mask[offsets_to_segment_ids(self.bounds)]]
        ]
        member_arrays = (
            values[member_mask]
            for values in (self.set_ids, self.doc_ids, self.copies, self.sizes)
        )
        return type(self)(
            *member_arrays,
            self.tokens[token_mask],
            lengths_to_offsets(overlaps[member_mask]),
            entries
        )

    def probes(self, frequencies: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the prefix-filter tokens: enough of each member's rarest tokens that any two linked groups share one.

        Pruned tokens are treated as the rarest.
        """
        order = np.lexsort(
            (
                self.entries,
                frequencies[self.entries],
                offsets_to_segment_ids(self.bounds),
            )
        )
        min_overlaps = -(-threshold_pct * self.sizes // 100)
        prefix_indices = expand_ranges(
            self.bounds[:-1], np.diff(self.bounds) - min_overlaps + 1
        )
        return self.tokens[np.unique(self.entries[order[prefix_indices]])]

    def centre(self) -> np.ndarray:
        """Return the group's centroid: the tokens present in more than half of its members."""
        return self.tokens[
            2 * np.bincount(self.entries, minlength=len(self.tokens)) > len(self.sizes)
        ]

    def close_to(self, centroid: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return a mask of members close enough to ``centroid`` that any two such sets, from any group, must match.

        The intersection of two sets is at least the centroid minus the tokens each is missing, and their union is at
        most the centroid plus the tokens each adds. Each set may therefore use half of the margin the threshold allows.
        """
        overlaps = segment_sum(
            np.isin(self.tokens, centroid, assume_unique=True)[self.entries],
            self.bounds,
        )
        loss = 100 * (len(centroid) - overlaps) + threshold_pct * (
            self.sizes - overlaps
        )
        return 2 * loss <= (100 - threshold_pct) * len(centroid)

    def incidence(self) -> Iterator[np.ndarray]:
        """Yield the member-by-token incidence matrix in column blocks."""
        member_indices = offsets_to_segment_ids(self.bounds)
        for start in range(0, len(self.tokens), TOKENS_PER_MATMUL):
            matrix = np.zeros(
                (len(self.sizes), min(TOKENS_PER_MATMUL, len(self.tokens) - start)),
                np.float32,
            )
            in_block = (self.entries >= start) & (
                self.entries < start + TOKENS_PER_MATMUL
            )
            matrix[member_indices[in_block], self.entries[in_block] - start] = 1
            yield matrix


Link = tuple[int, int, int, int]


def links_within(group: TokenGroup, threshold_pct: int) -> Iterable[Link]:
    """Find links among the members of one group. See :func:`links_between` for the output format."""
    group = group.narrowed(
        np.bincount(group.entries, minlength=len(group.tokens)) > 1, threshold_pct
    )
    adjacency = _compute_match_matrix(group, group, threshold_pct)
    np.fill_diagonal(adjacency, False)
    return _summarize_links(adjacency, [group])


def links_between(
    one: TokenGroup, other: TokenGroup, threshold_pct: int
) -> Iterable[Link]:
    """Find links between two groups, returning one row per linked member rather than per pair.

    Each row is (set ID, first document ID, smallest document ID in the connected component, linked document count).
    A member is compared only if enough of its tokens are in the other group's union.
    """
    one, other = (
        group.narrowed(
            np.isin(group.tokens, other_group.tokens, assume_unique=True), threshold_pct
        )
        for group, other_group in ((one, other), (other, one))
    )
    if not len(one.sizes) or not len(other.sizes):
        return []
    adjacency = np.zeros((len(one.sizes) + len(other.sizes),) * 2, bool)
    adjacency[: len(one.sizes), len(one.sizes) :] = _compute_match_matrix(
        one, other, threshold_pct
    )
    return _summarize_links(adjacency | adjacency.T, [one, other])


def _compute_match_matrix(
    one: TokenGroup, other: TokenGroup, threshold_pct: int
) -> np.ndarray:
    """Return a mask of member pairs that meet the Jaccard threshold. Both groups must have the same ``tokens``."""
    overlaps = np.zeros((len(one.sizes), len(other.sizes)), np.int64)
    for left, right in zip(one.incidence(), other.incidence()):
        overlaps += (left @ right.T).astype(np.int64)
    return 100 * overlaps >= threshold_pct * (
        one.sizes[:, None] + other.sizes - overlaps
    )


def _summarize_links(adjacency: np.ndarray, groups: list[TokenGroup]) -> Iterable[Link]:
    set_ids, doc_ids, copies = np.hstack(
        [(group.set_ids, group.doc_ids, group.copies) for group in groups]
    )
    roots = doc_ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(doc_ids):
        frontier = unvisited & (np.arange(len(roots)) == start)
        while frontier.any():
            roots[frontier], unvisited[frontier] = doc_ids[start], False
            frontier = unvisited & adjacency[frontier].any(axis=0)
    link_counts = adjacency @ copies
    return zip(
        *(
            values[link_counts > 0].tolist()
            for values in (set_ids, doc_ids, roots, link_counts)
        )
    )
