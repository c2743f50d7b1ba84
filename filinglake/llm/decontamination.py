"""Detect benchmark contamination in training documents, using suffix arrays of the training text.

The corpus is searched without a shuffle. Each task splits its documents into shards, builds a suffix array over each
shard's words, and binary-searches it for the suffixes of all benchmark items, up to the minimum match length. Matches
are then extended using the longest common prefix (LCP) array, so the cost of a copied item is roughly linear in its
length rather than quadratic. Words are compared exactly, not by hash.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import unique_column_name
from filinglake.llm.batches import ColumnBatch, make_text_udf
from filinglake.llm.ragged import (
    to_list_array,
    span_coverage_mask,
    expand_ranges,
    offsets_to_segment_ids,
    run_start_mask,
)
from filinglake.llm.suffix_arrays import (
    bisect_suffix_array,
    build_suffix_array,
    common_prefix_lengths,
)
from filinglake.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts, tokenize_texts
from filinglake.scaling.joins import join_aggregate, union_all
from filinglake.scratch import materialize

CONTAMINATION_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>,"
    " longest struct<words: long, start: long, item_id: string, item_start: long>"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for the contamination search. ``window`` is the number of consecutive words required for a match.

    Each task holds ``block_bytes`` of benchmark items, plus ``shard_bytes`` of the corpus or one Arrow batch,
    whichever is smaller.
    """

    window: int = 10
    shard_bytes: int = 4 << 20
    block_bytes: int = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    output_col: str = "contamination",
) -> DataFrame:
    """Add a struct column describing each document's overlap with the ``item_id`` and ``text`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match is ``config.window`` or more consecutive words of an item, or the whole of a shorter item. Fields:

    - ``n_words`` and ``hit_words``: the word count, and the sorted zero-based positions of the words inside any match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings; a null id becomes the empty string;
    - ``longest``: the longest match's length, start in the document, item id and start in the item; null if there is
      no match. Ties are broken by earliest document position, then smallest item id, then earliest item position.

    Null and empty texts have no words and never match, on either side. Each row is evaluated independently and in
    full, regardless of its id or length, and empty input yields empty output. A benchmark larger than
    ``config.block_bytes`` takes one pass over the corpus per block; for blocks after the first, only the matches are
    materialized, and they are merged back in a single join.
    """
    blocks = map(
        documents.sparkSession.sparkContext.broadcast,
        _iter_benchmark_blocks(benchmark, config.block_bytes),
    )
    annotated = documents.withColumn(
        output_col, _search_block(documents, next(blocks), config)
    )
    extra_matches = [
        _materialize_block_matches(documents, block, config) for block in blocks
    ]
    if not extra_matches:
        return annotated
    digest_col = unique_column_name(annotated, "digest")
    matches_col = unique_column_name(annotated, "more")
    matches_by_digest = (
        union_all(extra_matches)
        .groupBy("digest")
        .agg(F.collect_list("found"))
        .toDF(digest_col, matches_col)
    )
    return (
        join_aggregate(
            annotated.withColumn(digest_col, _text_digest()),
            matches_by_digest,
            digest_col,
            "left",
        )
        .withColumn(
            output_col,
            F.coalesce(
                F.aggregate(matches_col, F.col(output_col), _merge_findings),
                F.col(output_col),
            ),
        )
        .drop(digest_col, matches_col)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, unchanged."""
    contamination_col = unique_column_name(documents, "contamination")
    annotated = find_contamination(documents, benchmark, config, contamination_col)
    return annotated.filter(
        F.size(annotated[contamination_col]["hit_words"]) == 0
    ).drop(contamination_col)


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of tokenized benchmark items, sorted by id."""

    ids: list[str]
    words: TokenizedTexts

    @classmethod
    def of(cls, rows: list[tuple[str, bytes]]) -> Self:
        """Build a block from (id, UTF-8 text) pairs."""
        rows = sorted(rows)
        return cls(
            [item_id for item_id, _ in rows], _tokenize([text for _, text in rows])
        )


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return tokenize_texts(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Yield the distinct items in one or more hash-partitioned blocks, sized up front to be small enough to broadcast."""
    items = benchmark.filter("text != ''").selectExpr(
        "coalesce(string(item_id), '') AS id", "binary(text) AS text"
    )
    items = items.distinct()
    total_bytes = (
        items.selectExpr("sum(octet_length(id) + octet_length(text))").first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)) == block_index
        ).collect()
        yield BenchmarkBlock.of([(item_id, bytes(text)) for item_id, text in rows])


def _search_block(
    documents: DataFrame,
    block: Broadcast[BenchmarkBlock],
    config: DecontaminationConfig,
) -> Column:
    def find_matches(texts: list[bytes]) -> ColumnBatch:
        return search_shard(texts, block.value, config.window)

    return make_text_udf(
        documents.sparkSession, find_matches, CONTAMINATION_SCHEMA, config.shard_bytes
    )(documents["text"])


def _materialize_block_matches(
    documents: DataFrame,
    block: Broadcast[BenchmarkBlock],
    config: DecontaminationConfig,
) -> DataFrame:
    """Materialize the ``digest`` and ``found`` result of each distinct matching text, then unpersist the broadcast."""
    results = documents.select(
        _text_digest().alias("digest"),
        _search_block(documents, block, config).alias("found"),
    )
    matches = materialize(
        results.filter(F.size("found.hit_words") > 0).dropDuplicates(["digest"])
    )
    block.unpersist()
    return matches


def _text_digest() -> Column:
    return F.sha2("text", 256)


def _merge_findings(one: Column, other: Column) -> Column:
    def sort_key(match: Column) -> Column:
        return match.withField("words", -match["words"])

    prefer_first = other["longest"].isNull() | (
        sort_key(one["longest"]) <= sort_key(other["longest"])
    )
    return F.struct(
        one["n_words"].alias("n_words"),
        *(
            F.sort_array(F.array_union(one[field], other[field])).alias(field)
            for field in ("hit_words", "item_ids")
        ),
        F.when(prefer_first, one["longest"])
        .otherwise(other["longest"])
        .alias("longest"),
    )


def search_shard(texts: list[bytes], block: BenchmarkBlock, window: int) -> ColumnBatch:
    """Search one shard of texts for the items in ``block`` and return the ``CONTAMINATION_SCHEMA`` columns."""
    words = _tokenize(texts)
    symbols, offsets = words.terminated()
    item_symbols = (
        pc.index_in(block.words.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[block.words.ids]
    )
    doc_indices = offsets_to_segment_ids(offsets)
    item_indices = offsets_to_segment_ids(block.words.bounds)

    # For each shard position, record the longest matching window that starts there and its first benchmark position.
    lengths = np.zeros(len(symbols), np.int64)
    source_positions = np.zeros(len(symbols), np.int64)
    item_ids = [set() for _ in texts]
    is_matched = np.zeros(len(block.ids), bool)
    for length, suffixes, positions in _iter_matching_windows(
        symbols, item_symbols, block.words, window
    ):
        (
            lengths[positions],
            source_positions[positions],
            is_matched[item_indices[suffixes]],
        ) = (length, suffixes[0], True)
        matched_ids = {
            block.ids[item_index] for item_index in item_indices[suffixes].tolist()
        }
        for doc_index in set(doc_indices[positions].tolist()):
            item_ids[doc_index] |= matched_ids

    longest_matches = [None] * len(texts)
    hits = np.flatnonzero(span_coverage_mask(lengths))
    starts = np.flatnonzero(lengths)
    passage_index = _SharedPassageIndex(
        symbols,
        hits,
        item_symbols,
        np.flatnonzero(is_matched[item_indices]),
        item_indices,
    )
    lengths[hits] = np.where(
        lengths[hits] == window, passage_index.longest_from_each_hit(), lengths[hits]
    )
    starts = starts[np.lexsort((-lengths[starts], doc_indices[starts]))]
    for start in starts[run_start_mask(doc_indices[starts])]:
        length = lengths[start]
        doc_index = doc_indices[start]
        source_position = (
            passage_index.first_source(symbols[start : start + length])
            if length > window
            else source_positions[start]
        )
        item_index = item_indices[source_position]
        longest_matches[doc_index] = (
            length,
            start - offsets[doc_index],
            block.ids[item_index],
            source_position - block.words.bounds[item_index],
        )

    return {
        "n_words": words.counts,
        "hit_words": to_list_array(
            hits - offsets[doc_indices[hits]], doc_indices[hits], len(texts)
        ),
        "item_ids": [sorted(matched_ids) for matched_ids in item_ids],
        "longest": longest_matches,
    }


def _iter_matching_windows(
    symbols: np.ndarray, item_symbols: np.ndarray, items: TokenizedTexts, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the item windows that occur in the shard, shortest first. An item shorter than ``window`` is one window.

    Each distinct window is yielded once, as its length, the item suffixes that start with it, and its positions in
    the shard. The binary search is vectorized over all suffixes long enough to match.
    """
    suffix_array = build_suffix_array(symbols)
    windows_per_item = np.maximum(
        items.counts - window + 1, np.minimum(items.counts, 1)
    )
    suffixes = expand_ranges(items.bounds[:-1], windows_per_item)
    window_lengths = np.repeat(np.minimum(items.counts, window), windows_per_item)
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(suffix_array))

    for depth in range(window):
        target_symbols = item_symbols[suffixes + depth]
        low = bisect_suffix_array(
            symbols, suffix_array, low, high, depth, target_symbols
        )
        high = bisect_suffix_array(
            symbols, suffix_array, low, high, depth, target_symbols + 1
        )

        matches = np.flatnonzero((low < high) & (window_lengths == depth + 1))
        matches = matches[np.argsort(low[matches], kind="stable")]
        for match_group in np.split(
            matches, np.flatnonzero(run_start_mask(low[matches]))
        )[1:]:
            yield depth + 1, suffixes[match_group], suffix_array[
                low[match_group[0]] : high[match_group[0]]
            ]

        is_active = (low < high) & (window_lengths > depth + 1)
        suffixes = suffixes[is_active]
        window_lengths = window_lengths[is_active]
        low = low[is_active]
        high = high[is_active]


class _SharedPassageIndex:
    """A generalized suffix array over the shard's matched words (``hits``), followed by the matched items."""

    def __init__(
        self,
        symbols: np.ndarray,
        hits: np.ndarray,
        item_symbols: np.ndarray,
        source_positions: np.ndarray,
        item_indices: np.ndarray,
    ):
        # Prefix each run of hits and each item with a sentinel that does not occur on the other side.
        self.hit_places = np.arange(len(hits)) + np.cumsum(
            run_start_mask(hits - np.arange(len(hits)))
        )
        self.items_from = self.hit_places.max(initial=0) + 2
        self.item_places = (
            self.items_from
            + np.arange(len(source_positions))
            + np.cumsum(run_start_mask(item_indices[source_positions]))
        )
        self.symbols = np.full(self.item_places.max(initial=self.items_from) + 2, -1)
        self.symbols[: self.items_from], self.symbols[-1] = -2, -3
        self.symbols[self.hit_places], self.symbols[self.item_places] = (
            symbols[hits],
            item_symbols[source_positions],
        )
        self.sources, self.order = source_positions, build_suffix_array(self.symbols)
        self.item_order = self.order[self.order >= self.items_from]

    def longest_from_each_hit(self) -> np.ndarray:
        """Return the longest match length starting at each hit. The nearest item suffix in sort order has the largest LCP."""
        lcp = common_prefix_lengths(self.symbols, self.order)
        is_item = self.order >= self.items_from

        def lcp_with_previous_item(lcp: np.ndarray, is_item: np.ndarray) -> np.ndarray:
            segment_offsets = (np.cumsum(is_item) - is_item) * len(lcp)
            return np.minimum.accumulate(lcp - segment_offsets) + segment_offsets

        next_item_lcp = lcp_with_previous_item(np.roll(lcp, -1)[::-1], is_item[::-1])[
            ::-1
        ]
        lengths_by_position = np.empty_like(lcp)
        lengths_by_position[self.order] = np.maximum(
            lcp_with_previous_item(lcp, is_item), next_item_lcp
        )
        return lengths_by_position[self.hit_places]

    def first_source(self, passage: np.ndarray) -> int:
        """Return the word position of the first occurrence of ``passage`` in the benchmark block."""

        def prefix_at(position: int) -> list[int]:
            return self.symbols[position : position + len(passage)].tolist()

        low, high = (
            bisect_fn(self.item_order, passage.tolist(), key=prefix_at)
            for bisect_fn in (bisect_left, bisect_right)
        )
        return self.sources[
            np.searchsorted(self.item_places, self.item_order[low:high].min())
        ]
