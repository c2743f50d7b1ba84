"""Detect periodic runs in text, such as generation loops and keyword stuffing, by block convolution.

For each power-of-two ``block_size``, a text is split into blocks of that many words, and ``convolution`` finds the
lags in ``[block_size, 2 * block_size)`` at which each block repeats. A run with a period in that range and four
repetitions contains two adjacent blocks that both repeat at its period and, by the Fine-Wilf periodicity lemma, at no
shorter lag. The shortest lag of each pair is therefore a seed, and extending the seeds word by word finds every run.
A text of n words takes O(n log^2 n) time regardless of its content, and no shuffle is needed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import evaluate_once, unique_column_name
from filinglake.llm.batches import ColumnBatch, make_arrow_udf, make_text_udf
from filinglake.llm.convolution import find_repeated_blocks
from filinglake.llm.ragged import to_list_array, span_coverage_mask, run_start_mask
from filinglake.llm.words import tokenize_texts

RUN_FIELDS = ("start", "length", "period")
COLLAPSE_RESULT_SCHEMA = (
    "text string, runs array<struct<start: long, length: long, period: long>>"
)
UNIT_STATS_SCHEMA = "unit string, period long, runs long, words long, longest long"
UNIT_STATS_ARROW_TYPE = pa.struct(
    {
        "unit": pa.string(),
        **dict.fromkeys(("period", "runs", "words", "longest"), pa.int64()),
    }
)
WORD_WITH_SPACE_PATTERN = re.compile(rb"\s*\S+")
# Small enough for a chunk's transforms to fit in the CPU cache.
CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class PeriodicityConfig:
    """Detection thresholds. A run must span at least ``min_words`` words and ``min_repetitions`` periods."""

    min_words: int = 6
    min_repetitions: int = 4

    def __post_init__(self):
        if self.min_repetitions < 4:
            raise ValueError(
                "Only a run of four or more repetitions is sure to hold two whole blocks."
            )

    def shortest_run(self, period: int | np.ndarray) -> np.ndarray:
        """Return the minimum length, in words, of a run with the given period."""
        return np.maximum(self.min_words, self.min_repetitions * period)


def collapse_runs(
    documents: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period, and list the detected runs in ``runs``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words with a given smallest
    ``period``; its ``start`` is a zero-based word offset. Runs are sorted by start, then period, and may overlap or
    nest. A word is removed, along with its leading whitespace, if it falls after the first period of any run that
    contains it.

    Rows are processed independently of their ids, so duplicate rows are preserved and empty input returns no rows.
    Null and empty texts have no runs and are unchanged. Long texts are searched in full, using about 150 bytes of
    memory per word; the transforms support up to 67 million words.
    """
    collapse_fn = partial(_collapse_chunk, periodicity=periodicity)
    result_col = unique_column_name(documents, "found")
    result_df = documents.withColumn(
        result_col,
        make_text_udf(
            documents.sparkSession, collapse_fn, COLLAPSE_RESULT_SCHEMA, CHUNK_BYTES
        )("text"),
    )
    return result_df.withColumns(
        {
            "text": F.coalesce(result_df[result_col]["text"], "text"),
            "runs": result_df[result_col]["runs"],
        }
    ).drop(result_col)


def aggregate_repeated_units(
    documents: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Aggregate the corpus's runs by repeated ``unit`` and ``period``, to help trace loops to their cause.

    A run can start at any word of its unit, so units are normalized to their lexicographically smallest rotation. Each
    has its counts of ``rows`` and ``runs``, the total ``words`` in those runs, the ``longest`` run length and the
    minimum ``doc_id``. Runs are detected as in :func:`collapse_runs`, and duplicate rows are all counted. Only units
    are shuffled, after partial aggregation in each task, so a very common unit does not create a hot key.
    """
    spark = documents.sparkSession
    collapse_udf = make_text_udf(
        spark,
        partial(_collapse_chunk, periodicity=periodicity),
        COLLAPSE_RESULT_SCHEMA,
        CHUNK_BYTES,
    )
    unit_stats_udf = make_arrow_udf(
        spark, _aggregate_runs_by_unit, f"array<struct<{UNIT_STATS_SCHEMA}>>"
    )

    def with_unit(run: Column) -> Column:
        return run.withField(
            "unit",
            F.slice("words", run["start"].cast("int") + 1, run["period"].cast("int")),
        )

    return (
        documents.select(
            "doc_id", "text", evaluate_once(collapse_udf("text")["runs"]).alias("runs")
        )
        .filter(F.size("runs") > 0)
        .withColumn(
            "words", evaluate_once(F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        )
        .select("doc_id", F.inline(unit_stats_udf(F.transform("runs", with_unit))))
        .groupBy("unit", "period")
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in ("runs", "words")),
            F.max("longest").alias("longest"),
            F.min("doc_id").alias("doc_id"),
        )
    )


def least_rotation(words: list[str]) -> list[str]:
    """Return the lexicographically smallest rotation in linear time.

    Two candidate starts are compared at a time, and the one that sorts later skips past their common prefix.
    """
    doubled = words + words
    best = 0
    candidate = 1
    prefix_length = 0
    while candidate < len(words) and prefix_length < len(words):
        best_word = doubled[best + prefix_length]
        candidate_word = doubled[candidate + prefix_length]
        if best_word == candidate_word:
            prefix_length += 1
        elif best_word < candidate_word:
            candidate = candidate + prefix_length + 1
            prefix_length = 0
        else:
            best = max(best + prefix_length + 1, candidate)
            candidate, prefix_length = best + 1, 0
    return doubled[best : best + len(words)]


def find_runs(
    symbols: np.ndarray, bounds: np.ndarray, periodicity: PeriodicityConfig
) -> np.ndarray:
    """Return a (start, length, period) row per run in concatenated texts, each terminated by a unique sentinel."""
    text_lengths = np.repeat(np.diff(bounds) - 1, np.diff(bounds))
    runs_by_block_size = [np.empty((0, 3), np.int64)]
    block_size = 1
    while len(
        positions := np.flatnonzero(
            text_lengths >= periodicity.shortest_run(block_size)
        )
    ):
        starts, lengths, periods = _find_periodic_spans(symbols[positions], block_size)
        runs_by_block_size.append(
            np.column_stack([positions[starts], lengths, periods])[
                lengths >= periodicity.shortest_run(periods)
            ]
        )
        block_size *= 2
    # Deduplicate: larger block sizes detect a long run again, at multiples of its period.
    runs = np.concatenate(runs_by_block_size)
    return runs[np.unique(runs[:, 0] * len(symbols) + runs[:, 1], return_index=True)[1]]


def _find_periodic_spans(
    symbols: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find and extend the seeds for one block size, returning the starts, lengths and periods of the spans."""
    padded = np.pad(symbols, (0, block_size - len(symbols) % block_size), mode="edge")
    block_repeats = find_repeated_blocks(
        np.ascontiguousarray(padded.reshape(-1, block_size).T)
    )
    pair_repeats = block_repeats[:, :-1] & block_repeats[:, 1:]
    seeds = np.flatnonzero(pair_repeats.any(axis=0))
    lags = block_size + pair_repeats[:, seeds].argmax(axis=0)

    # Adjacent seeds with the same lag belong to one span, which extends less than a block beyond them.
    is_span_start = run_start_mask(seeds - np.arange(len(seeds))) | run_start_mask(lags)
    starts = seeds[is_span_start] * block_size
    stops = (seeds[np.roll(is_span_start, -1)] + 2) * block_size
    periods = lags[is_span_start]

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        """Count the leading positions in each row whose word repeats one period later."""
        is_equal = symbols.take(positions, mode="wrap") == symbols.take(
            positions + periods[:, None], mode="wrap"
        )
        return np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)

    starts = starts - count_leading_matches(starts[:, None] - 1 - np.arange(block_size))
    stops = stops + count_leading_matches(stops[:, None] + np.arange(block_size))
    return starts, stops + periods - starts, periods


def _collapse_chunk(texts: list[bytes], periodicity: PeriodicityConfig) -> ColumnBatch:
    """Return the runs and the collapsed text for each text in a chunk. The text is null if it has no runs."""
    symbols, bounds = tokenize_texts(texts).terminated()
    starts, lengths, periods = find_runs(symbols, bounds, periodicity).T
    text_indices = np.searchsorted(bounds, starts, side="right") - 1

    removal_lengths = np.zeros(len(symbols), np.int64)
    np.maximum.at(removal_lengths, starts + periods, lengths - periods)
    keep_mask = ~span_coverage_mask(removal_lengths)
    collapsed_texts = [None] * len(texts)
    for text_index in np.unique(text_indices):
        body = texts[text_index].rstrip()
        retained_words = compress(
            WORD_WITH_SPACE_PATTERN.findall(body),
            keep_mask[bounds[text_index] : bounds[text_index + 1]].tolist(),
        )
        collapsed_texts[text_index] = b"".join(
            [*retained_words, texts[text_index][len(body) :]]
        ).decode(errors="replace")

    runs = pa.StructArray.from_arrays(
        [starts - bounds[text_indices], lengths, periods], RUN_FIELDS
    )
    return {
        "text": collapsed_texts,
        "runs": to_list_array(runs, text_indices, len(texts)),
    }


def _aggregate_runs_by_unit(runs_by_text: pa.ListArray) -> pa.ListArray:
    """Compute the run count, total length and maximum length per unit within each text."""
    unit_stats = []
    for runs in runs_by_text.to_pylist():
        lengths_by_unit = defaultdict(list)
        for run in runs:
            lengths_by_unit[
                " ".join(least_rotation(run["unit"])), run["period"]
            ].append(run["length"])
        unit_stats.append(
            [
                (*unit_key, len(lengths), sum(lengths), max(lengths))
                for unit_key, lengths in lengths_by_unit.items()
            ]
        )
    return pa.array(unit_stats, pa.list_(UNIT_STATS_ARROW_TYPE))
