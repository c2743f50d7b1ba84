"""Quality filters for repetitive text, based on suffix array metrics.

Suffixes that start with the same repeated phrase form a suffix array interval in which every longest common prefix
(LCP) is at least as long as the phrase. The longest repeat starting at a word is therefore the larger of the LCPs
between its suffix and the two adjacent suffixes. This captures every maximal repeat, regardless of length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from filinglake.llm.batches import ColumnBatch, make_text_udf
from filinglake.llm.ragged import (
    to_list_array,
    span_coverage_mask,
    offsets_to_segment_ids,
    segment_sum,
)
from filinglake.llm.suffix_arrays import build_suffix_array, common_prefix_lengths
from filinglake.llm.words import ASCII_WHITESPACE, tokenize_texts

SYMBOL_BYTES = b"#*$%&|<>"
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NGRAM_WORDS = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_covered_words long, longest_repeat long, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. Percentages are relative to the word count, and all limits are inclusive."""

    min_words: int = 50
    max_phrase_pct: int = 50
    passage_words: int = 5
    max_covered_pct: int = 40
    max_repeat_words: int = 100

    def fails_basics(self, metrics: Column) -> Column:
        """Return whether the text is too short or has too many words in repeated trigrams."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_phrase_pct * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        """Return whether the text passes the basic checks and the limits on repeated passage coverage and length."""
        return (
            ~self.fails_basics(metrics)
            & (
                100 * metrics["n_covered_words"]
                <= self.max_covered_pct * metrics["n_words"]
            )
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def measure_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add a ``repetition`` struct column of per-document metrics, without a shuffle.

    Text is tokenized on ASCII whitespace and words are compared exactly. The struct fields are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in any occurrence of a repeat of three or more words;
    - ``spans``: union of the repeats of at least ``rules.passage_words`` words, as 0-based, end-exclusive word offsets;
    - ``n_covered_words``: number of words in those spans; ``longest_repeat``: length in words, overlaps allowed.

    Each row is processed independently and without truncation, so results do not depend on ids, duplicate rows or
    partitioning. All metrics are 0 for null or empty text. Empty input returns an empty DataFrame.
    """
    return documents.withColumn(
        "repetition", _compute_repetition_metrics(documents, rules)
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows whose text passes ``rules``, unchanged. Null and empty texts fail the minimum word count."""
    return documents.filter(rules.keeps(_compute_repetition_metrics(documents, rules)))


def _compute_repetition_metrics(documents: DataFrame, rules: RepetitionRules) -> Column:
    measure_batch = partial(measure_texts, passage_words=rules.passage_words)
    return make_text_udf(documents.sparkSession, measure_batch, METRICS_SCHEMA)(
        documents["text"]
    )


def measure_texts(texts: list[bytes], passage_words: int) -> ColumnBatch:
    """Compute repetition metrics for a batch of texts, using one suffix array with disjoint token ids per text."""
    tokens = tokenize_texts(texts)
    token_ids, offsets = tokens.terminated()
    segment_ids = offsets_to_segment_ids(offsets)
    token_ids += segment_ids * (len(tokens.vocabulary) + len(texts))
    suffix_array = build_suffix_array(token_ids)
    lcp = common_prefix_lengths(token_ids, suffix_array)
    repeat_lengths = np.empty_like(suffix_array)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))

    in_passage = span_coverage_mask(repeat_lengths * (repeat_lengths >= passage_words))
    boundaries = np.flatnonzero(np.diff(in_passage, prepend=False))
    word_positions = boundaries - offsets[segment_ids[boundaries]]
    spans = pa.StructArray.from_arrays(
        [word_positions[0::2], word_positions[1::2]], ["start", "end"]
    )
    return {
        "n_words": tokens.counts,
        "word_chars": [
            len(text.translate(None, ASCII_WHITESPACE + UTF8_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOL_BYTES)) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": segment_sum(
            span_coverage_mask(repeat_lengths * (repeat_lengths >= NGRAM_WORDS)),
            offsets,
        ),
        "n_covered_words": segment_sum(in_passage, offsets),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, offsets[:-1]),
        "spans": to_list_array(spans, segment_ids[boundaries[0::2]], len(texts)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(ASCII_WHITESPACE)]
    return len(lines) - len(set(lines))
