"""Deduplicate repeated passages across a corpus using a sliding window of sentences.

Only span hashes and offsets are shuffled to find duplicates. Very frequent passages are partially aggregated before
the shuffle, and adaptive query execution splits their skewed keys in the subsequent join.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import unique_column_name
from filinglake.llm.batches import (
    ColumnBatch,
    map_batches,
    iter_text_chunks,
    make_text_udf,
)
from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize

SENTENCE_PATTERN = re.compile(
    r"""(?=\S)
    (?: [^.!?。！？\n]++ | [.!?]++ ["'”’)\]]*+ (?=\S) )*+    # anything but an end; a mark inside a word is none
    [.!?。！？]*+ ["'”’)\]]*+ \s*+""",
    re.VERBOSE,
)
WORD = re.compile(r"\S+\s*")
MAX_POSITION = (1 << 63) - 1


@dataclass(frozen=True)
class SpanDedupConfig:
    """Span settings. By default, every window of ``sentences`` sentences is a span, regardless of its length.

    Two optional thresholds apply to the normalised text. Windows shorter than ``min_bytes`` are extended with more
    sentences, so that "Yes. No. Thanks." does not match by chance. A window that reaches ``enough_bytes`` is a span
    even if it has fewer sentences.

    A passage with long sentences, or one that starts and ends mid-sentence, may contain no full sentence window. If
    ``passage_words`` is set, each such passage of that many words gets its own span: a shingle three fifths of its
    length, starting at the candidate word with the lowest CRC-32 (leftmost on ties). This is winnowing (Schleimer,
    Wilkerson and Aiken, 2003): all copies of a passage select the same shingle, and overlapping passages usually do.
    A window of fewer than ``sentences`` whole sentences is also a span if it has at least ``passage_words`` words.
    Duplicates of that length are therefore always detected, while those shorter than a shingle are only detected by
    sentence windows.
    """

    sentences: int = 3
    min_bytes: int = 0
    enough_bytes: int | None = None
    passage_words: int | None = None

    @property
    def piece_words(self) -> int:
        """Length in words of the shingle that fingerprints a passage of ``passage_words`` words."""
        return self.passage_words - 2 * self.passage_words // 5


def remove_repeated_spans(
    documents: DataFrame, spans: SpanDedupConfig = SpanDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from each document, keeping the first occurrence in the corpus. No rows are dropped.

    A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace, and includes its trailing
    whitespace. Sentences are compared after lowercasing and collapsing whitespace. Every sentence starts one span and
    ends another, provided they fit in the text. The first occurrence is the earliest one in the document with the
    smallest id; null ids sort last, and all rows sharing the smallest id keep their occurrence.

    ``text`` is replaced with the deduplicated text. The added ``removed`` struct holds the removed ``spans`` as code
    point offsets into the original (end exclusive), along with their ``sentences`` and ``chars`` counts. Null texts
    and texts too short to contain a span are unchanged. Any longer text that duplicates an earlier one becomes empty.
    Very long texts are processed in full, and an empty input produces an empty output. If ``passage_words`` removes
    only part of a sentence, that part counts as one sentence.
    """
    keyed_df = documents.select(*_document_key(documents), "text")
    schema = (
        "place long, variant long, hash long, start int, end int, said_before boolean"
    )
    occurrences_df = materialize(
        map_batches(keyed_df, partial(_hash_spans, spans=spans), schema)
    )
    hash_stats_df = occurrences_df.groupBy("hash").agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    temp_col = unique_column_name(documents, "cuts")
    duplicates_df = (
        join_aggregate(
            occurrences_df, hash_stats_df.filter("times > 1").drop("times"), "hash"
        )
        .filter("place > first OR said_before")
        .groupBy("place", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias(temp_col))
    )

    position, text_hash = _document_key(documents)
    joined_df = documents.join(
        duplicates_df,
        (position == duplicates_df["place"]) & (text_hash == duplicates_df["variant"]),
        "left",
    )
    schema = "text string, spans array<struct<start: long, end: long>>, sentences long, chars long"
    # Pass null for texts with no duplicate spans to avoid serialising them to the Python worker.
    affected_text = F.when(F.col(temp_col).isNotNull(), F.col("text"))
    result = make_text_udf(documents.sparkSession, _remove_spans, schema)(
        affected_text, F.col(temp_col)
    )
    return (
        joined_df.drop(duplicates_df["place"], duplicates_df["variant"])
        .withColumn(temp_col, result)
        .withColumns(
            {
                "text": F.coalesce(F.col(temp_col)["text"], "text"),
                "removed": F.col(temp_col).dropFields("text"),
            }
        )
        .drop(temp_col)
    )


def _document_key(documents: DataFrame) -> tuple[Column, Column]:
    """Return the join key: the row's corpus position and a hash that distinguishes texts sharing an id."""
    position = F.coalesce(documents["doc_id"].cast("long"), F.lit(MAX_POSITION))
    return position.alias("place"), F.xxhash64(documents["text"]).alias("variant")


def iter_sliding_spans(
    text: str, spans: SpanDedupConfig
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the normalised content, start offset and end offset of each span in ``text``, ordered by start."""
    sentences = SENTENCE_PATTERN.findall(text)
    char_offsets = list(
        accumulate(map(len, sentences), initial=len(text) - len(text.lstrip()))
    )
    normalised = [
        " ".join(sentence.lower().split()).encode() + b" " for sentence in sentences
    ]
    content, byte_offsets = b"".join(normalised), list(
        accumulate(map(len, normalised), initial=0)
    )

    windows = set()
    enough_bytes = spans.enough_bytes or len(content) + 1
    for index, offset in enumerate(byte_offsets):
        default_bound = max(
            index + spans.sentences, bisect_left(byte_offsets, offset + spans.min_bytes)
        )
        windows.add(
            (
                index,
                min(default_bound, bisect_left(byte_offsets, offset + enough_bytes)),
            )
        )
        default_bound = min(
            index - spans.sentences,
            bisect_right(byte_offsets, offset - spans.min_bytes) - 1,
        )
        windows.add(
            (
                max(
                    default_bound, bisect_right(byte_offsets, offset - enough_bytes) - 1
                ),
                index,
            )
        )
    span_offsets = {
        (
            char_offsets[first],
            char_offsets[stop],
            byte_offsets[first],
            byte_offsets[stop],
        )
        for first, stop in windows
        if first >= 0 and stop <= len(sentences)
    }
    if spans.passage_words and (
        passage_spans := _find_passage_spans(normalised, spans)
    ):
        words = (word for sentence in sentences for word in WORD.findall(sentence))
        char_offsets = list(accumulate(map(len, words), initial=char_offsets[0]))
        byte_offsets = [
            0,
            *(
                np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" ")) + 1
            ).tolist(),
        ]
        span_offsets.update(
            (
                char_offsets[first],
                char_offsets[stop],
                byte_offsets[first],
                byte_offsets[stop],
            )
            for first, stop in passage_spans
        )
    for start, end, start_byte, end_byte in sorted(span_offsets):
        yield content[start_byte:end_byte], start, end


def _find_passage_spans(
    normalised: list[bytes], spans: SpanDedupConfig
) -> list[tuple[int, int]]:
    """Return the additional spans for ``passage_words`` as word offsets (end exclusive)."""
    boundaries = list(
        accumulate((sentence.count(b" ") for sentence in normalised), initial=0)
    )
    passage_words = spans.passage_words
    shingle_words = spans.piece_words
    word_spans = [
        span
        for size in range(1, spans.sentences)
        for span in zip(boundaries, boundaries[size:])
        if span[1] - span[0] >= passage_words
    ]

    # Count only sentence boundaries strictly inside a passage, as those at its edges can differ between copies.
    starts = np.arange(boundaries[-1] - passage_words + 1)
    inner_boundary_counts = np.searchsorted(
        boundaries, starts + passage_words
    ) - np.searchsorted(boundaries, starts, side="right")
    starts = starts[inner_boundary_counts <= spans.sentences]
    if len(starts):
        word_hashes = np.fromiter(map(crc32, b"".join(normalised).split()), np.uint32)
        shingle_offsets = np.lib.stride_tricks.sliding_window_view(
            word_hashes, passage_words - shingle_words + 1
        )[starts].argmin(axis=1)
        word_spans += [
            (start, start + shingle_words)
            for start in set((starts + shingle_offsets).tolist())
        ]
    return word_spans


def _hash_spans(
    batches: Iterable[pa.RecordBatch], spans: SpanDedupConfig
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for chunk_slice, texts in iter_text_chunks(batch["text"]):
            rows = []
            keys = (
                batch[name][chunk_slice].to_pylist() for name in ("place", "variant")
            )
            for position, text_hash, text in zip(*keys, texts):
                seen = set()
                for content, start, end in iter_sliding_spans(
                    text.decode(errors="replace"), spans
                ):
                    digest = xxhash.xxh3_64_intdigest(content) - (1 << 63)
                    rows.append(
                        (position, text_hash, digest, start, end, digest in seen)
                    )
                    seen.add(digest)
            if rows:
                yield dict(
                    zip(
                        ("place", "variant", "hash", "start", "end", "said_before"),
                        zip(*rows),
                    )
                )


def _remove_spans(texts: list[bytes], cuts: pa.ListArray) -> ColumnBatch:
    rows = []
    for encoded_text, row_spans in zip(texts, cuts):
        if not row_spans.is_valid:
            rows.append((None, [], 0, 0))
            continue
        text = encoded_text.decode(errors="replace")
        removed_spans = _merge_spans(
            zip(*(column.to_numpy().tolist() for column in row_spans.values.flatten()))
        )
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span),
            len(text),
        ]
        deduped_text = "".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        sentence_count = sum(
            len(SENTENCE_PATTERN.findall(text, start, end))
            for start, end in removed_spans
        )
        rows.append(
            (deduped_text, removed_spans, sentence_count, len(text) - len(deduped_text))
        )
    return dict(zip(("text", "spans", "sentences", "chars"), zip(*rows)))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
