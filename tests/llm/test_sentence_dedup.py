import math
import random
import re
from collections import Counter
from itertools import accumulate, groupby
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filinglake.llm.jobs import repeated_span_removal
from filinglake.llm.sentence_dedup import (
    SENTENCE_PATTERN,
    SpanDedupConfig,
    remove_repeated_spans,
)
from tests.llm.corpora import (
    ODD_TEXTS,
    extra_columns_preserved,
    random_text,
    with_extra_columns,
)


def reference_sentence_dedup(rows, spans):
    """Deduplicate sentence spans by brute force, keeping the first occurrence in doc_id order."""

    def meets_threshold(span):
        size = sum(len(sentence.encode()) + 1 for sentence in span)
        return size >= (spans.enough_bytes or math.inf) or (
            len(span) >= spans.sentences and size >= spans.min_bytes
        )

    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        sentences = re.findall(r"\S.*?(?:(?<=[.!?])\s+|\n\s*|\Z)", text)
        normalized, removed = [
            " ".join(sentence.lower().split()) for sentence in sentences
        ], set()
        for start in range(len(normalized)):
            for stop in range(start + 1, len(normalized) + 1):
                span = tuple(normalized[start:stop])
                if meets_threshold(span[1:]) and meets_threshold(span[:-1]):
                    break
                if meets_threshold(span):
                    removed |= set(range(start, stop)) if span in seen else set()
                    seen.add(span)
        results[doc_id] = "".join(
            s for pos, s in enumerate(sentences) if pos not in removed
        ), len(removed)
    return results


@pytest.mark.parametrize(
    "sentences",
    [
        ["Pi is 3.14. ", "Really?! ", "Yes"],
        ['He said "go." ', "a line\n\n ", "next."],
        ["一つ。", "二つ！...", "三"],
    ],
)
def test_splits_on_sentence_boundaries(sentences):
    assert SENTENCE_PATTERN.findall("".join(sentences)) == sentences


@given(st.text('a.!。 \n\x1c )"', max_size=30))
def test_sentences_cover_text_without_gaps_or_overlaps(text):
    assert "".join(SENTENCE_PATTERN.findall(text)) == text.lstrip() and all(
        SENTENCE_PATTERN.findall(text)
    )


@pytest.mark.parametrize(
    "spans",
    [SpanDedupConfig(), SpanDedupConfig(3, 100, 150), SpanDedupConfig(2, 0, 10**9)],
)
def test_span_removal_matches_brute_force(frame, spans):
    rng = random.Random(17)
    sentence_pool = [
        random_text(rng, rng.choice([1, 3, 8, 14, 30])) + " é" for _ in range(7)
    ]
    texts = [
        "".join(
            rng.choice([str.upper, str.lower])(rng.choice(sentence_pool))
            + rng.choice([". ", ".\n"])
            for _ in range(count)
        )
        for count in rng.choices(range(14), k=60)
    ]
    rows = list(zip(rng.sample(range(-99, 99), 60), texts))
    actual = remove_repeated_spans(frame(rows).repartition(3), spans).collect()
    assert {
        row.doc_id: (row.text, row.removed.sentences) for row in actual
    } == reference_sentence_dedup(rows, spans)
    for row in actual:
        original = dict(rows)[row.doc_id]
        removed_positions = {
            pos for start, end in row.removed.spans for pos in range(start, end)
        }
        assert row.text == "".join(
            c for pos, c in enumerate(original) if pos not in removed_positions
        )
        assert row.removed.chars == len(removed_positions)


def test_handles_edge_case_rows(frame):
    rng = random.Random(18)
    passage, long_text = (
        ". ".join(random_text(rng, 10) for _ in range(count)) + ". "
        for count in (4, 20_000)
    )
    rows = [
        *enumerate(ODD_TEXTS),
        (20, passage),
        (20, passage),
        (20, "Other."),
        (21, long_text + passage),
        (None, passage),
    ]
    extra_columns = ("cuts", "place", "variant", "hash")
    actual = remove_repeated_spans(
        with_extra_columns(frame(rows), "removed", *extra_columns)
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [*rows[:-2], (21, long_text), (None, "")]
    )
    assert extra_columns_preserved(actual, *extra_columns)
    assert remove_repeated_spans(frame([])).isEmpty()


def test_null_id_rows_with_colliding_hashes_do_not_share_removals(spark, frame):
    rng = random.Random(19)
    passage, unique_passage = (
        ". ".join(random_text(rng, 10) for _ in range(4)) + ". " for _ in range(2)
    )
    # Generate enough suffixes to get a 32-bit hash collision between a duplicate text and a unique one.
    duplicate_df, unique_df = (
        spark.range(200_000)
        .selectExpr(f"concat('{text}', md5(string(id))) AS text")
        .selectExpr("*", "hash(text) AS h")
        for text in (passage, unique_passage)
    )
    _, duplicate_text, unique_text = duplicate_df.join(unique_df, "h").first()
    actual = remove_repeated_spans(
        frame([(0, passage), (None, duplicate_text), (None, unique_text)])
    ).collect()
    assert {row.text for row in actual} == {
        passage,
        duplicate_text.removeprefix(passage),
        unique_text,
    }


def test_deduplicates_four_short_sentences_but_not_two_long_ones(frame):
    short_text = (
        "Buy our pills now. Click the link below. Unsubscribe at any time. Thank you."
    )
    long_text = (
        f"{random_text(random.Random(20), 80)}. {random_text(random.Random(21), 80)}."
    )
    actual = remove_repeated_spans(
        frame([short_text, short_text, long_text, long_text])
    ).collect()
    assert [row.text for row in sorted(actual)] == [
        short_text,
        "",
        long_text,
        long_text,
    ]


def test_job_matches_brute_force_three_sentence_dedup(
    spark, sample_dir, sample_documents
):
    seen, expected = set(), {}
    for doc_id, text in sorted(
        (row["doc_id"], row["text"]) for row in sample_documents
    ):
        sentences = re.findall(r"\S.*?(?:(?<=[.!?])\s+|\n\s*|\Z)", text)
        words, normalized, removed = (
            re.findall(r"\S+\s*", text),
            text.lower().split(),
            set(),
        )
        sentence_ids = [
            i for i, sentence in enumerate(sentences) for _ in sentence.split()
        ]
        boundaries = list(
            accumulate((len(sentence.split()) for sentence in sentences), initial=0)
        )
        spans = set(zip(boundaries, boundaries[3:]))
        spans |= {
            (start, stop)
            for n in (1, 2)
            for start, stop in zip(boundaries, boundaries[n:])
            if stop - start >= 50
        }
        for window_start in range(len(words) - 49):
            if sentence_ids[window_start + 49] - sentence_ids[window_start] <= 3:
                start = min(
                    range(window_start, window_start + 21),
                    key=lambda pos: crc32(normalized[pos].encode()),
                )
                spans.add((start, start + 30))
        for start, stop in sorted(spans):
            span_words = tuple(normalized[start:stop])
            removed |= set(range(start, stop)) if span_words in seen else set()
            seen.add(span_words)
        n_fragments = sum(
            is_removed
            for (_, is_removed), _ in groupby(
                (sentence_id, pos in removed)
                for pos, sentence_id in enumerate(sentence_ids)
            )
        )
        expected[doc_id] = (
            "".join(word for pos, word in enumerate(words) if pos not in removed),
            n_fragments,
        )
    rows = repeated_span_removal(spark, sample_dir).collect()
    assert {row.doc_id: (row.text, row.removed_sentences) for row in rows} == expected


def test_job_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(
    spark, frame, tmp_path
):
    rng = random.Random(22)
    sentence_lengths = [
        [50],
        [25, 25],
        [1, 48, 1],
        [5, 20, 20, 5],
        [1, 16, 16, 16, 1],
        [200],
    ] * 5
    passages = [
        ". ".join(random_text(rng, n_words) for n_words in lengths)
        for lengths in sentence_lengths
    ]
    short_passage = random_text(rng, 29)
    originals, duplicates, below_threshold = (
        [
            f"{random_text(rng, rng.randrange(1, 40))} {passage} {random_text(rng, rng.randrange(1, 40))}."
            for passage in injected
        ]
        for injected in (passages, passages, [short_passage] * 5)
    )
    frame([*originals, *below_threshold, *duplicates, originals[1]]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    *rows, exact_duplicate = sorted(
        repeated_span_removal(spark, str(tmp_path)).collect()
    )
    assert [
        row.text for row in rows[: -len(duplicates)]
    ] == originals + below_threshold and exact_duplicate.text == ""
    for row, text, passage in zip(rows[-len(duplicates) :], duplicates, passages):
        removed_fragments = [text[start:end] for start, end in row.removed_spans]
        assert row.removed_sentences > 0 and all(
            fragment in f"{passage} " for fragment in removed_fragments
        )
        assert len("".join(removed_fragments).split()) >= max(
            30, len(passage.split()) - 40
        )
