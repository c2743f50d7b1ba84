import random
from collections import Counter
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from filinglake.llm.jobs import repetition_quality
from filinglake.llm.repetition import drop_repetitive, measure_repetition, measure_texts
from tests.llm.corpora import (
    ODD_TEXTS,
    extra_columns_preserved,
    random_text,
    split,
    with_extra_columns,
)


def repeated_ngram_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def reference_repetition_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_ngram_positions(words, 3)),
        "n_covered_words": len(repeated_ngram_positions(words, 5)),
        "longest_repeat": next(
            width
            for width in range(len(words) + 1)
            if not repeated_ngram_positions(words, width + 1)
        ),
    }


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "é# ", "b\r\n"]), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_metrics_and_spans_match_brute_force(texts):
    metrics = measure_texts([text.encode() for text in texts], 5)
    for i, text in enumerate(texts):
        assert {
            name: metrics[name][i] for name in reference_repetition_metrics(text)
        } == reference_repetition_metrics(text)
        covered = repeated_ngram_positions(split(text), 5)
        runs = [
            list(run)
            for is_covered, run in groupby(
                range(len(split(text))), covered.__contains__
            )
            if is_covered
        ]
        assert metrics["spans"][i].as_py() == [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ]


def test_handles_edge_case_rows(frame):
    documents_df = with_extra_columns(
        frame([*ODD_TEXTS, (None, "a b"), (3, "word")]), "n_words", "repetition"
    )
    rows = measure_repetition(documents_df).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and extra_columns_preserved(rows, "n_words")
    assert all(
        reference_repetition_metrics(row.text).items()
        <= row.repetition.asDict().items()
        for row in rows
    )
    assert (
        drop_repetitive(documents_df).isEmpty()
        and measure_repetition(frame([])).isEmpty()
    )


def test_filter_thresholds_are_inclusive(frame):
    def make_text_with_repeat(repeat_words, total_words):
        passage = [f"p{n}" for n in range(repeat_words)]
        return " ".join(
            [
                *passage,
                *(f"u{n}" for n in range(total_words - 2 * repeat_words)),
                *passage,
            ]
        )

    passing_texts = [
        make_text_with_repeat(0, 50),
        make_text_with_repeat(20, 100),
        make_text_with_repeat(100, 1000),
    ]
    failing_texts = [
        make_text_with_repeat(0, 49),
        make_text_with_repeat(20, 99),
        make_text_with_repeat(101, 1000),
    ]
    assert {
        row.text
        for row in drop_repetitive(frame(passing_texts + failing_texts)).collect()
    } == set(passing_texts)


def test_measures_very_long_texts_without_truncation():
    passage = random_text(random.Random(1), 200_000, vocabulary=10**9)
    metrics = measure_texts(
        [f"{passage} middle {passage}".encode(), b"spam " * 300_000], 5
    )
    assert metrics["longest_repeat"].tolist() == [200_000, 299_999]
    assert metrics["n_covered_words"].tolist() == [400_000, 300_000]


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    rows = {row.doc_id: row for row in repetition_quality(spark, sample_dir).collect()}
    assert len(rows) == len(sample_documents)
    for document in sample_documents:
        row = rows[document["doc_id"]]
        if row.longest_repeat < 30:
            assert (
                reference_repetition_metrics(document["text"]).items()
                <= row.asDict().items()
            )
        assert row.n_repeat_words == len(
            repeated_ngram_positions(split(document["text"]), 3)
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
