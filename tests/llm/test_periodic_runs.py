import hashlib
import time
from collections import defaultdict
from fractions import Fraction
from itertools import product
from random import Random

import numpy as np
import pytest

from filinglake.llm import jobs
from filinglake.llm.convolution import (
    PRIMITIVE_ROOTS,
    find_repeated_blocks,
    sum_squared_differences,
    transform,
)
from filinglake.llm.periodic_runs import (
    PeriodicityConfig,
    collapse_runs,
    aggregate_repeated_units,
    find_runs,
    least_rotation,
)
from filinglake.llm.words import tokenize_texts
from tests.llm.corpora import (
    ODD_TEXTS,
    extra_columns_preserved,
    random_text,
    split,
    with_extra_columns,
)


def reference_periodic_runs(words, config=PeriodicityConfig()):
    """Find periodic runs by brute force, keeping the smallest period when several yield the same span."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // config.min_repetitions + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[0::2]
        lengths = edges[1::2] - edges[0::2] + period
        long_enough = lengths >= max(config.min_words, config.min_repetitions * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def expected_report(doc_id, words):
    runs = reference_periodic_runs(words)
    best = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    best_run_fields = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (
        doc_id,
        len(runs),
        *best_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def detect_runs(texts, config=PeriodicityConfig()):
    symbols, bounds = tokenize_texts(
        [" ".join(words).encode() for words in texts]
    ).terminated()
    runs_by_text = [[] for _ in texts]
    for start, length, period in find_runs(symbols, bounds, config).tolist():
        text_idx = np.searchsorted(bounds, start, side="right") - 1
        runs_by_text[text_idx].append((start - bounds[text_idx], length, period))
    return runs_by_text


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = make_nested_repeats(rng, depth - 1) + rng.choices("abc", k=rng.randint(0, 2))
    return (unit * 6)[
        : rng.randint(3 * len(unit), 6 * len(unit))
    ] + make_nested_repeats(rng, rng.randrange(depth))


@pytest.mark.parametrize("prime", PRIMITIVE_ROOTS)
def test_transform_evaluates_polynomial_at_roots_of_unity(prime):
    for length in (1, 2, 32, 1 << 16):
        coefficients = np.random.default_rng(length).integers(prime - 99, prime, length)
        root = pow(PRIMITIVE_ROOTS[prime], (prime - 1) // length, prime)
        spectrum = transform(coefficients[:, None], prime)[:, 0]
        for frequency in {0, 1 % length, length - 1}:
            terms = (
                value * pow(root, frequency * i, prime)
                for i, value in enumerate(coefficients.tolist())
            )
            assert spectrum[frequency] == sum(terms) % prime


@pytest.mark.parametrize("prime", PRIMITIVE_ROOTS)
@pytest.mark.parametrize("size", [1, 2, 16])
def test_squared_differences_are_exact(prime, size):
    ids = np.random.default_rng(size).integers(0, 1 << 26, 7 * size)
    sums = sum_squared_differences(ids.reshape(-1, size).T, prime)
    for shift, block in product(range(size), range(5)):
        shifted = ids[(block + 1) * size + shift :][:size]
        assert (
            sums[shift, block]
            == np.square(ids[block * size :][:size] - shifted).sum() % prime
        )


def test_sum_divisible_by_first_prime_is_not_a_false_positive():
    prime = next(iter(PRIMITIVE_ROOTS))
    first_diff = next(
        root for root in range(1, 22_000) if ((prime - root * root) ** 0.5).is_integer()
    )
    blocks = np.array(
        [
            [0, 0],
            [first_diff, int((prime - first_diff * first_diff) ** 0.5)],
            [7, 7],
            [7, 7],
            [7, 8],
        ]
    ).T
    assert sum_squared_differences(blocks, prime)[0, 0] == 0
    assert np.argwhere(find_repeated_blocks(blocks)).tolist() == [[0, 2], [1, 2]]


def test_all_short_binary_sequences_match_brute_force():
    texts = [
        list(words) for length in range(14) for words in product("ab", repeat=length)
    ]
    assert detect_runs(texts) == [reference_periodic_runs(words) for words in texts]


def test_detects_exactly_four_repetitions_at_every_alignment():
    cases = [
        (offset, period)
        for period in (2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 32)
        for offset in range(2 * period)
    ]
    for offset, period in cases:
        words = [f"x{i}" for i in range(offset)] + [f"w{i}" for i in range(period)] * 4
        assert detect_runs([words]) == [[(offset, 4 * period, period)]]
        assert detect_runs([words[:-1], words[-1:]]) == [[], []]


@pytest.mark.parametrize(
    "rule", [PeriodicityConfig(), PeriodicityConfig(1, 4), PeriodicityConfig(20, 5)]
)
def test_nested_and_overlapping_runs_match_brute_force(rule):
    rng = Random(1)
    texts = [make_nested_repeats(rng, rng.randint(1, 4)) for _ in range(150)]
    expected = [reference_periodic_runs(words, rule) for words in texts]
    assert max(period for runs in expected for _, _, period in runs) > 256
    assert detect_runs(texts, rule) == expected


def test_detects_very_long_runs_in_subquadratic_time():
    unit = random_text(Random(2), 70_001, vocabulary=10**9).split()
    start_time = time.process_time()
    assert detect_runs([["a"] * 300_000, ["b", *unit * 4]]) == [
        [(0, 300_000, 1)],
        [(1, 280_004, 70_001)],
    ]
    assert time.process_time() - start_time < 30


def test_config_rejects_fewer_than_four_repetitions():
    with pytest.raises(ValueError, match="four"):
        PeriodicityConfig(min_repetitions=3)


def test_collapse_runs_preserves_surrounding_whitespace(frame):
    text = " Offer:\n\nbuy now\tbuy now buy  now buy now buy\nThe end. \n"
    (row,) = collapse_runs(frame([text])).collect()
    assert (row.text, row.runs) == (" Offer:\n\nbuy now\nThe end. \n", [(1, 9, 2)])


def test_handles_edge_case_rows_and_extra_columns(frame):
    periodic_text = "é 東京 " * 5
    records = [
        *enumerate(ODD_TEXTS),
        (None, periodic_text),
        (1, periodic_text),
        (1, periodic_text),
        (2, "no no " * 9),
    ]
    rows = collapse_runs(
        with_extra_columns(frame(records), "found", "runs", "start")
    ).collect()
    assert extra_columns_preserved(rows, "found", "start")
    for (doc_id, text), row in zip(records, rows, strict=True):
        runs = reference_periodic_runs(split(text))
        assert (row.doc_id, row.runs, split(row.text)) == (
            doc_id,
            runs,
            remove_repeated_words(split(text), runs),
        )
        assert runs or row.text == text
    assert jobs.summarize_periodic_runs(frame(records)).collect() == [
        expected_report(key, split(text)) for key, text in records
    ]
    assert jobs.summarize_periodic_runs(frame([])).collect() == []


def test_reports_first_run_with_max_exact_exponent(frame):
    units = [
        [f"{prefix}{i}" for i in range(period)]
        for prefix, period in (("a", 2001), ("b", 2000), ("c", 2000))
    ]
    words = [word for unit in units for word in unit * 4 + unit[:1]]
    (row,) = jobs.summarize_periodic_runs(frame([" ".join(words)])).collect()
    assert row[1:6] == (3, 8005, 8001, 2000, 4000)


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_documents):
    expected = [
        expected_report(row["doc_id"], split(row["text"])) for row in sample_documents
    ]
    assert sorted(jobs.periodic_run_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def min_rotation(words):
    return min(words[shift:] + words[:shift] for shift in range(len(words)))


def test_least_rotation_matches_brute_force_on_all_short_units():
    for size in range(1, 9):
        for words in map(list, product("abc", repeat=size)):
            assert least_rotation(words) == min_rotation(words)


def test_repeated_unit_aggregates_match_brute_force_across_rotations(spark):
    rng = Random(2)
    texts = [" ".join(rng.choices("ab", k=60)) for _ in range(60)] + ODD_TEXTS
    texts += [
        "buy é 😀\n" * 5,
        "😀 buy é " * 4 + "and" + " é 😀 buy" * 6,
        random_text(rng, 5000).join(["\t", " "]) * 4,
    ]
    records = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    runs_by_unit = defaultdict(list)
    for row_idx, (doc_id, text) in enumerate(records):
        for start, length, period in reference_periodic_runs(split(text)):
            unit = " ".join(min_rotation(split(text)[start : start + period]))
            runs_by_unit[unit, period].append((row_idx, length, doc_id))
    expected = []
    for unit, runs in runs_by_unit.items():
        row_indices, lengths, doc_ids = zip(*runs)
        expected.append(
            (
                *unit,
                len(set(row_indices)),
                len(runs),
                sum(lengths),
                max(lengths),
                min(set(doc_ids) - {None}),
            )
        )

    documents_df = with_extra_columns(
        spark.createDataFrame(records, "doc_id long, text string"),
        "runs",
        "words",
        "unit",
    )
    assert sorted(
        map(tuple, aggregate_repeated_units(documents_df).collect())
    ) == sorted(expected)
    assert ("buy é 😀", 3, 4, 7, 105, 18, len(texts) - 3) in expected
    assert aggregate_repeated_units(documents_df.limit(0)).collect() == []
