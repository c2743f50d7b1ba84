"""Tests for license scanning. The documents, copyright holders and corrupted license texts are synthetic."""

import re
from random import Random

import pytest

from filinglake.llm import jobs, license_texts, licenses
from filinglake.llm.license_texts import STANDARD_TEMPLATES, LicenseTemplate
from filinglake.llm.licenses import (
    drop_restricted_licenses,
    scan_licenses,
    strip_license_notices,
    create_templates_df,
)
from filinglake.scaling.joins import BROADCAST_ROWS_SETTING
from filinglake.scratch import materialize
from filinglake.session import session_settings
from tests.llm.corpora import (
    ODD_TEXTS,
    ascii_lower,
    extra_columns_preserved,
    random_text,
    with_extra_columns,
)

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_positions(phrase, words):
    phrase_words = tokenize(phrase)
    return [
        pos
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]


def expected_base_columns(doc_id, text):
    words = tokenize(text)
    matches = [
        (pos, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for pos in find_phrase_positions(phrase, words)
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_alignment(words, template):
    """Return the span covering all shared trigrams and its edit similarity, masking words outside those trigrams."""
    trigrams = set(zip(template, template[1:], template[2:]))
    matched_positions = {
        p + shift
        for p in range(len(words))
        if tuple(words[p : p + 3]) in trigrams
        for shift in range(3)
    }
    span = [
        words[pos] if pos in matched_positions else None
        for pos in range(min(matched_positions), max(matched_positions) + 1)
    ]
    max_length = max(len(span), len(template))
    return (
        min(matched_positions),
        max(matched_positions) + 1,
        (max_length - edit_distance(span, template)) / max_length,
    )


def apply_random_edits(rng, words, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([["other"], [], ["extra", words[pos]]])
    return words


@pytest.fixture
def scan(spark, frame):
    def collect_matches(texts, templates=STANDARD_TEMPLATES, **options):
        scanned_df = scan_licenses(
            frame(texts), create_templates_df(spark, templates), **options
        )
        return [row.matches for row in sorted(scanned_df.collect())]

    return collect_matches


def test_each_standard_template_matches_itself_but_not_similar_templates(scan):
    rng = Random(1)
    results = scan(
        [
            f"{random_text(rng, 7)}\n{template.text.upper()}\n{random_text(rng, 9)}"
            for template in STANDARD_TEMPLATES
        ]
    )
    fuzzy_templates = {
        template.name for template in STANDARD_TEMPLATES if template.min_score < 1
    }
    for template, matches in zip(STANDARD_TEMPLATES, results):
        assert (
            7,
            7 + len(tokenize(template.text)),
            template.name,
            template.label,
            1.0,
        ) in matches
        assert {match.template for match in matches} & fuzzy_templates <= {
            template.name
        }


def test_edited_license_span_and_score_match_brute_force_alignment(scan):
    rng = Random(2)
    template = tokenize(license_texts.MIT_GRANT)
    texts = [
        [
            *random_text(rng, 20).split(),
            *apply_random_edits(rng, template, i % 30),
            "end",
        ]
        for i in range(150)
    ]
    expected = [reference_alignment(words, template) for words in texts]
    assert 50 < sum(score >= 0.8 for _, _, score in expected) < 120
    for matches, alignment in zip(scan(map(" ".join, texts)), expected, strict=True):
        assert [(match.start, match.end, match.score) for match in matches] == [
            alignment
        ] * (alignment[2] >= 0.8)


def test_nearby_template_fragments_do_not_extend_or_suppress_match(scan):
    rng = Random(5)
    template = tokenize(license_texts.MIT_GRANT)
    cases = [
        (gap, notice) for gap in range(5, 25) for notice in (template, template[3:-3])
    ]
    texts = [
        [
            *template[:3],
            random_text(rng, gap),
            *notice,
            random_text(rng, gap),
            *template[-3:],
        ]
        for gap, notice in cases
    ]
    actual = [
        [(match.start, match.end, match.score) for match in matches]
        for matches in scan(map(" ".join, texts))
    ]
    assert actual == [
        [(3 + gap, 3 + gap + len(notice), len(notice) / len(template))]
        for gap, notice in cases
    ]


def test_labels_realistic_notice_variants(scan):
    custom_clause = license_texts.BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Acme Widgets of Springfield, Inc."
    )
    header = license_texts.GNU_HEADER.format(
        title="GNU General Public License", version="{}"
    )
    cases = {
        re.sub(r"[123]\.|\n", "\n * ", license_texts.BSD_GRANT + custom_clause): [
            "bsd-3-clause"
        ],
        header.replace("This program", "Frobnicator").format(2): ["gpl-2"],
        header.format(1): [],
        "Licensed under the terms of the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "Released under the Creative Commons Attribution-ShareAlike 4.0 International License.": [
            "cc-by-sa"
        ],
        license_texts.MIT_GRANT * 3
        + license_texts.ISC_GRANT: ["mit", "mit", "mit", "isc"],
        "The public may use the park under the terms of a license that the general granted free of charge.": [],
        " ".join(reversed(license_texts.MIT_GRANT.splitlines())): [],
    }
    assert [[match.label for match in matches] for matches in scan(cases)] == list(
        cases.values()
    )


def test_finds_all_exact_phrase_matches_including_overlaps(scan):
    rng = Random(3)
    phrases = ["a a a", "a b a b", "a b a b a b b", "b a"]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    results = scan(
        texts,
        [LicenseTemplate(phrase, "x", phrase, min_score=1.0) for phrase in phrases],
        gram_words=2,
    )
    for text, matches in zip(texts, results):
        expected = {
            (pos, phrase)
            for phrase in phrases
            for pos in find_phrase_positions(phrase, text.split())
        }
        assert sorted((match.start, match.template) for match in matches) == sorted(
            expected
        )


def test_handles_edge_case_templates(scan):
    template = LicenseTemplate(None, "own", "one two three four five", None, None)
    edge_cases = [
        template,
        template,
        template._replace(label=None),
        LicenseTemplate("a", "short", "one two"),
        LicenseTemplate("b", "null", None),
    ]
    assert scan(["One, two, three, four!", "one two"], edge_cases) == [
        [(0, 4, "own", "own", 0.8)],
        [],
    ]
    assert scan(["one two three"], []) == [[]]


def test_handles_edge_case_rows_and_column_name_collisions(spark, frame, tmp_path):
    notice = "CC-BY-NC, cc_by_nc; under the MİT license; écc by nc. Apache License, Version 2"
    long_text = f"{random_text(Random(4), 60_000)} {'under the MIT license ' * 3000}"
    records = [
        *enumerate(ODD_TEXTS),
        (None, notice),
        (1, notice),
        (1, notice),
        (1, "cc by"),
        (2, "nc"),
        (3, long_text),
    ]
    documents = with_extra_columns(
        frame(records), "row", "words", "hash", "template", "matches", "n_words", "base"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.license_scan(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in rows), key=str) == sorted(
        (expected_base_columns(*record) for record in records), key=str
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
        for row in rows
    )
    assert scan_licenses(frame([]), create_templates_df(spark)).collect() == []


def test_drops_rows_with_restricted_licenses_regardless_of_id(spark, frame):
    header = license_texts.GNU_HEADER.format(
        title="GNU General Public License", version=3
    )
    allowed_rows = [
        *enumerate(ODD_TEXTS),
        (None, "plain"),
        (50, "Under the MIT license."),
        (50, "Under the MIT license."),
    ]
    restricted_rows = [
        (None, "CC BY-NC"),
        (50, f"Under the MIT license. {header.replace('program', 'tool')}"),
        (1, "CC BY-NC"),
    ]
    documents = with_extra_columns(
        frame(allowed_rows + restricted_rows), "matches", "label"
    )
    rows = drop_restricted_licenses(
        documents, create_templates_df(spark), ["cc-by-nc", "gpl-3"]
    ).collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(allowed_rows, key=str)
    assert extra_columns_preserved(rows, "matches", "label")
    assert drop_restricted_licenses(frame([]), create_templates_df(spark), []).isEmpty()


def test_job_accepts_additional_templates(spark, frame, tmp_path):
    terms = "this text may be read aloud to cats on any day but never to dogs"
    frame([terms.replace("cats", "two cats")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([("cats", terms)], "label string, text string").write.parquet(
        f"{tmp_path}/own"
    )
    (row,) = jobs.license_scan(
        spark, str(tmp_path), more_templates=f"{tmp_path}/own"
    ).collect()
    assert (row.labels, row.spans, row.score) == ("cats", "cats:0:16", 15 / 16)


def test_large_template_table_is_joined_without_broadcast_or_python_udfs(
    spark, scan, monkeypatch, capsys
):
    texts = [f"x {license_texts.APACHE_HEADER} y", "cc by nc", None]
    broadcast_results = scan(texts)

    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(licenses, "materialize", explain_and_materialize)
    with session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        scan_licenses(
            spark.range(1).selectExpr("id AS doc_id", "string(id) AS text"),
            create_templates_df(spark),
        ).explain()
        plans = capsys.readouterr().out
        assert scan(texts) == broadcast_results
    assert "SortMergeJoin" in plans and not re.search(
        "Broadcast|Cartesian|Python|Arrow|Pandas|RDD", plans
    )


def test_job_matches_brute_force_on_sample_and_adds_labels(
    spark, sample_dir, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in jobs.license_scan(spark, sample_dir).collect()
    }
    extra_phrases = {
        "gnu general public license version 3": "gpl-3",
        "all rights reserved": "all-rights-reserved",
    }
    assert len(rows_by_id) == len(sample_documents)
    for document in sample_documents:
        row, words = rows_by_id[document["doc_id"]], tokenize(document["text"])
        assert row[:6] == expected_base_columns(document["doc_id"], document["text"])
        labels = sorted(
            label
            for phrase, label in (BASE_LICENSE_PHRASES | extra_phrases).items()
            if find_phrase_positions(phrase, words)
        )
        assert row.labels == ",".join(labels) and (
            0.6 <= row.score <= 1 if labels else row.score == 0
        )
    assert any("gpl-3" in row.labels for row in rows_by_id.values())


def test_strips_notices_and_keeps_their_labels(spark):
    mit = license_texts.MIT_GRANT.strip()
    isc = license_texts.ISC_GRANT.strip()
    long_text = random_text(Random(0), 30_000)
    cases = {
        f"/* {mit.upper()}\n\nÉté 😀, int Main();": ("/* Été 😀, int Main();", ["mit"]),
        f"One. {isc} Two! {mit} {isc}\n": ("One. Two! ", ["isc", "mit"]),
        mit.replace("merge, publish", "merge, print, publish"): ("", ["mit"]),
        "It is under the MIT license, I think.": (
            "It is under the MIT license, I think.",
            ["mit"],
        ),
        f"{long_text} {isc} end": (f"{long_text} end", ["isc"]),
        **{text: (text, []) for text in ODD_TEXTS},
    }
    duplicated_rows = [(None, text, text) for text in cases] * 2
    documents = spark.createDataFrame(
        duplicated_rows, "doc_id long, text string, was string"
    )
    colliding_columns = ("row", "words", "kept", "labels")
    rows = strip_license_notices(
        with_extra_columns(documents, *colliding_columns, "licenses"),
        create_templates_df(spark),
    ).collect()
    assert len(rows) == 2 * len(cases) and extra_columns_preserved(
        rows, *colliding_columns
    )
    for row in rows:
        assert (row.doc_id, row.text, row.licenses) == (None, *cases[row.was])
    assert (
        strip_license_notices(documents.limit(0), create_templates_df(spark)).collect()
        == []
    )


def test_stripping_matches_brute_force_for_overlapping_and_nested_spans(spark, capsys):
    rng = Random(1)
    phrases = {"a b a b": "long", "b a b a b a": "longer", "a a b": "short"}
    texts = [
        "".join(rng.choice("aAbB") + rng.choice([" ", ",\n"]) for _ in range(size))
        for size in range(120)
    ]
    templates = create_templates_df(
        spark,
        [
            LicenseTemplate(text, label, text, min_score=1.0)
            for text, label in phrases.items()
        ],
    )
    stripped_df = strip_license_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        templates,
        4,
    )
    rows = stripped_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        match_starts = {
            phrase: find_phrase_positions(phrase, tokenize(texts[row.doc_id]))
            for phrase in phrases
        }
        spans = [
            range(start, start + len(phrase.split()))
            for phrase in phrases
            for start in match_starts[phrase]
        ]
        removed_positions = {pos for span in spans if len(span) >= 4 for pos in span}
        words = re.findall(r"\w\W+", texts[row.doc_id])
        assert row.text == "".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        assert row.licenses == sorted(
            label for phrase, label in phrases.items() if match_starts[phrase]
        )
    stripped_df.explain()
    assert not re.search("Cartesian|Python|Arrow|Pandas", capsys.readouterr().out)
