# All credentials in this file are synthetic test data.
import base64
import hashlib
import math
import random
import re
import string

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filinglake.llm.jobs import secret_scan
from filinglake.llm.secret_scan import (
    SecretScanner,
    find_common_identifiers,
    find_secrets,
    mask_secrets_by_pattern,
    mask_findings,
)
from tests.llm.corpora import ODD_TEXTS, extra_columns_preserved, with_extra_columns

SCANNER = SecretScanner([], 0.9)
CODE_TEMPLATE = """import os

def connect(settings):
    client = Client(settings.endpoint, timeout=30)
    {}
    return client
"""
SECRET_TEMPLATES = [
    'signing_key = "{}"',
    "headers['X-Auth'] = '{}'",
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/main",
    "export DEPLOY_CREDENTIAL={}",
    "use ghp_{} for this",
]


def find_fixed_pattern_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length))


@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "api_key",
                "ſecret",
                "=",
                ": ",
                "'",
                "é😀",
                "abc",
                "AKIA",
                "0" * 8,
                " ",
            ]
        )
    )
)
def test_fixed_patterns_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        finding[:3] for finding in SCANNER.scan(text) if finding.kind != "novel"
    ] == find_fixed_pattern_spans(text)


@pytest.mark.parametrize("place", SECRET_TEMPLATES)
@pytest.mark.parametrize("surroundings", ["{}", CODE_TEMPLATE])
def test_detects_random_keys_in_sensitive_contexts(place, surroundings):
    rng = random.Random(place)
    for length in (20, 32, 40, 64) * 10:
        key = random_key(rng, length)
        text = surroundings.format(place.format(key))
        assert [
            text[finding.start : finding.end].endswith(key)
            for finding in SCANNER.scan(text)
        ] == [True]


@pytest.mark.parametrize(
    "line",
    [
        'signing_key = "your_signing_key_here"',
        'key_name = "DATABASE_CONNECTION_STRING"',
        'auth_handler = "defaultAuthenticationProvider"',
        'session_key = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "private_key_path = settings.endpoint.timeout",
        'checksum = "q8ZkT3vLw9XbN2mRc7YdH5pJ"',
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(line):
    assert SCANNER.scan(CODE_TEMPLATE.format(line)) == []


def test_context_and_corpus_identifiers_suppress_false_positives(frame):
    line = 'cache_key = "quokkaJumpVortexFjord"'
    text, text_with_context = CODE_TEMPLATE.format(line), CODE_TEMPLATE.format(
        f"# quokkaJump, VortexFjord\n    {line}"
    )
    assert [finding.kind for finding in SCANNER.scan(text)] == ["novel"]
    assert SCANNER.scan(text_with_context) == []
    identifiers = find_common_identifiers(
        frame(["call quokkaJumpVortex(a_b)"] * 3 + ["rarelyUsed rarelyUsed rarelyUsed"])
    )
    assert identifiers == ["quokkaJumpVortex"]
    assert SecretScanner(identifiers, 0.9).scan(text) == []


def test_detects_duplicated_key_and_pem_private_key():
    rng = random.Random(5)
    line = f'signing_key = "{random_key(rng, 32)}"\n'
    pem_block = f"-----BEGIN PRIVATE KEY-----\n{base64.encodebytes(rng.randbytes(900)).decode()}-----END PRIVATE KEY-----"
    assert [finding.kind for finding in SCANNER.scan(line + line + pem_block)] == [
        "novel"
    ] * 3


def test_handles_edge_case_rows(frame):
    secret_texts = [
        template.format(random_key(random.Random(6), 32))
        for template in SECRET_TEMPLATES
    ]
    texts = [
        *ODD_TEXTS,
        *secret_texts,
        "😀" * 500_000 + " PASSWD:hunter22",
        (None, "AKIA" + "A" * 16),
        (3, "f" * 24),
    ]
    rows = find_secrets(with_extra_columns(frame(texts), "secrets", "found")).collect()
    assert len(rows) == len(texts) and extra_columns_preserved(rows, "found")
    assert all(row.secrets == SCANNER.scan(row.text or "") for row in rows)
    assert sum(len(row.secrets) for row in rows) == len(secret_texts) + 3
    assert find_secrets(frame([]), find_common_identifiers(frame([]))).isEmpty()


def test_job_reports_fixed_patterns_and_ignores_prose(
    spark, sample_dir, sample_documents
):
    rows = {row.doc_id: row[1:6] for row in secret_scan(spark, sample_dir).collect()}
    for document in sample_documents:
        spans = find_fixed_pattern_spans(document["text"], group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert rows[document["doc_id"]] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_job_reports_full_match_spans_sorted_by_start(spark, frame, tmp_path):
    expected = {
        "😀 Password: 'hunter22'": "assign:2:21",
        f"token={'ab12' * 6}": "assign:0:30,hex:6:30",
        f"{'0' * 23}api_key=abcdef": "hex:0:24,assign:23:37",
        f"AKIA{'Z' * 11}TOKEN = abcdef passwd=short": "access:0:20,assign:15:29",
        None: "",
    }
    frame(list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(secret_scan(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]


def test_novelty_is_normalized_marginal_compressed_size():
    def compressed_size(text):
        dictionary = zstandard.ZstdCompressionDict(
            SCANNER.dictionary.as_bytes(), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        return len(
            zstandard.ZstdCompressor(19, dictionary, write_content_size=False).compress(
                text.encode()
            )
        )

    rng, (prefix, suffix) = random.Random(7), CODE_TEMPLATE.format(
        'password = "{}"'
    ).split("{}")
    cases = [
        (random_key(rng, 30), 64, True),
        (random_key(rng, 20, "0123456789abcdef"), 16, True),
    ]
    for value, alphabet_size, is_secret in [*cases, ("your_password_here", 64, False)]:
        added_bytes = compressed_size(f"{suffix}\n{prefix}{value}") - compressed_size(
            f"{suffix}\n{prefix}"
        )
        (finding,) = SCANNER.scan(prefix + value + suffix)
        assert (finding.kind, finding.novelty) == (
            "assign",
            pytest.approx(8 * added_bytes / len(value) / math.log2(alphabet_size)),
        )
        assert (finding.novelty >= 0.9) == is_secret


def test_job_detects_injected_keys_and_ignores_placeholders(
    spark, frame, sample_documents, tmp_path
):
    rng = random.Random(8)
    placeholders = [
        "your_signing_key_here",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
        "example_service_token",
    ]
    texts = []
    for i, document in enumerate(sample_documents):
        value = (
            random_key(rng, rng.choice([20, 32, 40]))
            if i % 2
            else rng.choice(placeholders)
        )
        offset = rng.randrange(len(document["text"]))
        texts.append(
            f"{document['text'][:offset]}\n{rng.choice(SECRET_TEMPLATES).format(value)}\n{document['text'][offset:]}"
        )
    frame(texts).write.parquet(f"{tmp_path}/documents.parquet")
    flagged_labels = [
        row.doc_id % 2
        for row in secret_scan(spark, str(tmp_path)).filter("n_novel > 0").collect()
    ]
    assert sum(flagged_labels) >= 0.9 * len(texts) / 2 and sum(
        flagged_labels
    ) >= 0.9 * len(flagged_labels)


def test_masking_replaces_only_detected_secrets(frame):
    key = "q8ZkT3vLw9XbN2mRc7YdH5pJ4sGf"
    pattern_cases = {
        f"é token={'ab12' * 8}, 😀 AKIA{'Z' * 16}; {'f' * 24}": "é token=<secret>, 😀 <secret>; <secret>",
        "Password: 'hunter22' passwd=short": "Password: '<secret>' passwd=short",
        f"use ghp_{key} for this": "use <secret> for this",
        **{
            template.format(key): template.format("<secret>")
            for template in SECRET_TEMPLATES[2:4]
        },
        **{text: text for text in ODD_TEXTS},
    }
    novel_text = SECRET_TEMPLATES[0].format(key)
    text_col = F.col("text")
    findings_df = find_secrets(frame([*pattern_cases, novel_text]))
    masked = findings_df.select(
        "text",
        mask_findings(text_col, F.col("secrets")),
        mask_secrets_by_pattern(text_col),
    ).collect()
    expected = [(before, after, after) for before, after in pattern_cases.items()]
    assert masked == [
        *expected,
        (novel_text, SECRET_TEMPLATES[0].format("<secret>"), novel_text),
    ]
