# All names, addresses and numbers in this file are synthetic test data.
import re
from collections import Counter
from hashlib import sha256
from itertools import count, product
from random import Random

import pytest
from xxhash import xxh64_digest, xxh64_intdigest

from filinglake.llm.jobs import personal_data_surrogates
from filinglake.llm.pii import replace_personal_data
from filinglake.llm.pii_patterns import GIVEN_NAMES
from tests.llm.corpora import ODD_TEXTS, extra_columns_preserved, with_extra_columns

PII_KINDS_BY_VALUE = {
    "Jo.Doe7@Mail.example.org": ["email"],
    "jo.doe7@mail.example.org": ["email"],
    "иван@почта.рф": ["email"],
    "+1 (551) 555-0826": ["phone"],
    "551.555.0826": ["phone"],
    "+49 30 5550 1234": ["phone"],
    "4111 1111 1111 1111": ["card"],
    "4111111111111111": ["card"],
    "123-45-6789": ["ssn"],
    "192.0.2.17": ["ipv4"],
    "2001:db8::8a2e:7334": ["ipv6"],
    "DE89 3704 0044 0532 0130 00": ["iban"],
    "Maria Quellhorst met Peter J. Okonda-Lind. Later Ms. Quellhorst left, and Peter too.": (
        "given surname given surname surname surname given".split()
    ),
    "Dr. Quellhorst": ["surname"],
    "Ольга Смирнова, Иван Смирнов": ["given", "surname"] * 2,
    "Ελένη Παπαδοπούλου": ["given", "surname"],
    "Kevin Brown called Nancy Wilson.": ["given", "surname"] * 2,
    "Mrs. Nancy Wilson": ["given", "surname"],
    "Mr. Kevin Brown": ["given", "surname"],
    "JOHN SMITH": ["given", "surname"],
    "Smith, John": ["surname", "given"],
    "Maria van der Berg": ["given", "surname"],
    "John Smith (John.Smith@acme.example)": ["given", "surname", "email"],
    "o'brien@acme.example": ["email"],
    f"{'x' * 200}@acme.example": ["email"],
    "555 123 4567": ["phone"],
    "020 7946 0958": ["phone"],
}
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2024-01-15 costs 1,234.50 at 12:30:45.",
    "Pi is 3.1415926535897932",
    "The General Public License, 300.1.1.1, a@b",
    "Miss Universe lives on Paul Street, far from New York. Annual Report",
]


def layout(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def reference_surrogate_candidate(kind, value, seed, relaxation):
    def hash_mod(modulus, pos):
        digest = xxh64_digest(
            pos.to_bytes(4, "little"), xxh64_intdigest(seed.encode(), 42)
        )
        return int.from_bytes(digest, signed=True) % modulus

    if kind == "ipv4":
        ranges = [
            range(256 * relaxation) or range(10 ** (len(o) - 1), min(10 ** len(o), 255))
            for o in value.split(".")
        ]
        return ".".join(
            str(octet_range[hash_mod(len(octet_range), pos)])
            for pos, octet_range in enumerate(ranges)
        )
    number = value[0] + "".join(str(hash_mod(10, pos)) for pos in range(len(value) - 1))
    if kind == "card" and passes_luhn(value):
        return next(
            filter(passes_luhn, (number[:-1] + digit for digit in "0123456789"))
        )
    return number


def reference_surrogate_mapping(entities, key):
    """Assign a unique surrogate to each (kind, value) pair in sorted order, retrying on collisions."""
    key = sha256(key.encode()).hexdigest()
    used = set(entities)
    mapping = {}
    for attempt in count():
        for kind, value in sorted(entities - mapping.keys()):
            seed = sha256(f"{key}:{kind}:{value}:{attempt}".encode()).hexdigest()
            if (
                kind,
                candidate := reference_surrogate_candidate(
                    kind, value, seed, attempt // 6
                ),
            ) not in used:
                used.add((kind, candidate))
                mapping[kind, value] = candidate
        if len(mapping) == len(entities):
            return mapping, attempt


def pseudonymize_texts(spark, texts, key):
    documents_df = spark.createDataFrame(
        [(text, text) for text in texts], "original string, text string"
    )
    return {
        row.original: row for row in replace_personal_data(documents_df, key).collect()
    }


@pytest.fixture(scope="module")
def rows(spark):
    return pseudonymize_texts(spark, [*PII_KINDS_BY_VALUE, *NON_PII_TEXTS], "a key")


@pytest.fixture(scope="module")
def new(rows):
    return {original: row.text for original, row in rows.items()}


def test_replaces_pii_and_leaves_non_pii_unchanged(rows):
    assert {
        text: row.replaced for text, row in rows.items()
    } == PII_KINDS_BY_VALUE | dict.fromkeys(NON_PII_TEXTS, [])
    assert {text for text, row in rows.items() if row.text == text} == set(
        NON_PII_TEXTS
    )


def test_surrogates_preserve_format_and_have_valid_check_digits(new):
    free_form_kinds = ("given", "surname", "ipv6")
    formatted = [
        text
        for text, kinds in PII_KINDS_BY_VALUE.items()
        if kinds[0] not in free_form_kinds and text.isascii()
    ]
    assert [layout(new[text]) for text in formatted] == list(map(layout, formatted))
    assert new["+49 30 5550 1234"].startswith("+49 ") and re.fullmatch(
        r"[а-я]{4}@[а-я]{5}\.рф", new["иван@почта.рф"]
    )
    assert re.fullmatch(
        "20[0-9a-f]{2}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{4}", new["2001:db8::8a2e:7334"]
    )
    assert all(int(octet) < 256 for octet in new["192.0.2.17"].split("."))
    card = new["4111111111111111"]
    assert (
        sum(
            sum(divmod(int(digit) * (2 - pos % 2), 10))
            for pos, digit in enumerate(card)
        )
        % 10
        == 0
    )
    iban = new["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_surrogates_are_consistent_across_case_and_formatting(new):
    assert new["Jo.Doe7@Mail.example.org"].lower() == new["jo.doe7@mail.example.org"]
    assert digits(new["+1 (551) 555-0826"]) == "1" + digits(new["551.555.0826"])
    assert digits(new["4111 1111 1111 1111"]) == new["4111111111111111"]


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pseudonymized = next(text for original, text in new.items() if "met" in original)
    match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) J\. (\w+)-(\w+)\. Later Ms\. \2 left, and \3 too\.",
        pseudonymized,
    )
    assert (
        match[1] in GIVEN_NAMES["latin", "female"]
        and match[3] in GIVEN_NAMES["latin", "male"]
    )
    assert not {*match.groups()} & {"Maria", "Quellhorst", "Peter", "Okonda", "Lind"}
    assert new["Dr. Quellhorst"] == f"Dr. {match[2]}"
    match = re.fullmatch(
        "(.+) [А-Я][а-я]+ова, (.+) [А-Я][а-я]+ов", new["Ольга Смирнова, Иван Смирнов"]
    )
    assert (
        match[1] in GIVEN_NAMES["cyrillic", "female"]
        and match[2] in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch("(.+) [Α-Ω][α-ω]+ου", new["Ελένη Παπαδοπούλου"])[1]
        in GIVEN_NAMES["greek", "female"]
    )


def test_infers_gender_of_unlisted_names_from_titles_across_corpus(new):
    female_name = new["Mrs. Nancy Wilson"].removeprefix("Mrs. ")
    male_name = new["Mr. Kevin Brown"].removeprefix("Mr. ")
    assert (
        new["Kevin Brown called Nancy Wilson."] == f"{male_name} called {female_name}."
    )
    assert re.fullmatch("[A-Z][a-z]+a [A-Z][a-z]+", female_name) and re.fullmatch(
        "[A-Z][a-z]+o [A-Z][a-z]+", male_name
    )


def test_name_surrogates_are_consistent_across_variants_and_emails(new):
    match = re.fullmatch(
        r"(\w+) (\w+) \((.+)@([a-z]{4}\.example)\)",
        new["John Smith (John.Smith@acme.example)"],
    )
    given_name, surname, local_part, domain = match.groups()
    assert local_part == f"{given_name}.{surname}".lower() and new[
        "o'brien@acme.example"
    ].endswith(f"@{domain}")
    assert (new["JOHN SMITH"], new["Smith, John"]) == (
        f"{given_name} {surname}".upper(),
        f"{surname}, {given_name}",
    )
    assert " van der " in new["Maria van der Berg"] and domain != "acme.example"


def test_detects_synthetic_names_by_context_or_lookup_table(spark, frame):
    def random_name():
        return "".join(
            rng.choice("bdkmrtwxy") + rng.choice("aeiou") for _ in range(4)
        ).title()

    rng = Random(9)
    with_cue = [
        "Dear {}, we got your letter.",
        "{} said that it was late.",
        "The piece was written by {} last year.",
        "Please contact {} today.",
        "We spoke with {} on Monday.",
        "Name: {}",
        "Ms. {} has left.",
        "Regards,\n{}",
        "Yesterday {}, who died young, was honoured.",
    ]
    # A name with no context cue needs the lookup table, so recall is 0.9 without it.
    # The non-person templates must stay unchanged, giving a precision of 1.
    no_cue = "The prize went to {}."
    non_person = [
        "We sell {} in bulk.",
        "A letter from {} Street.",
        "Made by {} Systems.",
    ]
    templates = [*with_cue, no_cue, *non_person] * 30
    names = [(random_name(), random_name()) for _ in templates]
    documents_df = frame(
        [template.format(" ".join(name)) for template, name in zip(templates, names)]
    )
    people = [
        (given_name, "female")
        for template, (given_name, _) in zip(templates, names)
        if template not in non_person
    ]
    for lookup_df, expected in [
        (None, with_cue),
        (
            spark.createDataFrame(people, "name string, gender string"),
            [*with_cue, no_cue],
        ),
    ]:
        for row in replace_personal_data(
            documents_df, "a key", given_names=lookup_df
        ).collect():
            template, name = templates[row.doc_id], names[row.doc_id]
            pattern = re.escape(template).replace(
                r"\{\}", "([A-Z][a-z]+) ([A-Z][a-z]+)"
            )
            changed = [
                before != after
                for before, after in zip(name, re.fullmatch(pattern, row.text).groups())
            ]
            assert changed == [template in expected] * 2


def test_surrogates_are_deterministic_and_depend_on_key(spark, new):
    text = "123-45-6789"
    assert (
        pseudonymize_texts(spark, [text], "a key")[text].text
        == new[text]
        != pseudonymize_texts(spark, [text], "another key")[text].text
    )


def test_surrogates_are_unique_in_dense_value_space(spark):
    addresses = [".".join(octets) for octets in product("123", *["123456789"] * 3)]
    surrogates = {
        row.text for row in pseudonymize_texts(spark, addresses, "a key").values()
    }
    assert len(surrogates) == len(addresses) and not surrogates & set(addresses)


def test_numeric_surrogates_match_reference_with_collisions(spark):
    rng, formats = Random(10), [
        ("ssn", "###-##-####"),
        ("phone", "(###) ###-####"),
        ("ipv4", "1.#.#.#"),
    ]
    formats += [("card", "#### #### #### ####")]
    mentions = [
        (kind, fmt, "".join(rng.choices("123456789", k=fmt.count("#"))))
        for kind, fmt in formats * 250
    ]

    def to_entity(kind, fmt, raw_digits):
        return kind, (
            fmt.replace("#", "{}").format(*raw_digits) if kind == "ipv4" else raw_digits
        )

    def to_sentence(kind, fmt, value):
        return f"It is {value if kind == 'ipv4' else fmt.replace('#', '{}').format(*value)} again;"

    mapping, retries = reference_surrogate_mapping(
        {to_entity(*mention) for mention in mentions}, "a key"
    )
    pairs = [
        [
            to_sentence(*mention[:2], value)
            for value in (to_entity(*mention)[1], mapping[to_entity(*mention)])
        ]
        for mention in mentions
    ]
    expected = dict(
        map("\n".join, zip(pair, *rng.choices(pairs, k=2))) for pair in pairs
    )
    assert (
        retries > 0
        and {
            text: row.text
            for text, row in pseudonymize_texts(spark, expected, "a key").items()
        }
        == expected
    )


def test_handles_edge_case_rows(frame):
    long_text = "😀 word. " * 50_000
    rows = [
        *enumerate(ODD_TEXTS),
        *[(None, "at 192.0.2.1.")] * 2,
        (3, long_text + "192.0.2.1"),
    ]
    extra_columns = ("number", "row", "pieces", "kind")
    actual = replace_personal_data(
        with_extra_columns(frame(rows), "replaced", *extra_columns)
    ).collect()
    surrogate = next(row.text[3:-1] for row in actual if row.doc_id is None)
    expected = [
        (doc_id, text and text.replace("192.0.2.1", surrogate)) for doc_id, text in rows
    ]
    assert surrogate != "192.0.2.1" and Counter(row[:2] for row in actual) == Counter(
        expected
    )
    assert extra_columns_preserved(actual, *extra_columns)
    assert replace_personal_data(frame([])).isEmpty()


def test_job_replaces_all_pii_and_preserves_other_text(
    spark, sample_dir, sample_documents
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+",
        re.I,
    )
    report_df = personal_data_surrogates(spark, sample_dir)
    texts = {row.doc_id: row.text for row in report_df.collect()}
    pairs = set()
    for document in sample_documents:
        before = document["text"]
        after = texts[document["doc_id"]]
        assert pii_pattern.split(before) == pii_pattern.split(after)
        pairs |= set(zip(pii_pattern.findall(before), pii_pattern.findall(after)))
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
