"""Keyed, format-preserving surrogates for PII, implemented entirely with Spark expressions.

A *value* is a normalized entity: lowercased and, for numbers, stripped of separators.
"""

import hmac
import itertools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.llm.pii_patterns import GENDERED_SURNAME_SUFFIXES, GIVEN_NAMES
from filinglake.scaling.joins import join_aggregate, union_all
from filinglake.scratch import materialize

# Consonants and vowels used to generate synthetic words, by script.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bcdfghjklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфхш", "аеиоу"),
    "Greek": ("βγδθκλμνπρτφχ", "αεηιοω"),
}
# (female, male) suffixes for synthetic given names, by script.
GIVEN_NAME_SUFFIXES = {
    "Latin": ("a", "o"),
    "Cyrillic": ("а", "ий"),
    "Greek": ("α", "ος"),
}
# For other scripts, the first and last letter of the code point range to sample from.
LETTER_RANGES = {
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Han": "一丿",
    "Hangul": "가갛",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}
# Entity kinds whose separators are stripped during normalization.
KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")

# After this many consecutive collisions, treat the format as saturated and lengthen candidates by one character.
ATTEMPTS_PER_LENGTH = 6
MIN_NAME_STEM_LENGTH = 5


def build_surrogate_table(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value`` in ``entities``, whose ``gender`` may be null.

    Surrogates are unique within a kind and never equal a real input value. The built-in given name lists are too small
    to guarantee that, so those names are permuted within their list instead and never map to themselves. Any other
    given name is replaced by a synthetic one whose suffix matches the majority gender of its mentions. Email addresses
    that share a domain also share a surrogate domain, and a local part made of several names reuses their surrogates.
    """
    gender_score = F.sum(F.expr("int(gender = 'female') - int(gender = 'male')")).alias(
        "leaning"
    )
    values = materialize(
        entities.dropna(subset=["kind", "value"])
        .groupBy("kind", "value")
        .agg(gender_score)
    )
    is_email = F.col("kind") == "email"
    value = F.col("value")
    emails = values.filter(is_email).withColumn(
        "domain", F.substring_index(value, "@", -1)
    )
    domains = emails.selectExpr(
        "'domain' AS kind", "domain AS value", "0L AS leaning"
    ).distinct()

    name_mapping = _build_given_name_mapping(secret_key)
    is_builtin_name = (F.col("kind") == "given") & F.map_contains_key(
        name_mapping, value
    )
    permuted = values.filter(is_builtin_name).select(
        "kind", "value", name_mapping[value].alias("surrogate")
    )
    candidate = _generate_candidate(
        *map(F.col, ("kind", "value", "leaning", "seed", "slack"))
    )
    # A synthetic given name that matches a built-in one could be another name's surrogate, so force a retry.
    forced_collision = F.when(
        F.col("kind") == "given",
        F.when(F.map_contains_key(name_mapping, candidate), value),
    )
    generated = _assign_unique_surrogates(
        values.filter(~is_email & ~is_builtin_name).union(domains),
        F.coalesce(forced_collision, candidate),
        secret_key,
    )
    assigned = permuted.union(generated)

    local_part = F.concat(
        F.repeat(F.lit("0"), "slack"), F.substring_index(value, "@", 1)
    )
    local_part = F.coalesce(
        F.when(F.col("attempt") == 0, F.col("named")),
        _randomize_chars(local_part, F.col("seed")),
    )
    return assigned.union(
        _assign_unique_surrogates(
            _join_email_part_surrogates(emails, assigned),
            F.concat_ws("@", local_part, "new_domain"),
            secret_key,
        )
    )


def _assign_unique_surrogates(
    pending: DataFrame, candidate: Column, secret_key: str
) -> DataFrame:
    """Assign each value a unique surrogate by evaluating ``candidate``, retrying on collision.

    ``candidate`` is an expression over the input columns plus ``attempt``, ``seed`` and ``slack``. If several values
    generate the same unused candidate, the smallest value keeps it.
    """
    columns, assigned_dfs = pending.columns, []
    reserved = pending.selectExpr("kind", "value AS surrogate")
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("value"))
        )
        == 1
    )
    for attempt in itertools.count():
        seed = F.sha2(
            F.concat_ws(":", F.lit(secret_key), "kind", "value", F.lit(attempt)), 256
        )
        attempt_cols = {
            "attempt": F.lit(attempt),
            "seed": seed,
            "slack": F.lit(attempt // ATTEMPTS_PER_LENGTH),
        }
        candidates = union_all(
            [
                pending.withColumns(attempt_cols).select(
                    *columns, candidate.alias("surrogate")
                ),
                reserved,
            ]
        )
        candidates = materialize(
            candidates.withColumn("won", is_first).filter("value IS NOT NULL")
        )
        assigned_dfs.append(
            candidates.filter("won").select("kind", "value", "surrogate")
        )
        pending = candidates.filter("NOT won").select(*columns)
        reserved = reserved.union(assigned_dfs[-1].drop("value"))
        if pending.isEmpty():
            return union_all(assigned_dfs)


def _join_email_part_surrogates(emails: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Add each email's surrogate domain (``new_domain``) and name-based surrogate local part (``named``).

    ``named`` is null unless the local part has several words and all of them are names.
    """
    names = surrogates.filter("kind IN ('given', 'surname')").groupBy(
        F.col("value").alias("word")
    )
    pieces = F.split(F.substring_index("value", "@", 1), "(?=[._-])")
    words = emails.select("value", F.posexplode(pieces).alias("at", "piece"))
    words = words.withColumn("word", F.regexp_replace("piece", "^[._-]", ""))
    local_part_sql = "array_join(sort_array(collect_list(struct(at, replace(piece, word, name) AS piece))).piece, '')"
    local_parts = (
        join_aggregate(
            words,
            names.agg(F.min_by("surrogate", "kind").alias("name")),
            "word",
            "left",
        )
        .groupBy("value")
        .agg(
            F.expr(
                f"IF(count(name) = count(*) AND count(*) > 1, {local_part_sql}, NULL) AS named"
            )
        )
    )
    domains = surrogates.filter("kind = 'domain'").selectExpr(
        "value AS domain", "surrogate AS new_domain"
    )
    return materialize(
        join_aggregate(emails.join(local_parts, "value"), domains, "domain")
    )


def format_surrogate(
    kind: Column, original: Column, value: Column, surrogate: Column
) -> Column:
    """Format ``surrogate`` with the separators, prefix and capitalization that ``value`` has in ``original``."""
    chars = F.split(original, "")

    def substitute_char(char: Column, index: Column) -> Column:
        remaining = F.length(
            F.regexp_replace(F.substr(original, index + 1), r"\P{Alnum}", "")
        )
        is_value_char = char.rlike(r"\p{Alnum}") & (remaining <= F.length(value))
        return F.when(
            is_value_char,
            F.substr(surrogate, F.length(value) - remaining + 1, F.lit(1)),
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        original_char = F.substr(original, index + 1, F.lit(1))
        return F.when(original_char != F.lower(original_char), F.upper(char)).otherwise(
            char
        )

    with_separators = F.concat(
        F.array_join(F.transform(chars, substitute_char), ""),
        F.substr(surrogate, F.length(value) + 1),
    )
    value_shape, surrogate_shape = (
        F.regexp_replace(text, r"[\p{L}\p{N}]", "a") for text in (value, surrogate)
    )
    return (
        F.when(kind.isin(*KINDS_WITH_SEPARATORS), F.upper(with_separators))
        .when(original == F.upper(original), F.upper(surrogate))
        .when((kind == "email") & (value_shape != surrogate_shape), surrogate)
        .otherwise(_map_chars(surrogate, match_case))
    )


def _build_given_name_mapping(secret_key: str) -> Column:
    """Map each built-in given name to the next one in its list, cyclically, after ordering the list by HMAC."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        mapping |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.str_to_map(
        F.lit(
            ",".join(f"{name}:{replacement}" for name, replacement in mapping.items())
        )
    )


def _generate_candidate(
    kind: Column,
    value: Column,
    gender_score: Column,
    seed: Column,
    extra_length: Column,
) -> Column:
    """Generate a candidate surrogate. A positive ``extra_length`` samples from a larger space than the value's format."""
    padding = _randomize_chars(F.repeat(F.lit("0"), extra_length), F.reverse(seed))
    host = F.regexp_extract(value, r"^(.*)\.", 1)
    number = F.concat(
        F.left(value, F.lit(1)), _randomize_chars(F.substr(value, F.lit(2)), seed)
    )
    return (
        F.when(
            kind == "domain",
            F.concat(
                padding,
                _randomize_chars(host, seed),
                F.substr(value, F.length(host) + 1),
            ),
        )
        .when(
            kind.isin("given", "surname"),
            _generate_name(kind, value, gender_score, seed, extra_length),
        )
        .when(kind == "ipv4", _generate_ipv4_address(value, seed, extra_length))
        .when(kind == "ipv6", F.concat(_generate_ipv6_address(value, seed), padding))
        .when(kind == "iban", F.concat(_generate_iban(value, seed), padding))
        .when(
            (kind == "card") & (_with_luhn_check_digit(value) == value),
            F.concat(_with_luhn_check_digit(number), padding),
        )
        .otherwise(F.concat(number, padding))
    )


def _map_chars(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), func), ""
    )


def _seeded_random_int(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _random_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return F.substr(
        alphabet, _seeded_random_int(F.length(alphabet), seed, index) + 1, F.lit(1)
    )


def _randomize_chars(text: Column, seed: Column) -> Column:
    """Replace digits with random digits, vowels with vowels, and other letters with letters of the same script."""

    def randomize_char(char: Column, index: Column) -> Column:
        alphabet = F.when(char.rlike(r"\p{N}"), string.digits).when(
            char.rlike(r"\P{L}"), char
        )
        for script, (consonants, vowels) in CONSONANTS_AND_VOWELS.items():
            script_alphabet = F.when(F.lit(vowels).contains(char), vowels).otherwise(
                consonants
            )
            alphabet = alphabet.when(char.rlike(rf"\p{{Is{script}}}"), script_alphabet)
        for script, (first, last) in LETTER_RANGES.items():
            letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
            alphabet = alphabet.when(char.rlike(rf"\p{{Is{script}}}"), letters)
        return _random_char(alphabet.otherwise(string.ascii_lowercase), seed, index)

    return _map_chars(text, randomize_char)


def _generate_name(
    kind: Column,
    value: Column,
    gender_score: Column,
    seed: Column,
    extra_length: Column,
) -> Column:
    """Generate a name of similar length from alternating consonants and vowels in the same script, plus a suffix.

    A surname keeps its own gendered suffix. A given name gets the male suffix if ``gender_score`` is negative, and the
    female suffix if it is positive, or if the gender is unknown and the original name has the female suffix.
    """

    def lookup_by_script(pairs: dict[str, tuple[str, str]]) -> Column:
        matches = (
            F.when(value.rlike(rf"^\p{{Is{script}}}"), F.lit(list(pair)))
            for script, pair in pairs.items()
        )
        return F.coalesce(*matches, F.lit(list(pairs["Latin"])))

    alphabets = lookup_by_script(CONSONANTS_AND_VOWELS)
    suffixes = lookup_by_script(GIVEN_NAME_SUFFIXES)
    given_suffix = F.when(gender_score < 0, suffixes[1]).when(
        (gender_score > 0) | value.endswith(suffixes[0]), suffixes[0]
    )
    surname_suffix = F.regexp_extract(
        value, f"(?<=..)({'|'.join(GENDERED_SURNAME_SUFFIXES)})$", 1
    )
    suffix = F.when(kind == "given", given_suffix.otherwise("")).otherwise(
        surname_suffix
    )
    length = (
        F.greatest(F.length(value) - F.length(suffix), F.lit(MIN_NAME_STEM_LENGTH))
        + extra_length
    )
    stem = F.transform(
        F.sequence(F.lit(1), length),
        lambda index: _random_char(alphabets[(length - index) % 2], seed, index),
    )
    return F.concat(F.array_join(stem, ""), suffix)


def _generate_ipv4_address(value: Column, seed: Column, range_factor: Column) -> Column:
    """Generate an IPv4 address with the same number of digits per octet as ``value``.

    A positive ``range_factor`` allows octets of any length, and one greater than 1 allows octets above 255.
    """

    def random_octet(digits: Column, index: Column) -> Column:
        lower_bound, range_size = (
            F.element_at(F.lit(table), F.length(digits))
            for table in ([1, 10, 100], [9, 90, 155])
        )
        return F.when(
            range_factor == 0, lower_bound + _seeded_random_int(range_size, seed, index)
        ).otherwise(_seeded_random_int(256 * range_factor, seed, index))

    return F.array_join(
        F.transform(F.split(value, r"\."), random_octet).cast("array<string>"), "."
    )


def _generate_ipv6_address(value: Column, seed: Column) -> Column:
    """Generate an IPv6 address with the same layout and first two digits, which identify the address type."""

    def randomize_digit(digit: Column, index: Column) -> Column:
        return F.when((digit == ":") | (index < 2), digit).otherwise(
            _random_char(F.lit("0123456789abcdef"), seed, index)
        )

    return _map_chars(value, randomize_digit)


def _with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit of ``number`` with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: F.when(
            index % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and layout, and valid check digits."""
    country = F.left(value, F.lit(2))
    account = _randomize_chars(F.substr(value, F.lit(5)), seed)
    digits = _map_chars(
        F.concat(account, country, F.lit("00")), lambda char, _: F.conv(char, 36, 10)
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (10 * acc + digit.cast("int")) % 97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
