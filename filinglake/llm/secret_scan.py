"""Detect credentials in text using three fixed patterns and a compression-based entropy score.

Random keys are incompressible, whereas names, paths and placeholders reuse substrings from the surrounding code or
from code in general. Each candidate in a sensitive context is therefore appended to its surrounding text and
compressed with zstandard, using a dictionary of identifiers. It is reported if it adds about as many bytes as a
random string over the same alphabet would.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.batches import make_text_udf

SECRET_KINDS = ("assign", "access", "hex", "novel")

ASSIGNMENT_PREFIX = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
ASSIGNED_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
ASSIGNMENT_PATTERN = re.compile(
    f"{ASSIGNMENT_PREFIX}({ASSIGNED_VALUE_CHAR}+)", re.ASCII
)
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Substrings of identifiers that typically hold credentials, and known service token prefixes.
SENSITIVE_NAMES = "key|token|secret|pass|pwd|auth|credential|signature|session|cookie|salt|private|bearer|webhook"
TOKEN_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|npm_|hf_|AIza|eyJ"

# Contexts in which a string may be a credential. Each pattern has a single capture group for the candidate.
SENSITIVE_CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.ASCII)
    for pattern in (
        rf"""(?i:{SENSITIVE_NAMES})[\w.-]{{0,32}}["']?\]?[ \t]*(?:=>|:=|[:=,(])[ \t]*["']([^\s"']{{12,}})["']""",
        rf"""(?i:{SENSITIVE_NAMES})[\w.-]{{0,32}}+["']?(?:[ \t]*[:=>][ \t]*| is | )([\w+/.~-]{{16,}}=*)""",
        r"\b(?:Bearer|Basic) +([\w+/.~-]{12,}=*)",
        r"://[^\s/:@]{0,64}:([^\s/@]{8,})@",
        rf"\b((?:{TOKEN_PREFIXES})[\w.-]{{16,}})",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
    )
)
# Texts that do not match this prefilter have no findings. It runs in Arrow, which is much faster than Python.
SECRET_PREFILTER_PATTERN = (
    rf"(?i:{SENSITIVE_NAMES})|{TOKEN_PREFIXES}|Basic |://|AKIA|[0-9a-f]{{24}}"
)

# Words commonly used in identifiers and placeholders.
COMMON_WORDS = """
    access account address admin algorithm api application args authentication authorization backend base bucket
    cache certificate change changeme client config configuration connection context credentials current data
    database default development directory dummy enabled encryption endpoint env environ environment example
    expiration factory field file from generate get handler header here host identifier index input insert internal
    key length load local localhost login manager message name none null number object options output parameter
    password path placeholder primary private process production profile project provider public redacted refresh
    replace request required resource response sample secret server service session settings signing storage store
    string system test this timeout token type user username value variable version with xxxxxxxx your
""".split()
COMPOUND_IDENTIFIER_PATTERN = (
    r"\b[a-z]{2,16}+(?:_[a-z]{2,16}+|[A-Z][a-z]{2,16}+){1,4}\b"
)

CONTEXT_CHARS = 1024
COMPRESSION_LEVEL = 19
SECRET_MASK = "<secret>"


class SecretFinding(NamedTuple):
    """A detected credential with its end-exclusive code point span and :meth:`SecretScanner.novelty` score.

    ``match_start`` is the offset of the full match: the key name for an assignment, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def find_common_identifiers(
    documents: DataFrame, top_n: int = 2048, min_documents: int = 3
) -> list[str]:
    """Return the ``top_n`` snake_case or camelCase identifiers by document frequency, breaking ties by name."""
    identifiers = F.array_distinct(
        F.regexp_extract_all("text", F.lit(COMPOUND_IDENTIFIER_PATTERN), 0)
    )
    counts_df = (
        documents.select(F.explode(identifiers).alias("name")).groupBy("name").count()
    )
    top_df = (
        counts_df.filter(F.col("count") >= min_documents)
        .orderBy(F.desc("count"), "name")
        .limit(top_n)
    )
    return [row["name"] for row in top_df.collect()]


def find_secrets(
    documents: DataFrame, identifiers: Sequence[str] = (), min_novelty: float = 0.9
) -> DataFrame:
    """Add a ``secrets`` column of findings, without a shuffle. Findings are sorted by start, then by kind as listed.

    - ``assign``: a value of six or more characters assigned to a password, secret, token or API key;
    - ``access``: a cloud access key id; ``hex``: 24 or more lowercase hexadecimal digits;
    - ``novel``: any other string in a sensitive context with a novelty of at least ``min_novelty``. Random strings
      score 1 or more. ``identifiers`` extends the built-in dictionary; see :func:`find_common_identifiers`.

    Every finding includes a ``novelty`` score, which distinguishes real keys from placeholders that match a pattern.
    Findings of the same kind do not overlap. Each row is scanned independently and in full, regardless of id or length.
    Null or empty text has no findings, and empty input returns an empty DataFrame. ``start`` and ``end`` delimit only
    the credential, which is the part that gets masked; ``match_start`` also includes the key name of an assignment.
    """
    identifiers = list(identifiers)

    def scan_batch(texts: list[bytes]) -> dict[str, list]:
        scanner = SecretScanner(identifiers, min_novelty)
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), SECRET_PREFILTER_PATTERN
        ).to_pylist()
        findings = [
            scanner.scan(text.decode(errors="replace")) if matched else []
            for text, matched in zip(texts, prefilter_mask)
        ]
        return {"found": findings}

    schema = "found array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"
    return documents.withColumn(
        "secrets",
        make_text_udf(documents.sparkSession, scan_batch, schema)("text")["found"],
    )


def mask_findings(text: Column, secrets: Column) -> Column:
    """Mask the ``secrets`` from :func:`find_secrets` in ``text``. Overlapping findings share a single mask."""

    def merge(acc: Column, secret: Column) -> Column:
        preceding_text = F.substr(
            text,
            (acc["end"] + 1).cast("int"),
            (secret["start"] - acc["end"]).cast("int"),
        )
        pieces = F.when(
            secret["start"] >= acc["end"], F.array_append(acc["pieces"], preceding_text)
        )
        return make_state(
            pieces.otherwise(acc["pieces"]), F.greatest(acc["end"], secret["end"])
        )

    def make_state(pieces: Column, end: Column) -> Column:
        return F.struct(pieces, end).cast("struct<pieces: array<string>, end: long>")

    def finish(acc: Column) -> Column:
        return F.array_join(
            F.array_append(acc["pieces"], F.substr(text, (acc["end"] + 1).cast("int"))),
            SECRET_MASK,
        )

    return F.when(
        F.size(secrets) > 0,
        F.aggregate(secrets, make_state(F.array(), F.lit(0)), merge, finish),
    ).otherwise(text)


def mask_secrets_by_pattern(text: Column) -> Column:
    """Mask the credentials in ``text`` that can be detected by regex alone, using a native Spark expression.

    Covers the three fixed patterns, tokens with a known service prefix, private keys, bearer tokens and passwords in
    URLs. Null text stays null.
    """
    digit_lookahead = r"(?=[\w+/.~-]{0,40}\d)"
    patterns = (
        rf"({ASSIGNMENT_PREFIX}){ASSIGNED_VALUE_CHAR}{{{MIN_ASSIGNED_VALUE_LENGTH},}}+",
        rf"(\b(?:Bearer|Basic) ++){digit_lookahead}[\w+/.~-]{{12,}}+=*+",
        r"(://[^\s/:@]{0,64}+:)[^\s/@]{8,}+(?=@)",
        r"(PRIVATE KEY-----\s++)[A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=]",
        rf"\b(?:{TOKEN_PREFIXES}){digit_lookahead}[\w.-]{{16,}}+",
        ACCESS_KEY_PATTERN.pattern,
        HEX_STRING_PATTERN.pattern,
    )
    # Cheap prefilter: a match of any pattern above contains one of these alternatives.
    may_contain_secret = text.rlike("[0-9:=]|AKIA|[a-f]{24}")
    return F.when(
        may_contain_secret,
        F.regexp_replace(text, "|".join(patterns), f"$1$2$3$4{SECRET_MASK}"),
    ).otherwise(text)


class SecretScanner:
    """Scans texts for credentials, reusing one zstandard compressor with a preloaded dictionary."""

    def __init__(self, identifiers: Sequence[str], min_novelty: float):
        self.min_novelty = min_novelty
        snake_case = "_".join(COMMON_WORDS)
        case_variants = [
            snake_case.upper(),
            snake_case.title().replace("_", ""),
            snake_case.replace("_", "-"),
            snake_case,
        ]
        content = "\n".join(
            [
                2 * string.digits,
                string.ascii_letters,
                *reversed(identifiers),
                *case_variants,
            ]
        )
        self.dictionary = zstandard.ZstdCompressionDict(
            content.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        self.compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, self.dictionary, write_content_size=False
        )

    def scan(self, text: str) -> list[SecretFinding]:
        """Return all findings in ``text``."""
        findings = [
            SecretFinding(
                kind,
                *match.span(group),
                self.novelty(text, *match.span(group)),
                match.start(),
            )
            for kind, match, group in _match_fixed_patterns(text)
        ]
        reported_mask = bytearray(len(text))
        for finding in findings:
            reported_mask[finding.start : finding.end] = b"\1" * (
                finding.end - finding.start
            )

        candidates = {
            match.span(1)
            for pattern in SENSITIVE_CONTEXT_PATTERNS
            for match in pattern.finditer(text)
        }
        last_end = 0
        for start, end in sorted(candidates, key=lambda span: (span[0], -span[1])):
            if start >= last_end and 0 in reported_mask[start:end]:
                novelty = self.novelty(text, start, end)
                if novelty >= self.min_novelty:
                    findings.append(SecretFinding("novel", start, end, novelty, start))
                    last_end = end
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bits a span adds to its compressed context, divided by the entropy of an equal-length random string.

        Other occurrences of the span are removed from the context so that a repeated key is still detected.
        """
        candidate = text[start:end]
        context = (
            text[end : end + CONTEXT_CHARS]
            + "\n"
            + text[max(0, start - CONTEXT_CHARS) : start]
        )
        context = context.replace(candidate, "")
        context_size, combined_size = (
            len(self.compressor.compress(part.encode()))
            for part in (context, context + candidate)
        )
        return (
            8
            * (combined_size - context_size)
            / (len(candidate.encode()) * math.log2(_alphabet_size(candidate)))
        )


def _match_fixed_patterns(text: str) -> Iterator[tuple[str, re.Match, int]]:
    """Yield ``(kind, match, group)`` for each match, where ``group`` is the regex group holding the credential."""
    yield from (
        ("assign", match, 1)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    yield from (("access", match, 0) for match in ACCESS_KEY_PATTERN.finditer(text))
    yield from (("hex", match, 0) for match in HEX_STRING_PATTERN.finditer(text))


def _alphabet_size(candidate: str) -> int:
    """Return the size of the smallest common alphabet that covers ``candidate``.

    Base 36 requires a digit, so non-hex strings of only letters need higher entropy to be reported.
    """
    if re.fullmatch(r"[0-9a-f-]+|[0-9A-F-]+", candidate):
        return 16
    if re.fullmatch(r"(?=.*[0-9])(?:[0-9a-z]+|[0-9A-Z]+)", candidate):
        return 36
    return 64 if candidate.isascii() else 256
