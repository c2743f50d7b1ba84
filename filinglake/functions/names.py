"""Normalization and matching of segment and region names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.columns import ColumnOrExpr, to_column

# Accented lowercase Latin letters and their unaccented equivalents.
ACCENTED_CHARS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
)
UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_CHARS
)


def name_key(name: ColumnOrExpr) -> Column:
    """Normalize a name to lowercase letters and digits, so that matching ignores whitespace and punctuation."""
    return F.regexp_replace(F.lower(to_column(name)), r"[^\p{L}\p{Nd}]", "")


def loose_name_key(name: ColumnOrExpr) -> Column:
    """Normalize like :func:`name_key`, but also strip accents, ``the`` and ``and`` (so that it matches ``&``)."""
    return F.translate(
        name_key(F.regexp_replace(to_column(name), r"(?i)\b(and|the)\b", "")),
        ACCENTED_CHARS,
        UNACCENTED_CHARS,
    )


def strip_footnote_marker(name: ColumnOrExpr) -> Column:
    """Remove a trailing footnote marker such as ``(a)`` or ``*``."""
    return F.regexp_replace(to_column(name), r"\s*(\([0-9a-z]\)|\*+)\z", "")


def starts_with_total(name: ColumnOrExpr) -> Column:
    """Check whether the name starts with ``total``, ignoring case."""
    return to_column(name).rlike(r"(?i)\Atotal")


def is_total_line(name: ColumnOrExpr) -> Column:
    """Check whether the name's first word marks a total row. A product name like ``TotalCare`` does not match."""
    return to_column(name).rlike(r"(?i)\A(totals?|subtotal|consolidated)\b")
