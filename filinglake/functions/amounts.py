"""Parsing and formatting of amounts in accounting notation."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.columns import (
    AMOUNT_TYPE,
    ColumnOrExpr,
    to_column,
    nested_literal,
)

FOOTNOTE_MARKER_PATTERN = (
    r"(?<=[0-9.)])\s*(\([0-9a-z]{1,2}\)|\[[0-9a-z]{1,2}\]|[*†‡]+)\z"
)
CURRENCY_OR_WHITESPACE_PATTERN = r"[\p{Sc}\s\p{Z}]"
NEGATIVE_SIGN_PATTERN = r"[-(−–]"
DOT_THOUSANDS_PATTERN = r"\A[0-9]{1,3}(\.[0-9]{3}){2,}\z"
# Lowercase unit labels found in table captions, mapped to their multipliers.
UNIT_MULTIPLIERS = {
    "billions": 1_000_000_000,
    "millions": 1_000_000,
    "thousands": 1_000,
    "$000": 1_000,
    "000s": 1_000,
}


def parse_accounting_amount(cell: ColumnOrExpr) -> Column:
    """Parse the first number in a table cell after stripping dollar signs, commas and parentheses.

    An opening parenthesis anywhere or a leading hyphen makes it negative. The rule is deliberately
    simple and parses ``1,234(1)`` as -12341; :func:`parse_money` is the stricter alternative.
    """
    cell = to_column(cell)
    cleaned = F.regexp_replace(cell, r"[$,()]", "")
    digits = F.regexp_extract(
        cleaned, r"\A[^0-9.]*+([0-9]++\.?+[0-9]*+|\.[0-9]++)(?!\.)", 1
    )
    magnitude = F.when(digits != "", digits.try_cast(AMOUNT_TYPE))
    return F.when(cell.contains("(") | cleaned.startswith("-"), -magnitude).otherwise(
        magnitude
    )


def parse_money(cell: ColumnOrExpr) -> Column:
    """Parse a cell that contains only a monetary amount.

    Footnote markers and currency symbols are ignored. Any minus sign variant or an opening parenthesis
    makes the amount negative. Percentages, standalone dashes and words return null.
    """
    cleaned = F.regexp_replace(
        to_column(cell),
        f"{FOOTNOTE_MARKER_PATTERN}|{CURRENCY_OR_WHITESPACE_PATTERN}|,",
        "",
    )
    digits = F.regexp_extract(cleaned, rf"\A{NEGATIVE_SIGN_PATTERN}*([0-9.]+)\)?\z", 1)
    digits = F.when(
        digits.rlike(DOT_THOUSANDS_PATTERN), F.replace(digits, F.lit("."))
    ).when(digits != "", digits)
    sign = F.when(cleaned.rlike(rf"\A{NEGATIVE_SIGN_PATTERN}"), "-").otherwise("")
    return F.concat(sign, digits).try_cast(AMOUNT_TYPE)


def printed_scale(text: ColumnOrExpr) -> Column:
    """Return the multiplier for a caption such as ``(in thousands)``, defaulting to 1."""
    text = to_column(text)
    return (
        F.when(text.rlike("(?i)in millions"), 1_000_000)
        .when(text.rlike("(?i)in thousands"), 1_000)
        .otherwise(1)
    )


def unit_mark(text: ColumnOrExpr) -> Column:
    """Extract the first :data:`UNIT_MULTIPLIERS` key from text such as ``($ Millions)`` or ``($000s)``, or null."""
    return F.regexp_substr(
        F.lower(to_column(text)), F.lit("|".join(map(re.escape, UNIT_MULTIPLIERS)))
    )


def unit_multiplier(unit_label: ColumnOrExpr) -> Column:
    """Look up the multiplier for a label returned by :func:`unit_mark`, defaulting to 1."""
    return F.coalesce(
        nested_literal(UNIT_MULTIPLIERS, "map<string, int>")[to_column(unit_label)],
        F.lit(1),
    )


def format_money(amount: ColumnOrExpr) -> Column:
    """Format as whole dollars with thousands separators, like ``$-1,234``. Rounds half to even."""
    return F.concat(F.lit("$"), F.format_number(to_column(amount), 0))


def format_pct(percentage: ColumnOrExpr) -> Column:
    """Format with two decimals and no thousands separators, like ``1234.50%``. Rounds half to even."""
    return F.concat(
        F.replace(F.format_number(F.bround(to_column(percentage), 2), 2), F.lit(",")),
        F.lit("%"),
    )
