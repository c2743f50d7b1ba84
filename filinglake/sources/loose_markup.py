"""Parse tables leniently, as a browser renders them, rather than by strict tag nesting.

A new cell implicitly closes the previous one, ``colspan`` and ``rowspan`` are honored, wrapper tables are unwrapped,
superscripts are excluded from numbers, and plain-text tables are supported. With no nesting to track, no Python
UDF is needed: everything runs as regular expressions and array functions within each document's row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import evaluate_once
from filinglake.sources.markup import ATTRIBUTES

# Matches "2023", "FY2023", "Fiscal 2023" or "Year ended June 30, 2023" and captures the year.
YEAR_LABEL = r"(?i:(?:FY|fiscal(?: year)?|(?:years? ended )?[a-z]{3,9}\.? [0-9]{1,2},) ?)?((?:19|20)[0-9]{2})"
# The HTML standard's colspan limit.
MAX_SPAN = 1000

TAG = rf"</?[a-zA-Z!]{ATTRIBUTES}>?"
BLOCK_TAG = rf"(?i)</?(?:h[1-6]|p|div|tr|li)\b{ATTRIBUTES}>"
CELL_START = r"(?i)<t[dh]\b"
SPAN_VALUE = r"""\s*=\s*["']?([0-9]{1,9}+)(?!%)"""
SPANS_ROWS = r"(?i)\browspan\b"
SLOTS_SCHEMA = "array<struct<text: string, rows_left: int>>"
# Unclosed comments, scripts and styles run to the end of the document; superscripts end with their cell or block.
NON_CONTENT_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)\b(?![^<>]*/>).*?(?:</\1\s*>|\z)"
    r"|sup\b[^<]*+(?:<(?!/?(?:sup|t[dhr]|table|h[1-6]|p|div)\b)[^<]*+)*+(?:</sup\s*>)?)"
)
WRAPPER_TABLE = rf"(?i)<table\b{ATTRIBUTES}>(?:\s*+<(?:tbody|tr|td)\b{ATTRIBUTES}>)++\s*+(?=<table\b)"

# The start or end of a section that may be plain text.
SECTION_BOUNDARY = r"(?i)(?=</?(?:pre|table)\b)"
YEAR_HEADER_LINE = rf"(?m)^\h*+(?={YEAR_LABEL}(?:\h++{YEAR_LABEL})*+\h*+\n)"
TYPED_START = "<table typed>"
TYPED_END = "</typed>"

# Ordered regex replacements that convert a section to plain text, and plain text to markup.
MARKUP_TO_TEXT = ((BLOCK_TAG, "\n"), (rf"{TAG}|\r", ""))
TEXT_TO_MARKUP = (
    # A year header line starts a table.
    (YEAR_HEADER_LINE, f"{TYPED_START}<tr><td><td>"),
    # The table ends at a blank line not followed by a line with amounts, or at the end of the section.
    (r"\n\h*+\n(?!.*\S(?:\h{2,}+|\t)[-$(0-9])|\z", f"{TYPED_END}<p>"),
    # Each line is a row, with cells delimited by a tab or two or more spaces.
    (r"\n\h*+", "<tr><td>"),
    (r"\h{2,}+|\t", "<td>"),
)

HEADING_FULL_STOP = r"(?i)\.(?=\s*+(?:</\w++>\s*+){0,4}</h[1-6]>)"
# A sentence ends with a period, and either its last word is lowercase or it is too long to be a title.
SENTENCE = r"(?s)\A(?=.*+(?<=\.))(?:.{120}|.*\b\p{Ll}\S*+\z)"


def split_tables(documents: DataFrame) -> DataFrame:
    """Return one row per table, with ``fetch_id``, ``table_no``, ``markup`` and a ``plain_text`` flag.

    ``titles`` holds the non-sentence text blocks (headings and captions) since the previous table, nearest
    first. ``earlier_titles`` holds the previous table's titles.
    """
    sections = F.split(
        F.regexp_replace(
            F.regexp_replace("html", NON_CONTENT_MARKUP, ""), WRAPPER_TABLE, ""
        ),
        SECTION_BOUNDARY,
    )
    markup = F.array_join(F.transform(sections, _plain_text_tables_to_html), "")
    # Each piece starts with a table's content and ends with the markup preceding the next table.
    pieces = F.transform(
        F.split(markup, r"(?i)<table\b"),
        lambda piece: F.split(piece, r"(?i)</table\s*>"),
    )
    tables_expr = f"""inline(transform(slice(pieces, 2, size(pieces)), (piece, i) -> struct(
                     i AS table_no, '<table' || substring_index(piece[0], '{TYPED_END}', 1) AS markup,
                     leads[i] AS titles, coalesce(get(leads, i - 1), array()) AS earlier_titles)))"""
    return (
        documents.select("fetch_id", evaluate_once(pieces).alias("pieces"))
        .withColumn(
            "leads", evaluate_once(F.transform("pieces", _extract_title_candidates))
        )
        .selectExpr("fetch_id", tables_expr)
        .withColumn("plain_text", F.col("markup").startswith(TYPED_START))
    )


def table_text(markup: str) -> Column:
    """Return the full text of the table in column ``markup``, with cells separated by spaces."""
    return _visible_text(F.regexp_replace(markup, CELL_START, " <td"))


def table_grid(markup: str) -> Column:
    """Parse the table in column ``markup`` into rows of slots: each cell's text, then a null per extra column spanned.

    A cell that spans multiple rows has empty text in all but the first.
    """

    def cell_to_slots(cell: Column) -> Column:
        def parse_span(attribute: str) -> Column:
            digits = F.regexp_extract(
                cell, rf"(?i)\A[^<]*?\b{attribute}{SPAN_VALUE}", 1
            )
            return F.least(F.concat(F.lit("0"), digits).cast("int"), F.lit(MAX_SPAN))

        def make_slot(text: Column) -> Column:
            return F.struct(
                text.alias("text"), parse_span("rowspan").alias("rows_left")
            )

        padding = F.array_repeat(
            make_slot(F.lit(None).cast("string")), parse_span("colspan") - 1
        )
        return F.concat(
            F.array(make_slot(_visible_text(F.concat(F.lit("<td"), cell)))), padding
        )

    def add_row(grid: Column, cells: Column) -> Column:
        return F.array_append(grid, _merge_rowspan_slots(F.element_at(grid, -1), cells))

    rows = F.transform(
        _split_after_matches(markup, r"(?i)<tr\b"),
        lambda row: F.transform(_split_after_matches(row, CELL_START), cell_to_slots),
    )
    initial_grid = F.array(F.array()).cast(f"array<{SLOTS_SCHEMA}>")
    rowspan_grid = F.aggregate(
        rows, initial_grid, add_row, lambda grid: F.slice(grid, 2, F.size(grid))
    )
    grid = F.when(F.col(markup).rlike(SPANS_ROWS), rowspan_grid).otherwise(
        F.transform(rows, F.flatten)
    )
    return F.transform(grid, lambda row: row["text"])


def _merge_rowspan_slots(previous_row: Column, cells: Column) -> Column:
    """Build a row's slots by placing its ``cells`` around the rowspans that continue from ``previous_row``."""

    def get_remaining_above(slots: Column) -> Column:
        return F.slice(previous_row, F.size(slots) + 1, F.size(previous_row))

    def carry_down(slot: Column) -> Column:
        text = F.when(slot["text"].isNotNull() | (slot["rows_left"] <= 1), "")
        return F.struct(text.alias("text"), (slot["rows_left"] - 1).alias("rows_left"))

    def add_cell(slots: Column, cell: Column) -> Column:
        is_free = F.array_append(
            F.transform(
                get_remaining_above(slots), lambda slot: slot["rows_left"] <= 1
            ),
            True,
        )
        active_rowspans = F.slice(
            get_remaining_above(slots),
            1,
            F.array_position(is_free, True).cast("int") - 1,
        )
        return F.concat(slots, F.transform(active_rowspans, carry_down), cell)

    def finish(slots: Column) -> Column:
        return F.concat(slots, F.transform(get_remaining_above(slots), carry_down))

    return F.aggregate(cells, F.array().cast(SLOTS_SCHEMA), add_cell, finish)


def _plain_text_tables_to_html(stretch: Column) -> Column:
    """Convert a section to table markup if it is plain text, i.e. it has a year header line and no cell tags."""

    def apply_replacements(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
        return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)

    text = apply_replacements(stretch, MARKUP_TO_TEXT)
    is_plain_text = (
        stretch.rlike(r"[0-9]\h*+\r?\n")
        & ~stretch.rlike(CELL_START)
        & text.rlike(YEAR_HEADER_LINE)
    )
    closing_tag = F.regexp_extract(stretch, r"(?i)\A</table\s*>", 0)
    return F.when(
        is_plain_text, F.concat(closing_tag, apply_replacements(text, TEXT_TO_MARKUP))
    ).otherwise(stretch)


def _extract_title_candidates(piece: Column) -> Column:
    def is_title_candidate(text: Column) -> Column:
        return (text != "") & ~text.rlike(SENTENCE)

    preceding_markup = F.regexp_replace(
        F.element_at(piece, -1), rf"(?s)\A typed>.*?{TYPED_END}|{HEADING_FULL_STOP}", ""
    )
    # Filter the raw blocks first to avoid decoding most paragraphs.
    blocks = F.transform(
        F.filter(F.split(preceding_markup, BLOCK_TAG), is_title_candidate),
        _visible_text,
    )
    return F.reverse(F.filter(blocks, is_title_candidate))


def _split_after_matches(markup: Column | str, pattern: str) -> Column:
    return F.filter(F.split(markup, pattern), lambda _, index: index > 0)


def _visible_text(markup: Column) -> Column:
    """Strip tags and collapse whitespace. Entities are decoded, best effort, by Spark's bundled Commons Text."""
    text = F.regexp_replace(F.regexp_replace(markup, r"(?i)<br\b", " <br"), TAG, "")
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), text
    )
    return F.trim(
        F.regexp_replace(
            F.coalesce(F.when(markup.contains("&"), decoded), text), r"[\s\p{Z}]+", " "
        )
    )
