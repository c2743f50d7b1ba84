"""A lenient fallback parser for revenue tables that the standard parser misreads.

It works on tables as a browser renders them, and handles reworded titles, year labels like ``FY2023``,
cells that span several columns or rows, currency symbols in separate cells, footnote markers, and units written like
``(in billions)``, ``($ millions)`` or ``($000s)``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.amounts import parse_money, unit_mark, unit_multiplier
from filinglake.functions.columns import TOTAL, evaluate_once
from filinglake.functions.names import is_total_line, name_key, strip_footnote_marker
from filinglake.sources.loose_markup import (
    SPANS_ROWS,
    YEAR_LABEL,
    split_tables,
    table_grid,
    table_text,
)

# Patterns that identify a table's kind.
KIND_PATTERNS = {
    "geographic": r"(?i)geograph|by (region|country|destination)|markets served",
    "segment": r"(?i)segment|lines? of business|by (division|business)",
}
# Patterns that identify the reported measure.
REVENUE_PATTERN = (
    r"(?i)(?<!cost of |costs of |deferred |unearned )\b(revenues?|sales|turnover)\b"
)
OTHER_MEASURES_PATTERN = (
    r"(?i)\b(assets|backlog|costs?|deferred|depreciation|earnings|ebitda?|employees|expenditures|expenses|goodwill"
    r"|income|liabilities|loss|margins?|profits?|property|staff|taxes|unearned)\b"
)
# Matches generic captions, such as units or periods, that do not identify the table's topic.
CAPTION_ONLY_PATTERN = r"(?i)\A\(.*\)\z|:\z|\b(thousands|[mb]illions)\b|\$000|\b(years?|months) ended\b|\bunaudited\b"
# Matches the trailing clause of a caption like "(in millions; staff in thousands)", which does not describe the amounts.
UNIT_EXCEPTION_PATTERN = r"(?i)(?<=thousands|[mb]illions)(;|,? except\b).*"
WORD = r"\p{L}{2}"

# The irregularities reported in ``layout``, each mapped to the SQL condition that detects it.
LAYOUT_CONDITIONS = {
    "plain_text": "plain_text",
    "spanned_header": "size(array_compact(slot_years)) > size(array_compact(labels))",
    "spanned_rows": f"markup RLIKE r'{SPANS_ROWS}'",
    "labelled_years": "array_contains(zip_with(header, labels, (text, year) -> text != string(year)), true)",
    "currency_cells": "array_contains(flatten(rows), '$')",
    "unclosed_cells": "NOT plain_text AND markup NOT RLIKE '(?i)</t[dh]'",
}
TABLE_COLUMNS = (
    "fetch_id",
    "table_no",
    "kind",
    "titled",
    "says_revenue",
    "scale",
    "layout",
)
HEADER_COLUMNS = ("header_row", "slot_years", "grouped")


def read_irregular_tables(documents: DataFrame) -> DataFrame:
    """Extract the line items of every table that looks like a revenue breakdown, by ``fetch_id`` and ``table_no``.

    Each line has a ``kind``, ``row_pos``, ``year``, ``name``, printed ``value`` and ``scale``. ``titled`` is true
    if the kind came from the table's titles, ``says_revenue`` is true if they mention revenue, and ``layout`` lists
    the table's irregularities. Tables, sections and columns labelled with another measure are excluded.
    """
    return _extract_lines(
        _find_headers(_filter_breakdown_tables(split_tables(documents)))
    )


def select_best_tables(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the best table for each annual report and kind.

    Titled tables rank first, then those whose titles mention revenue. Ties go to the first table in the document.
    """
    sort_order = (F.desc("titled"), F.desc("says_revenue"), "table_no")
    rank_window = Window.partitionBy("filing_url", "kind").orderBy(*sort_order)
    return (
        reports.join(lines, "fetch_id")
        .withColumn("choice", F.rank().over(rank_window))
        .filter("choice = 1")
        .select(
            "filing_url",
            "kind",
            "row_pos",
            "year",
            "cik",
            "filing_date",
            "name",
            "value",
            "scale",
            "layout",
            F.expr(f"CAST(value * scale AS {TOTAL}) AS revenue"),
            is_total_line("name").alias("is_total"),
        )
    )


def filter_misparsed_tables(
    selected_lines: DataFrame, disclosures: DataFrame
) -> DataFrame:
    """Keep the tables with at least one line that is missing or misparsed in the standard ``disclosures``.

    Each line is ``confirmed``, ``corrected`` (see ``standard_value``) or ``recovered``. ``adds_up`` is true if the
    year's lines sum to the printed total, with a tolerance of one printed unit per line, and null if there is no total.
    """
    join_keys = ["filing_url", "kind", "year", "name_key"]
    standard_values = (
        disclosures.withColumn("name_key", name_key("name"))
        .groupBy(*join_keys)
        .agg(F.collect_set("value").alias("read"))
    )
    status = """CASE WHEN read IS NULL THEN 'recovered'
                     WHEN array_contains(read, value) THEN 'confirmed'
                     ELSE 'corrected' END"""
    window = "OVER (PARTITION BY filing_url, kind, year)"
    adds_up = f"abs(sum(IF(is_total, 0, value)) {window} - max(IF(is_total, value, NULL)) {window}) <= count(*) {window}"
    return (
        selected_lines.withColumn("name_key", name_key("name"))
        .join(standard_values, join_keys, "left")
        .withColumn("status", F.expr(status))
        .selectExpr(
            *selected_lines.columns,
            "status",
            "IF(status = 'confirmed', value, array_max(read)) AS standard_value",
            f"{adds_up} AS adds_up",
            "bool_or(status != 'confirmed') OVER (PARTITION BY filing_url, kind) AS misread",
        )
        .filter("misread")
        .drop("misread")
    )


def _filter_breakdown_tables(tables: DataFrame) -> DataFrame:
    """Keep the tables whose ``kind`` can be inferred from their ``context`` or, as a fallback, their own text.

    The context is the preceding titles, back to the nearest one with a topic, so a table with only captions inherits
    the previous table's topic. The nearest title that mentions a measure determines the table's measure.
    """

    def has_topic(title: Column) -> Column:
        return kind_of(title).isNotNull() | ~(
            title.rlike(CAPTION_ONLY_PATTERN) | title.rlike(REVENUE_PATTERN)
        )

    titles = F.when(
        F.size("titles") > 0, F.concat("titles", "earlier_titles")
    ).otherwise(F.col("titles"))
    topic_pos = F.array_position(
        F.array_append(F.transform(titles, has_topic), True), True
    ).cast("int")
    return (
        tables.withColumn("context", evaluate_once(F.slice(titles, 1, topic_pos)))
        .withColumn("says_revenue", extract_first_match(F.col("context"), is_revenue))
        .filter("says_revenue IS NOT FALSE")
        .withColumn(
            "kind", evaluate_once(extract_first_match(F.col("context"), kind_of))
        )
        .withColumn("titled", F.col("kind").isNotNull())
        .withColumn(
            "kind",
            evaluate_once(
                F.coalesce(
                    "kind", extract_first_match(F.array(table_text("markup")), kind_of)
                )
            ),
        )
        .filter("kind IS NOT NULL")
    )


def extract_first_match(texts: Column, extractor: Callable[[Column], Column]) -> Column:
    """Apply ``extractor`` to each element of ``texts`` and return the first non-null result."""
    return F.get(F.array_compact(F.transform(texts, extractor)), 0)


def kind_of(wording: Column) -> Column:
    """Return the breakdown kind that ``wording`` matches, or null if it matches none."""
    return F.coalesce(
        *(
            F.when(wording.rlike(pattern), kind)
            for kind, pattern in KIND_PATTERNS.items()
        )
    )


def is_revenue(wording: Column) -> Column:
    """Return true if ``wording`` mentions revenue, false if it mentions only other measures, and null otherwise."""
    has_other_measure = F.regexp_replace(wording, UNIT_EXCEPTION_PATTERN, "").rlike(
        OTHER_MEASURES_PATTERN
    )
    return F.when(wording.rlike(REVENUE_PATTERN), True).when(has_other_measure, False)


def _forward_fill(flags: Column) -> Column:
    """Replace each null in ``flags`` with the last non-null value. Leading nulls become true."""
    filled = F.aggregate(
        flags,
        F.array(F.lit(True)).cast("array<boolean>"),
        lambda acc, flag: F.array_append(acc, F.coalesce(flag, F.element_at(acc, -1))),
    )
    return F.slice(filled, 2, F.size(flags))


def _find_headers(tables: DataFrame) -> DataFrame:
    """Keep the tables with a row of year labels, adding the first such ``header_row`` and each column slot's year."""

    def parse_year_label(text: Column, slot: Column) -> Column:
        digits = F.regexp_extract(text, rf"\A{YEAR_LABEL}\z", 1)
        return F.when((slot > 0) & (digits != ""), digits.cast("int"))

    def parse_header(row: Column, row_pos: Column) -> Column:
        return F.struct(
            row_pos.alias("header_row"),
            row.alias("header"),
            F.transform(row, parse_year_label).alias("labels"),
        )

    headers = F.filter(
        F.transform("rows", parse_header),
        lambda row: F.exists(row["labels"], F.isnotnull),
    )
    # A year label applies to its own slot and to the null slots covered by its colspan.
    slot_years = """aggregate(sequence(0, size(header) - 1), CAST(array() AS array<int>), (covered, slot) ->
                        array_append(covered, IF(header[slot] IS NULL, get(covered, slot - 1), labels[slot])))"""
    # The row above the year labels may specify a measure for each group of columns.
    revenue_mask = _forward_fill(
        F.transform(F.expr("coalesce(get(rows, header_row - 1), array())"), is_revenue)
    )
    revenue_years = F.zip_with(
        F.expr(slot_years),
        revenue_mask,
        lambda year, flag: F.when(~flag.eqNullSafe(False), year),
    )
    # If the first column holds row group labels, the line names are in the second column.
    is_grouped = f"""get(labels, 1) IS NULL AND exists(slice(rows, header_row + 2, size(rows)),
                      slots -> (get(slots, 0) = '' AND get(slots, 1) RLIKE r'{WORD}') IS TRUE)"""
    return (
        tables.withColumn("rows", evaluate_once(table_grid("markup")))
        .select("*", F.inline(F.slice(headers, 1, 1)))
        .withColumn("slot_years", F.slice(revenue_years, 1, F.size("header")))
        .withColumn("grouped", F.expr(is_grouped))
        .withColumn(
            "scale",
            unit_multiplier(unit_mark("concat_ws('|', flatten(rows), context)")),
        )
        .withColumn(
            "layout",
            F.concat_ws(
                ",",
                *(
                    F.when(F.expr(cond), name)
                    for name, cond in LAYOUT_CONDITIONS.items()
                ),
            ),
        )
    )


def _extract_lines(tables: DataFrame) -> DataFrame:
    """Extract one line per named row and year, using the first amount under that year's label."""
    # A row wider than the header has currency symbols or parentheses in cells that the header does not span.
    aligned_slots = r"IF(size(slots) > size(slot_years), filter(slots, s -> (s RLIKE r'\A[\p{Sc})]\z') IS NOT TRUE), slots)"
    amounts = F.transform(
        F.expr("filter(slots, (text, slot) -> get(slot_years, slot) = year)"),
        parse_money,
    )

    def has_name_in_second_column(slots: Column) -> Column:
        return F.col("grouped") & F.coalesce(F.get(slots, 1).rlike(WORD), F.lit(False))

    def parse_section_header(slots: Column, row_pos: Column) -> Column:
        """Start a new section at a group label, or a row without amounts, that mentions a measure."""
        has_amounts = (row_pos > F.col("header_row")) & F.array_join(
            F.slice(slots, 2, F.size(slots)), ""
        ).rlike(r"\S")
        revenue_flag = F.when(
            ~has_amounts | has_name_in_second_column(slots), is_revenue(F.get(slots, 0))
        )
        return F.when(
            revenue_flag.isNotNull(),
            F.struct(row_pos.alias("start"), revenue_flag.alias("is_revenue")),
        )

    return (
        tables.withColumn(
            "sections", F.array_compact(F.transform("rows", parse_section_header))
        )
        .selectExpr(
            *TABLE_COLUMNS,
            *HEADER_COLUMNS,
            "sections",
            "posexplode(rows) AS (row_pos, slots)",
        )
        .filter(
            "try_element_at(filter(sections, section -> section.start <= row_pos), -1).is_revenue IS NOT FALSE"
        )
        .withColumn(
            "name",
            F.get("slots", has_name_in_second_column(F.col("slots")).cast("int")),
        )
        .filter(r"row_pos > header_row AND name RLIKE r'\p{L}'")
        .withColumn("slots", F.expr(aligned_slots))
        .withColumn(
            "year", F.expr("explode(array_distinct(array_compact(slot_years)))")
        )
        .select(
            *TABLE_COLUMNS,
            "row_pos",
            "year",
            strip_footnote_marker("name").alias("name"),
            F.explode(F.slice(F.array_compact(amounts), 1, 1)).alias("value"),
        )
    )
