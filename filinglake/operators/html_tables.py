"""Extract revenue table rows from scanned HTML documents.

Every step is a narrow transformation on a single document's row, so no shuffle is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.defaults import TABLE_KEYWORDS
from filinglake.functions.amounts import parse_accounting_amount

MAX_HEADER_ROWS = 5
MIN_NAME_LENGTH = 2


def extract_tables(scanned_docs: DataFrame) -> DataFrame:
    """Return one row per table, with its ``table_pos`` and the fields produced by the scanner."""
    passthrough_cols = _columns_except(scanned_docs, "tables", "headings", "error")
    return scanned_docs.selectExpr(
        *passthrough_cols, "posexplode(tables) AS (table_pos, t)"
    ).select(*passthrough_cols, "table_pos", "t.*")


def explode_table_cells(scanned_docs: DataFrame) -> DataFrame:
    """Return one row per table cell. Cells of a nested table also appear in its enclosing tables."""
    return (
        scanned_docs.selectExpr(
            "fetch_id", "posexplode(tables.rows) AS (table_pos, rows)"
        )
        .selectExpr("fetch_id", "table_pos", "posexplode(rows) AS (row_pos, cells)")
        .selectExpr(
            "fetch_id",
            "table_pos",
            "row_pos",
            "posexplode(cells) AS (col_pos, cell_text)",
        )
    )


def locate_tables(
    scanned_docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TABLE_KEYWORDS
) -> DataFrame:
    """Find the table for each document and ``kind``, returning its ``table_pos``, ``source_section`` and ``rows``.

    Heading matches take precedence, in keyword order and then heading order. The fallback is the first table
    whose text contains a keyword. If nothing matches, the three columns are null. A document with
    an ``error`` produces a single row with a null kind.
    """
    passthrough_cols = _columns_except(scanned_docs, "tables", "headings")
    lowercase_keywords = [
        [keyword.lower() for keyword in phrases] for phrases in keywords.values()
    ]
    keywords_by_kind = F.when(
        F.isnull("error"),
        F.map_from_arrays(F.lit(list(keywords)), F.lit(lowercase_keywords)),
    )
    heading_matches = """flatten(transform(keywords, keyword -> transform(
                        filter(headings, h -> contains(h.text, keyword)),
                        h -> struct(h.table_pos AS table_pos, keyword AS source_section))))"""
    text_matches = """array_compact(transform(tables, (t, i) -> IF(
                     exists(keywords, keyword -> contains(t.text, keyword)),
                     struct(i AS table_pos, kind || '_table' AS source_section), NULL)))"""
    return (
        scanned_docs.select(
            "*", F.explode_outer(keywords_by_kind).alias("kind", "keywords")
        )
        .selectExpr(
            *passthrough_cols,
            "kind",
            "tables",
            f"inline(array(coalesce(get({heading_matches}, 0), get({text_matches}, 0))))",
        )
        .selectExpr(
            *passthrough_cols,
            "kind",
            "table_pos",
            "source_section",
            "tables[table_pos].rows AS rows",
        )
    )


def detect_year_headers(located_tables: DataFrame) -> DataFrame:
    """Keep the tables that have a year header, adding ``header_row`` and ``year_columns``.

    The header is the first row within the top ``MAX_HEADER_ROWS`` that has a cell of exactly four digits.
    """
    year_columns_sql = r"""array_compact(transform(cells, (cell, col) ->
                           IF(cell RLIKE r'\A[0-9]{4}\z', struct(col AS col_pos, int(cell) AS year), NULL)))"""
    headers_sql = f"""filter(transform(slice(rows, 1, {MAX_HEADER_ROWS}),
                                   (cells, row) -> struct(row AS header_row, {year_columns_sql} AS year_columns)),
                         header -> size(header.year_columns) > 0)"""
    return located_tables.filter("size(rows) >= 2").selectExpr(
        "*", f"inline(slice({headers_sql}, 1, 1))"
    )


def extract_revenue_rows(located_tables: DataFrame) -> DataFrame:
    """Extract ``row_pos``, ``year``, ``name`` and ``value`` for each named table row and year that has an amount.

    Rows that end before the last year column are skipped. If a year appears in several columns, the
    rightmost amount is used. Values are not scaled, and total rows are kept.
    """
    passthrough_cols = _columns_except(located_tables, "rows")
    year_cells_sql = (
        "transform(filter(year_columns, c -> c.year = year), c -> cells[c.col_pos])"
    )
    amounts = F.array_compact(
        F.transform(F.expr(year_cells_sql), parse_accounting_amount)
    )
    return (
        detect_year_headers(located_tables)
        .selectExpr(
            *passthrough_cols,
            "header_row",
            "year_columns",
            "posexplode(rows) AS (row_pos, cells)",
        )
        .filter(
            "row_pos > header_row AND size(cells) > array_max(year_columns.col_pos)"
        )
        .filter(f"length(get(cells, 0)) >= {MIN_NAME_LENGTH}")
        .withColumn("year", F.expr("explode(array_distinct(year_columns.year))"))
        .select(
            *passthrough_cols,
            "row_pos",
            "year",
            F.expr("cells[0] AS name"),
            F.explode(F.slice(amounts, -1, 1)).alias("value"),
        )
    )


def _columns_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    return [name for name in df.columns if name not in excluded_cols]
