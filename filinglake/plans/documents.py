"""Jobs that process the full corpus of filing documents, including superseded downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.defaults import TABLE_KEYWORDS
from filinglake.functions.amounts import parse_accounting_amount
from filinglake.operators.html_tables import (
    detect_year_headers,
    extract_revenue_rows,
    extract_tables,
    locate_tables,
    explode_table_cells,
)
from filinglake.operators.page_tables import with_table_metadata
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive
from filinglake.sources.fetches import parse_fetches, filter_successful_fetches
from filinglake.sources.markup import scan_documents
from filinglake.sources.page_tables import CELL_POSITION_FIELDS, read_page_tables

PAGE_TABLE_KEY = ("source", "text_id", "table_pos")


def document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table in the corpus with its row and cell counts, nested tables and first heading."""
    return extract_tables(_load_scanned_documents(spark, data_dir)).selectExpr(
        "fetch_id",
        "table_pos",
        "size(rows) AS row_count",
        "size(flatten(rows)) AS cell_count",
        "nested AS nested_tables",
        "heading",
    )


def html_table_cells(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Explode every table in the corpus into one row per cell, with its position and text. Writes ``cells``."""
    with publish(spark, output_dir, "html_table_cells") as output:
        return output.write(
            "cells", explode_table_cells(_load_scanned_documents(spark, data_dir))
        )


def table_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accounting-format amount, if any, from every non-empty table cell."""
    cells = explode_table_cells(_load_scanned_documents(spark, data_dir)).filter(
        "cell_text != ''"
    )
    return cells.withColumn("amount", parse_accounting_amount("cell_text"))


def revenue_table_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    segment_keywords: Sequence[str] = TABLE_KEYWORDS["segment"],
    geographic_keywords: Sequence[str] = TABLE_KEYWORDS["geographic"],
) -> DataFrame:
    """Locate each document's segment and geographic tables by matching keywords in headings or table text."""
    located_tables = locate_tables(
        _load_scanned_documents(spark, data_dir),
        {"segment": segment_keywords, "geographic": geographic_keywords},
    )
    return located_tables.filter("table_pos IS NOT NULL").select(
        "fetch_id", "kind", "table_pos", "source_section"
    )


def revenue_table_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row and the year columns of each located revenue table."""
    return (
        detect_year_headers(locate_tables(_load_scanned_documents(spark, data_dir)))
        .selectExpr(
            "fetch_id", "kind", "table_pos", "header_row", "inline(year_columns)"
        )
        .select("fetch_id", "kind", "col_pos", "table_pos", "header_row", "year")
    )


def revenue_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line item names and annual amounts from each located revenue table."""
    revenue_rows = extract_revenue_rows(
        locate_tables(_load_scanned_documents(spark, data_dir))
    )
    return revenue_rows.select("fetch_id", "kind", "row_pos", "year", "name", "value")


def report_table_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the rendered layout of all document and exhibit tables, including merged cells and plain-text tables.

    Returns one row per non-empty cell. ``source`` is the source table's name and ``text_id`` is the record's ID in it.
    """
    cells = _load_page_tables(spark, data_dir).select(
        *PAGE_TABLE_KEY, F.inline("cells")
    )
    return cells.select(*PAGE_TABLE_KEY, *CELL_POSITION_FIELDS, "cell_text")


def report_table_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the title, year header row and monetary unit of every table in the documents and exhibits."""
    table_metadata = with_table_metadata(_load_page_tables(spark, data_dir))
    return table_metadata.select(
        *PAGE_TABLE_KEY, "title", "header_row", "unit_mark", "scale"
    )


def _load_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    documents = filter_successful_fetches(archive.table("filing_documents"))
    exhibits = archive.optional_table("report_exhibits")
    return read_page_tables(
        documents.selectExpr(
            "'filing_documents' AS source", "fetch_id AS text_id", "html"
        ).union(exhibits.selectExpr("'report_exhibits'", "exhibit_id", "html"))
    )


def _load_scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = Archive(spark, data_dir).table("filing_documents")
    return parse_fetches(
        documents.select("fetch_id", "http_status", "html"), scan_documents
    )
