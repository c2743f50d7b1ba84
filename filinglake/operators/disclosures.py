"""Extract segment and geographic revenue from annual reports and reconcile it with reported revenue."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.defaults import REVENUE_TOLERANCE_PCT
from filinglake.functions.amounts import format_pct, printed_scale
from filinglake.functions.columns import AMOUNT_TYPE, TOTAL
from filinglake.functions.names import starts_with_total
from filinglake.functions.ratios import deviation_pct, exceeds_tolerance
from filinglake.operators.facts import filter_annual_facts, pick_version
from filinglake.operators.html_tables import extract_revenue_rows
from filinglake.operators.screening import get_company_key
from filinglake.scaling.joins import join_aggregate
from filinglake.sources.fetches import DOCUMENT_KEY, get_latest_fetches

YEAR_COLUMN_PATTERN = re.compile(r"year_([0-9]+)")


def join_filing_documents(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` of each annual report's latest document, or null if it was never downloaded."""
    return reports.join(
        get_latest_fetches(documents, DOCUMENT_KEY), list(DOCUMENT_KEY), "left"
    ).select(*get_company_key(reports), "filing_url", "filing_date", "fetch_id")


def join_located_tables(reports: DataFrame, located_tables: DataFrame) -> DataFrame:
    """Return one row per annual report and table kind, or a single ``error`` row if the report has no document.

    Reports that were never downloaded bypass the join to avoid skew from their null join keys.
    """
    error = F.lit("The document was never downloaded successfully.")
    never_downloaded = reports.filter("fetch_id IS NULL").withColumn("error", error)
    return reports.join(located_tables, "fetch_id").unionByName(
        never_downloaded, allowMissingColumns=True
    )


def extract_disclosures(report_tables: DataFrame) -> DataFrame:
    """Extract each report's unscaled revenue rows, along with the ``scale`` stated in their table."""
    tables_with_scale = report_tables.withColumn(
        "scale", printed_scale("array_join(flatten(rows), '|')")
    )
    return extract_revenue_rows(tables_with_scale).select(
        "filing_url",
        "kind",
        "row_pos",
        "year",
        *get_company_key(report_tables),
        "filing_date",
        "source_section",
        "name",
        "value",
        "scale",
    )


def find_missing_tables(
    report_tables: DataFrame, include_unparsed: bool = False
) -> DataFrame:
    """Return one row per report and missing table kind, with ``type`` ``error`` if the report has no document.

    With ``include_unparsed``, tables that were found but yielded no revenue rows are also returned, as ``unparsed``.
    """
    company_key = get_company_key(report_tables)
    missing = report_tables.filter("table_pos IS NULL").selectExpr(
        "filing_url",
        "coalesce(kind, 'error') AS type",
        *company_key,
        "filing_date",
        "error",
    )
    if not include_unparsed:
        return missing
    found = report_tables.filter("table_pos IS NOT NULL")
    unparsed = found.join(
        extract_revenue_rows(found), [*company_key, "filing_url", "kind"], "left_anti"
    ).selectExpr(
        "filing_url",
        "'unparsed' AS type",
        *company_key,
        "filing_date",
        "'The ' || kind || ' table gave no revenue.' AS error",
    )
    return missing.unionByName(unparsed)


def sum_disclosures(
    disclosures: DataFrame, drop_totals: bool = False, apply_scale: bool = False
) -> DataFrame:
    """Compute the ``disclosed_total`` per report, kind and year, along with the ``scale`` applied to it.

    By default all rows are summed unscaled, so a table that includes a total row double-counts its revenue.
    """
    line_items = (
        disclosures.filter(~starts_with_total("name")) if drop_totals else disclosures
    )
    line_items = line_items if apply_scale else line_items.withColumn("scale", F.lit(1))
    return line_items.groupBy(
        "filing_url", "kind", "year", *get_company_key(line_items), "scale"
    ).agg(F.expr(f"CAST(sum(value) * scale AS {TOTAL}) AS disclosed_total"))


def join_reported_revenue(
    totals: DataFrame, facts: DataFrame, pick: str = "first"
) -> DataFrame:
    """Join the annual revenue version selected by ``pick``, dropping years without positive revenue."""
    company_key = get_company_key(facts)
    revenue = (
        filter_annual_facts(facts, ["revenue"])
        .groupBy(*company_key, F.col("fiscal_year").alias("year"))
        .agg(pick_version("value", pick).alias("reported_revenue"))
        .filter("reported_revenue > 0")
    )
    return join_aggregate(totals, revenue, [*company_key, "year"]).select(
        *totals.columns, "reported_revenue"
    )


def check_disclosed_revenue(
    totals: DataFrame,
    facts: DataFrame,
    tolerance_pct: float = REVENUE_TOLERANCE_PCT,
    pick: str = "first",
) -> DataFrame:
    """Check segment and geographic totals against reported revenue, adding ``diff_pct``, ``status`` and ``message``."""
    diff_sql = "disclosed_total - reported_revenue"
    is_failed = exceeds_tolerance(diff_sql, "reported_revenue", tolerance_pct)
    format_args = ("year", F.initcap("kind"), format_pct("diff_pct"))
    message = F.when(
        is_failed,
        F.format_string("FY%s: %s sum differs from total revenue by %s", *format_args),
    ).otherwise(F.format_string("FY%s: %s validation passed (%s diff)", *format_args))
    return (
        join_reported_revenue(totals, facts, pick)
        .withColumn("diff_pct", deviation_pct(diff_sql, "reported_revenue"))
        .withColumns(
            {
                "status": F.when(is_failed, "failed").otherwise("passed"),
                "message": message,
            }
        )
    )


def collect_disclosed_years(disclosures: DataFrame) -> list[int]:
    """Return the sorted distinct years. Years have four digits, so the result is small enough to collect."""
    return sorted(row.year for row in disclosures.select("year").distinct().collect())


def aggregate_amounts_by_year(disclosures: DataFrame) -> DataFrame:
    """Return one row per line item, with an ``amounts`` map keyed by year."""
    amounts = F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias(
        "amounts"
    )
    return disclosures.groupBy(*_get_line_columns(disclosures)).agg(amounts)


def pivot_revenue_years(disclosures: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per line item, with a ``year_YYYY`` column for each of ``years`` and an ``other_years`` count."""
    return disclosures.groupBy(*_get_line_columns(disclosures)).agg(
        *(
            F.expr(f"max(IF(year = {year}, value, NULL)) AS year_{year:04d}")
            for year in years
        ),
        F.count_if(~F.col("year").isin(*years)).cast("int").alias("other_years"),
    )


def unpivot_revenue_years(wide_df: DataFrame) -> DataFrame:
    """Unpivot the ``year_YYYY`` columns into ``year`` and ``value`` rows, dropping null values."""
    year_by_col = {
        name: int(match[1])
        for name in wide_df.columns
        if (match := YEAR_COLUMN_PATTERN.fullmatch(name))
    }
    id_cols = [name for name in wide_df.columns if name not in year_by_col]
    if not year_by_col:
        return wide_df.limit(0).selectExpr(
            "*", "int(NULL) AS year", f"CAST(NULL AS {AMOUNT_TYPE}) AS value"
        )
    value_cols = [
        F.col(name).cast(AMOUNT_TYPE).alias(str(year))
        for name, year in year_by_col.items()
    ]
    return (
        wide_df.unpivot(id_cols, value_cols, "year", "value")
        .filter("value IS NOT NULL")
        .withColumn("year", F.expr("int(year)"))
    )


def _get_line_columns(disclosures: DataFrame) -> list[str]:
    return [
        "filing_url",
        "kind",
        "row_pos",
        *get_company_key(disclosures),
        "name",
        "filing_date",
        "source_section",
    ]
