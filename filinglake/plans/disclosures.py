"""Jobs that extract and analyse the segment and geographic revenue disclosed in annual reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import AS_OF, REVENUE_TOLERANCE_PCT, LOOKBACK_YEARS
from filinglake.functions.identifiers import extract_accession_folder
from filinglake.operators.disclosures import (
    check_disclosed_revenue,
    collect_disclosed_years,
    find_missing_tables,
    pivot_revenue_years,
    extract_disclosures,
    sum_disclosures,
)
from filinglake.operators.irregular_tables import (
    select_best_tables,
    filter_misparsed_tables,
    read_irregular_tables,
)
from filinglake.operators.name_links import (
    build_continuous_series,
    assign_canonical_keys,
    aggregate_report_figures,
)
from filinglake.operators.name_matching import (
    match_names,
    union_archived_lines,
    with_series_ids,
)
from filinglake.operators.page_tables import (
    select_exhibit_tables,
    extract_revenue_lines,
)
from filinglake.operators.revenue_mix import (
    find_recasts,
    find_segment_changes,
    measure_concentration,
    measure_regional_exposure,
)
from filinglake.plans.extraction import Extraction
from filinglake.scaling.joins import prefilter
from filinglake.scratch import cached, materialize
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive
from filinglake.sources.page_tables import read_page_tables


def annual_report_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Join each recent annual report to the latest fetch of its document, if there is one."""
    return Extraction(Archive(spark, data_dir), as_of, years_back).annual_reports.listed


def revenue_disclosures(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract unscaled segment and geographic revenue from every company's recent annual reports.

    Writes ``revenue/kind=segment``, ``revenue/kind=geographic`` and ``missing_reports``.
    ``ciks`` limits the job to the given companies.
    """
    tables = Extraction(
        Archive(spark, data_dir).only(ciks), as_of, years_back
    ).annual_reports.tables()
    with publish(spark, output_dir, "revenue_disclosures") as output, cached(tables):
        output.write("missing_reports", find_missing_tables(tables))
        return output.write(
            "revenue", extract_disclosures(tables).drop("scale"), partition_by=["kind"]
        )


def missing_disclosures(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    report_unparsed: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """List the annual filings that are missing a segment table, a geographic table or a usable document.

    ``report_unparsed`` also includes tables that were located but yielded no revenue. Writes ``missing_reports``.
    """
    tables = Extraction(
        Archive(spark, data_dir), as_of, years_back
    ).annual_reports.tables()
    missing_reports = find_missing_tables(
        materialize(tables) if report_unparsed else tables, report_unparsed
    )
    with publish(spark, output_dir, "missing_disclosures") as output:
        return output.write("missing_reports", missing_reports)


def disclosures_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    year_columns: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Pivot the disclosed revenue to one column per year.

    The result has a fixed schema: the ``year_columns`` years before the ``as_of`` year, plus a count of values
    for other years. The written table, ``wide``, has a column for every year in the data.
    """
    revenue_lines = materialize(
        _extract_disclosures(spark, data_dir, as_of, years_back).drop("scale")
    )
    with publish(spark, output_dir, "disclosures_wide") as output:
        output.write(
            "wide",
            pivot_revenue_years(
                revenue_lines, collect_disclosed_years(revenue_lines)
            ).drop("other_years"),
        )
    return pivot_revenue_years(
        revenue_lines, range(as_of.year - year_columns, as_of.year)
    )


def disclosure_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    drop_totals: bool = False,
) -> DataFrame:
    """Sum the unscaled revenue line items by report, kind (segment or geographic) and year."""
    return sum_disclosures(
        _extract_disclosures(spark, data_dir, as_of, years_back), drop_totals
    ).drop("scale")


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    tolerance_pct: float = REVENUE_TOLERANCE_PCT,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile each report's segment and geographic totals against the company's reported revenue.

    Line items are summed unscaled, including total rows. Writes ``findings``.
    ``ciks`` limits the job to the given companies.
    """
    extraction = Extraction(Archive(spark, data_dir).only(ciks), as_of, years_back)
    totals = sum_disclosures(extraction.disclosures()).drop("scale")
    with publish(spark, output_dir, "revenue_reconciliation") as output:
        return output.write(
            "findings",
            check_disclosed_revenue(
                totals, extraction.facts(["revenue"]), tolerance_pct
            ),
        )


def scaled_revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    tolerance_pct: float = REVENUE_TOLERANCE_PCT,
) -> DataFrame:
    """Reconcile disclosures against the latest filed revenue, excluding total rows and applying the stated scale."""
    extraction = Extraction(Archive(spark, data_dir), as_of, years_back)
    totals = sum_disclosures(
        extraction.disclosures(), drop_totals=True, apply_scale=True
    )
    return check_disclosed_revenue(
        totals, extraction.facts(["revenue"]), tolerance_pct, pick="latest"
    ).drop("message")


def irregular_table_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Extract the revenue tables that the standard parser misparses or misses.

    Handles colspan and rowspan, separate currency cells, labelled years, footnote markers, unclosed cells,
    alternative titles, alternative unit notations and plain-text tables. Each row includes the standard parser's
    outcome.
    """
    extraction = Extraction(Archive(spark, data_dir), as_of, years_back)
    return filter_misparsed_tables(
        _extract_irregular_tables(extraction), extraction.disclosures()
    )


def exhibit_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract segment and geographic revenue, in dollars, from the exhibits attached to recent annual reports.

    Many reports include these tables only in exhibits. A later exhibit supersedes an earlier one. Writes ``revenue``.
    ``ciks`` limits the job to the given companies.
    """
    archive = Archive(spark, data_dir).only(ciks)
    reports = Extraction(archive, as_of, years_back).annual_reports.listed
    reports = reports.withColumn(
        "accession_folder", extract_accession_folder("filing_url")
    )
    exhibits = prefilter(
        archive.optional_table("report_exhibits"), reports, "accession_folder"
    )
    revenue_lines = extract_revenue_lines(
        read_page_tables(exhibits), ["exhibit_id", "cik", "accession_folder"]
    )
    with publish(spark, output_dir, "exhibit_revenue") as output:
        return output.write("revenue", select_exhibit_tables(reports, revenue_lines))


def segment_name_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Match segment and region names across renames, spelling variants and synonyms, including archived reports.

    Each series of a trust is matched separately. Writes ``figures``, every report's values with their line item's
    ``canonical_key``, and ``series``, the annual revenue per canonical key from the latest report covering each year.
    """
    archive = Archive(spark, data_dir)
    disclosures = Extraction(archive, as_of, years_back).disclosures()
    figures = aggregate_report_figures(
        with_series_ids(disclosures, archive.optional_table("filing_series")),
        archive.optional_table("archived_reports"),
    )
    with publish(spark, output_dir, "segment_name_matching") as output:
        linked_figures = output.write(
            "figures",
            assign_canonical_keys(figures, archive.optional_table("name_synonyms")),
        )
        output.write("series", build_continuous_series(linked_figures))
    return linked_figures


def revenue_series(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    with_archived: bool = False,
) -> DataFrame:
    """Build continuous time series of segment and regional revenue in dollars, handling recasts and irregular tables.

    Uses looser matching rules than ``segment_name_matching`` to link more names, and records the rule for each match.
    If the archive has ``filing_series``, each series of a trust is matched separately; ``name_synonyms``
    extends the built-in synonyms. ``with_archived`` backfills the time series from ``archived_reports``.
    """
    archive = Archive(spark, data_dir)
    revenue_lines = _extract_irregular_tables(Extraction(archive, as_of, years_back))
    revenue_lines = with_series_ids(
        revenue_lines, archive.optional_table("filing_series")
    )
    if with_archived:
        revenue_lines = union_archived_lines(
            materialize(revenue_lines), archive.optional_table("archived_reports")
        )
    return match_names(revenue_lines, archive.optional_table("name_synonyms"))


def revenue_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Measure each company's revenue concentration across segments and regions."""
    return measure_concentration(
        _extract_disclosures(spark, data_dir, as_of, years_back)
    )


def regional_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Compute, market-wide, the number of companies selling in each region and the region's share of their revenue."""
    return measure_regional_exposure(
        _extract_disclosures(spark, data_dir, as_of, years_back)
    )


def segment_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Detect reorganisations: segments added or removed between a company's consecutive annual reports."""
    return find_segment_changes(
        _extract_disclosures(spark, data_dir, as_of, years_back)
    )


def disclosure_recasts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Find recast segment and regional figures, where a later annual report has a different value for the same year."""
    return find_recasts(_extract_disclosures(spark, data_dir, as_of, years_back))


def _extract_disclosures(
    spark: SparkSession, data_dir: str, as_of: date, years_back: int
) -> DataFrame:
    return Extraction(Archive(spark, data_dir), as_of, years_back).disclosures()


def _extract_irregular_tables(extraction: Extraction) -> DataFrame:
    reports = extraction.annual_reports
    return select_best_tables(
        reports.listed, reports.read_documents(read_irregular_tables)
    )
