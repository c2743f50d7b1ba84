"""Jobs that index and analyze company filings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.filings import (
    fill_filing_fiscal_year,
    find_filing_gaps,
    link_amendments,
    order_filings,
    summarize_filing_delays,
    limit_rows_per_company,
)
from filinglake.operators.screening import accepted, get_rejected_filings
from filinglake.plans.extraction import Extraction
from filinglake.scratch import cached
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive

FILING_COLUMNS = (
    "form",
    "filing_date",
    "accession_number",
    "primary_document",
    "filing_url",
)


def filing_index(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Index each company's recent annual and quarterly reports, newest first, with document URLs.

    Writes the index to ``filings`` and rejected payloads and entries to ``quarantine``.
    ``ciks`` restricts the job to the given companies.
    """
    archive = Archive(spark, data_dir).only(ciks)
    classified_filings = Extraction(archive, as_of, years_back).screened_filings()
    with publish(spark, output_dir, "filing_index") as output, cached(
        classified_filings
    ):
        output.write(
            "quarantine",
            get_rejected_filings(classified_filings, archive.table("submissions")),
        )
        filings = order_filings(accepted(classified_filings))
        return output.write(
            "filings", filings.select("cik", "source_pos", "seq", *FILING_COLUMNS)
        )


def listed_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """List filings of all form types in the current submissions payloads, with their validation outcome."""
    classified_filings = Extraction(
        Archive(spark, data_dir), as_of, years_back
    ).screened_filings(keep_ignored=True)
    return classified_filings.filter("form IS NOT NULL").select(
        "cik", "source_pos", *FILING_COLUMNS, "report_date", "outcome"
    )


def newest_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    rows: int = 10,
) -> DataFrame:
    """Return each company's latest periodic reports and its total report count."""
    filings = order_filings(
        Extraction(Archive(spark, data_dir), as_of, years_back).filings()
    )
    return limit_rows_per_company(
        filings.select("cik", "seq", "form", "filing_date", "filing_url"),
        rows,
        "filings_count",
    )


def filing_fiscal_years(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Derive each indexed filing's fiscal year from the facts reported in it."""
    extraction = Extraction(Archive(spark, data_dir), as_of, years_back)
    return fill_filing_fiscal_year(extraction.filings(), extraction.facts()).select(
        "cik",
        "source_pos",
        "accession_number",
        "form",
        "filing_date",
        "fiscal_year",
        "fact_count",
    )


def amendment_links(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Link each amendment to its original filing."""
    return link_amendments(
        Extraction(Archive(spark, data_dir), as_of, years_back).filings()
    )


def filing_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    max_gap_days: int = 150,
) -> DataFrame:
    """Find gaps between periodic reports, including open-ended gaps for companies that stopped filing."""
    return find_filing_gaps(
        Extraction(Archive(spark, data_dir), as_of, years_back).filings(),
        as_of,
        max_gap_days,
    )


def filing_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Summarize the delay from period end to filing date and count late filings, by form and year."""
    return summarize_filing_delays(
        Extraction(Archive(spark, data_dir), as_of, years_back).filings()
    )
