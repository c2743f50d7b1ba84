"""Jobs that audit and profile the fact feed and reconcile it with the other sources."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.functions.dates import within_lookback
from filinglake.operators.anomalies import rank_anomalies
from filinglake.operators.completeness import (
    audit_report_completeness,
    count_report_references,
)
from filinglake.operators.feed import filter_valid_records
from filinglake.operators.forensics import (
    find_restatements,
    find_scale_errors,
    measure_benford_deviation,
)
from filinglake.operators.profiling import estimate_metric_quantiles, estimate_tag_usage
from filinglake.plans.extraction import Extraction
from filinglake.plans.statements import build_statement_panel
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive


def filing_source_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit the completeness of recent reports across filing lists, facts, the fact feed and documents.

    Distinguishes stale downloads from missing data. Writes ``audit``. ``ciks`` limits the job to the given companies.
    """
    archive = Archive(spark, data_dir).only(ciks)
    extraction = Extraction(archive, as_of, years_back)
    feed_records = filter_valid_records(archive.table("fact_feed")).filter(
        within_lookback("filed", as_of, years_back)
    )
    reports = count_report_references(
        extraction.filings(), extraction.facts(), feed_records
    )
    audit = audit_report_completeness(
        reports,
        *map(archive.table, ("submissions", "company_facts", "filing_documents")),
    )
    with publish(spark, output_dir, "filing_source_audit") as output:
        return output.write("audit", audit)


def restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual values restated by later filings, and flag whether an amendment reported the new value."""
    archive = Archive(spark, data_dir)
    return find_restatements(archive.table("fact_feed"), archive.dictionary)


def scale_error_suspects(
    spark: SparkSession, data_dir: str, *, min_ratio: int = 300, min_records: int = 8
) -> DataFrame:
    """Flag likely scale errors: values that appear 1,000x too large relative to the company's own history."""
    return find_scale_errors(
        Archive(spark, data_dir).table("fact_feed"), min_ratio, min_records
    )


def first_digit_test(
    spark: SparkSession, data_dir: str, *, min_amounts: int = 100
) -> DataFrame:
    """Test the leading digits of each company's reported amounts against Benford's law."""
    return measure_benford_deviation(
        Archive(spark, data_dir).table("fact_feed"), min_amounts
    )


def statement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank company-years by how anomalous their statements are relative to peers and their own history."""
    return rank_anomalies(build_statement_panel(Archive(spark, data_dir)))


def approx_tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies and filings use each tag, to guide additions to the metric dictionary."""
    archive = Archive(spark, data_dir)
    return estimate_tag_usage(archive.table("fact_feed"), archive.dictionary)


def approx_metric_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate market-wide quantiles of each metric by fiscal year and period, for setting plausibility thresholds."""
    archive = Archive(spark, data_dir)
    return estimate_metric_quantiles(
        archive.table("fact_feed"), archive.dictionary, percentiles
    )
