"""End-to-end processing for a set of companies: filings, facts, quality report, disclosures and status."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.checks import annual_cash, build_company_years
from filinglake.operators.disclosures import (
    check_disclosed_revenue,
    find_missing_tables,
    aggregate_amounts_by_year,
    extract_disclosures,
    sum_disclosures,
)
from filinglake.operators.facts import order_facts, apply_tag_priority
from filinglake.operators.filings import order_filings
from filinglake.operators.findings import (
    DEFAULT_QUALITY_RULES,
    QualityRules,
    build_quality_report,
)
from filinglake.operators.ledger import count_records, assign_company_status
from filinglake.operators.screening import (
    accepted,
    get_company_key,
    drop_ignored,
    get_rejected_facts,
    get_rejected_filings,
)
from filinglake.plans.extraction import AnnualReports, Extraction
from filinglake.scratch import cached, materialize
from filinglake.sinks.csv import export_revenue_tables
from filinglake.sinks.store import Commit
from filinglake.sources.archive import Archive


@dataclass(frozen=True)
class CompanyRun:
    """Lazily built tables for the companies in the ``cik`` column of ``resolved``.

    ``resolved`` may contain duplicate or null CIKs and a per-row ``years_back`` column. Each payload is parsed
    once, regardless of how many rows reference it. ``every_company`` also processes the other companies
    in the archive, which avoids a join when ``resolved`` already covers nearly all of them.
    """

    archive: Archive
    resolved: DataFrame
    as_of: date = AS_OF
    years_back: int = LOOKBACK_YEARS
    rules: QualityRules = DEFAULT_QUALITY_RULES
    alternate_tags: bool = False
    every_company: bool = False

    @cached_property
    def ledger(self) -> DataFrame:
        """``resolved`` with each row's ``status``, ``error`` and record counts."""
        return materialize(
            assign_company_status(
                self.resolved,
                count_records(self._screened_filings, self._screened_facts),
            )
        )

    @property
    def successes(self) -> DataFrame:
        """The distinct successful tickers, with their company key."""
        return (
            self.ledger.filter("status = 'success'")
            .select("ticker", *get_company_key(self.ledger))
            .distinct()
        )

    @property
    def rejected(self) -> DataFrame:
        """The companies' failed downloads, malformed payloads and invalid records."""
        rejected_filings = get_rejected_filings(
            self._screened_filings, self.archive.table("submissions")
        )
        rejections = rejected_filings.unionByName(
            get_rejected_facts(
                self._screened_facts, self.archive.table("company_facts")
            )
        )
        return (
            rejections
            if self.every_company
            else rejections.join(self.resolved, "cik", "left_semi").distinct()
        )

    @property
    def facts(self) -> DataFrame:
        """The companies' accepted facts, unordered."""
        return accepted(self._screened_facts)

    @property
    def annual_cash(self) -> DataFrame:
        """The companies' annual cash flow table."""
        return annual_cash(self._years)

    @cached_property
    def annual_reports(self) -> AnnualReports:
        """The annual reports of the successful companies."""
        filings = accepted(self._screened_filings)
        return AnnualReports(
            self.archive,
            filings.join(self.successes, get_company_key(filings), "left_semi"),
        )

    @property
    def disclosures(self) -> DataFrame:
        """The segment and geographic revenue extracted from ``annual_reports``."""
        return extract_disclosures(self.annual_reports.tables())

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The ordered ``filings``, ``financial`` and ``quality_report`` tables, including failed companies."""
        return {
            "filings": order_filings(accepted(self._screened_filings)),
            "financial": order_facts(self.facts),
            "quality_report": build_quality_report(self._years, self.rules),
        }

    @cached_property
    def _extraction(self) -> Extraction:
        if self.every_company:
            return Extraction(self.archive, self.as_of, self.years_back)
        return Extraction.of_companies(
            self.archive, self.resolved, self.as_of, self.years_back
        )

    @cached_property
    def _screened_filings(self) -> DataFrame:
        return materialize(
            drop_ignored(self._extraction.screened_filings(), "source_pos")
        )

    @cached_property
    def _screened_facts(self) -> DataFrame:
        if self.alternate_tags:
            screened = apply_tag_priority(
                self._extraction.screened_facts(self.archive.dictionary)
            )
        else:
            screened = self._extraction.screened_facts()
        return materialize(drop_ignored(screened, "record_pos"))

    @cached_property
    def _years(self) -> DataFrame:
        return materialize(build_company_years(self.facts))


def save_disclosures(
    reports: AnnualReports, facts: DataFrame, tickers: DataFrame, output: Commit
) -> dict[str, DataFrame]:
    """Write per-ticker revenue CSV files, the ``findings`` from reconciling with ``facts``, and ``missing_reports``.

    Returns the DataFrames to count for the run summary, keyed by count column name.
    """
    with cached(reports.tables()) as tables:
        missing_reports = output.write("missing_reports", find_missing_tables(tables))
        disclosures = materialize(extract_disclosures(tables))
    findings = output.write(
        "findings", check_disclosed_revenue(sum_disclosures(disclosures), facts)
    )
    revenue_lines = materialize(aggregate_amounts_by_year(disclosures))
    export_revenue_tables(revenue_lines, tickers, output.folder)
    return {
        "segment_records": revenue_lines.filter("kind = 'segment'"),
        "geographic_records": revenue_lines.filter("kind = 'geographic'"),
        "missing_reports": missing_reports,
        "revenue_checks": findings.filter("status = 'passed'"),
        "revenue_warnings": findings.filter("status = 'failed'"),
    }
