"""Shared steps that extract filings, facts and disclosures from the raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.disclosures import (
    join_located_tables,
    join_filing_documents,
    extract_disclosures,
)
from filinglake.operators.facts import apply_tag_priority, screen_facts
from filinglake.operators.filings import filter_annual_reports, classify_filings
from filinglake.operators.html_tables import locate_tables
from filinglake.operators.screening import (
    accepted,
    apply_per_row_lookback,
    get_company_key,
    drop_ignored,
)
from filinglake.scratch import materialize
from filinglake.sources.archive import Archive
from filinglake.sources.dictionary import MetricDictionary
from filinglake.sources.fetches import Parser, get_latest_fetches, parse_fetches
from filinglake.sources.markup import scan_documents
from filinglake.sources.payloads import (
    parse_headers,
    parse_metric_facts,
    parse_submissions,
)


@dataclass(frozen=True)
class AnnualReports:
    """The annual reports in ``filings``, with methods to parse their documents from the archive."""

    archive: Archive
    filings: DataFrame

    @cached_property
    def listed(self) -> DataFrame:
        """The annual reports, each with the ``fetch_id`` of its document."""
        reports = filter_annual_reports(self.filings)
        return materialize(
            join_filing_documents(reports, self.archive.table("filing_documents"))
        )

    def read_documents(self, parser: Parser) -> DataFrame:
        """Apply ``parser`` to the ``fetch_id`` and ``html`` of the reports' documents."""
        fetch_ids = self.listed.select("fetch_id").dropna()
        fetch_ids = (
            fetch_ids.distinct() if "years_back" in self.listed.columns else fetch_ids
        )
        documents = self.archive.table("filing_documents").select(
            "fetch_id", "http_status", "html"
        )
        return parse_fetches(documents, parser, fetch_ids)

    def tables(self) -> DataFrame:
        """Return each report's segment and geographic tables, including rows for tables that were not found."""
        located_tables = self.read_documents(
            lambda documents: locate_tables(scan_documents(documents))
        )
        return join_located_tables(self.listed, located_tables)


@dataclass(frozen=True)
class Extraction:
    """Extracts data from each company's latest fetches for the ``years_back`` years before ``as_of``.

    ``companies``, a DataFrame of distinct ``cik`` values, limits the extraction to those companies. It may
    also have a ``years_back`` column, which sets one or more lookback windows per company.
    """

    archive: Archive
    as_of: date = AS_OF
    years_back: int = LOOKBACK_YEARS
    companies: DataFrame | None = None

    @classmethod
    def of_companies(
        cls,
        archive: Archive,
        resolved: DataFrame,
        as_of: date = AS_OF,
        years_back: int = LOOKBACK_YEARS,
    ) -> Self:
        """Create an extraction for the companies, and any lookback windows, in the materialized ``resolved`` table."""
        return cls(
            archive,
            as_of,
            years_back,
            resolved.select(*get_company_key(resolved)).dropna().distinct(),
        )

    def payloads(self, table_name: str, parser: Parser) -> DataFrame:
        """Apply ``parser`` to each company's latest fetch, returning the results once per company lookback window."""
        fetches = self.archive.table(table_name)
        latest_fetches = get_latest_fetches(fetches)
        if self.companies is not None:
            latest_fetches = latest_fetches.join(self.companies, "cik")
        passthrough_columns = ["years_back"] if self._has_own_lookbacks else []
        return parse_fetches(
            fetches.drop("fetched_at"), parser, latest_fetches, passthrough_columns
        ).drop("fetch_id")

    def industries(self) -> DataFrame:
        """Return the SIC code, as ``industry``, of each company that has one."""
        return (
            self.payloads("submissions", parse_headers)
            .selectExpr("cik", "payload.sic AS industry")
            .filter("industry != ''")
        )

    def screened_filings(self, keep_ignored: bool = False) -> DataFrame:
        """Return the filings with their ``outcome``; see :func:`drop_ignored` for the rows excluded by default."""

        def parse_and_screen(fetches: DataFrame) -> DataFrame:
            screened = classify_filings(
                parse_submissions(fetches), self.as_of, self._common_years_back
            )
            return screened if keep_ignored else drop_ignored(screened, "source_pos")

        return self._within_own_lookbacks(
            self.payloads("submissions", parse_and_screen), "filing_date"
        )

    def filings(self) -> DataFrame:
        """Return the periodic reports in the lookback window."""
        return accepted(self.screened_filings())

    def screened_facts(self, dictionary: MetricDictionary | None = None) -> DataFrame:
        """Return records and their ``outcome`` for the tags in ``dictionary`` (default: the archive's preferred tags)."""
        tags = dictionary or self.archive.dictionary.preferred()

        def parse_and_screen(fetches: DataFrame) -> DataFrame:
            screened = screen_facts(
                parse_metric_facts(fetches, tags),
                tags,
                self.as_of,
                self._common_years_back,
            )
            return drop_ignored(screened, "record_pos")

        return self._within_own_lookbacks(
            self.payloads("company_facts", parse_and_screen), "filed_date"
        )

    def facts(self, metrics: Sequence[str] | None = None) -> DataFrame:
        """Return the facts in the lookback window. Pass ``metrics`` to skip parsing all other metrics."""
        dictionary = self.archive.dictionary.preferred()
        return accepted(
            self.screened_facts(dictionary.only(metrics) if metrics else dictionary)
        )

    def facts_with_alternates(self) -> DataFrame:
        """Return the facts in the lookback window, falling back to alternate tags for periods without the preferred tag."""
        return accepted(
            apply_tag_priority(self.screened_facts(self.archive.dictionary))
        )

    @cached_property
    def annual_reports(self) -> AnnualReports:
        """The annual reports in the lookback window."""
        return AnnualReports(self.archive, self.filings())

    def disclosures(self) -> DataFrame:
        """Return the revenue line items extracted from the annual reports' tables."""
        return extract_disclosures(self.annual_reports.tables())

    @property
    def _has_own_lookbacks(self) -> bool:
        return self.companies is not None and "years_back" in self.companies.columns

    @property
    def _common_years_back(self) -> int | None:
        return None if self._has_own_lookbacks else self.years_back

    def _within_own_lookbacks(self, screened: DataFrame, date_column: str) -> DataFrame:
        return (
            apply_per_row_lookback(screened, date_column, self.as_of)
            if self._has_own_lookbacks
            else screened
        )
