"""Jobs that build reports for requested tickers.

Each job takes ``tickers`` or falls back to the archive's ``report_requests`` table, where ``years_back`` is the
default lookback for requests that do not specify one. Requests are deduplicated. Unresolved tickers are written
to ``unknown_tickers`` and do not block the other requests.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.filings import order_filings
from filinglake.operators.findings import (
    DEFAULT_QUALITY_RULES,
    QualityRules,
    count_findings,
)
from filinglake.operators.ledger import with_row_counts
from filinglake.operators.registry import resolve_tickers, summarize_unresolved_tickers
from filinglake.plans.companies import CompanyRun, save_disclosures
from filinglake.plans.extraction import Extraction
from filinglake.scaling.joins import fan_out_join, join_aggregate
from filinglake.scratch import materialize
from filinglake.sinks.csv import export_company_tables
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive

REPORT_KEY = ("cik", "years_back")
# Requests for more companies than this read most of any archive, so pushing down a CIK filter has no benefit.
MAX_CIK_FILTER_SIZE = 10_000


def ticker_filing_index(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """List the recent annual and quarterly reports for each requested ticker and lookback period."""
    archive, requests = _resolve_requests(Archive(spark, data_dir), tickers, years_back)
    with publish(spark, output_dir, "ticker_filing_index") as output:
        output.write("unknown_tickers", summarize_unresolved_tickers(requests))
    filings = order_filings(Extraction.of_companies(archive, requests, as_of).filings())
    return fan_out_join(
        filings, requests.select("ticker", *REPORT_KEY), REPORT_KEY, "seq"
    ).select(
        "ticker",
        "years_back",
        "source_pos",
        "cik",
        "seq",
        "form",
        "filing_date",
        "accession_number",
        "filing_url",
    )


def company_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    cash_rule: str = "cash_rollforward",
    alternate_tags: bool = False,
    save: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Build each requested ticker's filings, facts and quality report, and return a summary.

    With ``save``, each successful report is written as ``filings``, ``financial`` and ``quality_report`` CSVs
    under ``years_back=N/company=TICKER_CIK``, and ``failures`` records the error for each failed report.
    ``alternate_tags`` falls back to alternate tags for periods in which a metric's preferred tag is not used.
    """
    rules = QualityRules(cash_rule=cash_rule)
    run = process_tickers(
        Archive(spark, data_dir), tickers, as_of, years_back, rules, alternate_tags
    )
    if save:
        with publish(spark, output_dir, "company_report") as output:
            output.write("unknown_tickers", summarize_unresolved_tickers(run.resolved))
            output.write(
                "failures",
                run.ledger.filter("status = 'failed'").select(
                    "ticker", *REPORT_KEY, "error"
                ),
            )
            export_company_tables(run.tables, run.successes, output.folder)
    return join_aggregate(
        run.ledger, count_findings(run.tables["quality_report"]), REPORT_KEY, "left"
    ).selectExpr(
        "ticker",
        "years_back",
        "cik",
        "company_name",
        "IF(cik IS NULL, 'unresolved', status) AS status",
        "filings_count",
        "financial_records",
        *(
            f"IF(status = 'success', coalesce({name}, 0), NULL) AS {name}"
            for name in ("checks", "warnings", "errors")
        ),
    )


def company_disclosure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract, validate and save each requested ticker's segment and geographic revenue, and return a summary.

    Writes ``segment`` and ``geographic`` CSVs with one column per year under ``years_back=N/company=TICKER_CIK``,
    plus ``findings`` and ``missing_reports`` for all companies.
    """
    archive, requests = _resolve_requests(Archive(spark, data_dir), tickers, years_back)
    resolved_requests = requests.filter("cik IS NOT NULL").select(
        "ticker", "years_back", "cik"
    )
    extraction = Extraction.of_companies(archive, requests, as_of)
    with publish(spark, output_dir, "company_disclosure_report") as output:
        output.write("unknown_tickers", summarize_unresolved_tickers(requests))
        tables_to_count = save_disclosures(
            extraction.annual_reports,
            extraction.facts(["revenue"]),
            resolved_requests,
            output,
        )
    summary = with_row_counts(resolved_requests, tables_to_count)
    return summary.withColumnsRenamed(
        {"revenue_checks": "checks", "revenue_warnings": "warnings"}
    )


def process_tickers(
    archive: Archive,
    tickers: Sequence[str] | None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
    alternate_tags: bool = False,
) -> CompanyRun:
    """Return the tickers' filings, facts, quality report, cash flows and disclosures as DataFrames for interactive use."""
    archive, requests = _resolve_requests(archive, tickers, years_back)
    return CompanyRun(
        archive, requests, as_of, rules=rules, alternate_tags=alternate_tags
    )


def _resolve_requests(
    archive: Archive, tickers: Sequence[str] | None, years_back: int
) -> tuple[Archive, DataFrame]:
    """Return the archive to read and the distinct (``ticker``, ``years_back``) pairs resolved to companies.

    For up to ``MAX_CIK_FILTER_SIZE`` companies, the archive is filtered by CIK so that scans skip all others.
    """
    if tickers is None:
        raw_requests = (
            archive.table("report_requests")
            .filter("ticker IS NOT NULL")
            .fillna({"years_back": years_back})
        )
    else:
        request_rows = [
            (ticker, years_back)
            for ticker in ([tickers] if isinstance(tickers, str) else tickers)
        ]
        raw_requests = archive.spark.createDataFrame(
            request_rows, "ticker string, years_back int"
        )
    request_counts = raw_requests.groupBy("ticker", "years_back").agg(
        F.count("*").alias("requests")
    )
    requests = materialize(
        resolve_tickers(request_counts, archive.table("company_tickers"))
    )
    ciks = [
        row.cik
        for row in requests.select("cik")
        .dropna()
        .distinct()
        .take(MAX_CIK_FILTER_SIZE + 1)
    ]
    return archive.only(ciks if len(ciks) <= MAX_CIK_FILTER_SIZE else None), requests
