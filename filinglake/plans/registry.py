"""Jobs that process the company registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import AS_OF, REQUESTS_PER_SECOND, LOOKBACK_YEARS
from filinglake.functions.identifiers import normalize_cik
from filinglake.operators.downloads import (
    PAYLOAD_URLS,
    find_pending_documents,
    find_pending_payloads,
    schedule_downloads,
)
from filinglake.operators.registry import (
    build_company_manifest,
    group_lineages,
    resolve_tickers,
    build_ticker_periods,
    explode_registry,
    summarize_unresolved_tickers,
)
from filinglake.plans.extraction import Extraction
from filinglake.scaling.joins import union_all
from filinglake.scratch import cached, materialize
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive
from filinglake.sources.payloads import REGISTRY_SCHEMA, parse_bodies, parse_headers


def ticker_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested ticker to a company, flagging unknown and ambiguous tickers."""
    return _resolve_report_requests(Archive(spark, data_dir)).select(
        "request_id",
        "ticker",
        "status",
        normalize_cik("cik").alias("padded_cik"),
        "company_name",
        "candidates",
    )


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested tickers that do not resolve to a company, with their request counts."""
    return summarize_unresolved_tickers(
        _resolve_report_requests(Archive(spark, data_dir)).selectExpr(
            "*", "1 AS requests"
        )
    )


def fetch_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List each registry entry's payload URLs and flag the payloads that need to be fetched.

    A payload needs fetching if it has no successful fetch or the latest one cannot be parsed. Writes ``manifest``.
    """
    archive = Archive(spark, data_dir)
    submissions_ciks, facts_ciks = (
        _get_ciks_with_readable_payload(archive, table)
        for table in ("submissions", "company_facts")
    )
    with publish(spark, output_dir, "fetch_manifest") as output:
        return output.write(
            "manifest",
            build_company_manifest(
                archive.table("company_tickers"), submissions_ciks, facts_ciks
            ),
        )


def download_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    requests_per_second: float = REQUESTS_PER_SECOND,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ordered download queue: the registry, pending payloads and missing annual reports.

    Each URL includes its previous ``attempts``, its ``last_status`` and the ``start_second`` allowed by the
    rate limit. URLs that fail repeatedly are scheduled last. Writes ``queue``.
    """
    archive = Archive(spark, data_dir)
    companies = archive.table("company_tickers").select("cik").dropna().distinct()
    pending_downloads = [
        find_pending_payloads(
            table,
            companies,
            _get_ciks_with_readable_payload(archive, table),
            archive.table(table),
        )
        for table in PAYLOAD_URLS
    ]
    pending_downloads.append(
        find_pending_documents(
            Extraction(archive, as_of, years_back).filings(),
            archive.table("filing_documents"),
        )
    )
    with publish(spark, output_dir, "download_queue") as output:
        return output.write(
            "queue",
            schedule_downloads(union_all(pending_downloads), requests_per_second),
        )


def ticker_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive validity periods for each ticker-to-company mapping from the registry snapshots. Writes ``history``."""
    mappings = (
        _load_snapshot_entries(Archive(spark, data_dir))
        .select("ticker", "padded_cik", "snapshot_date")
        .dropna()
    )
    with publish(spark, output_dir, "ticker_history") as output, cached(
        mappings.distinct()
    ) as distinct_mappings:
        return output.write("history", build_ticker_periods(distinct_mappings))


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CIKs into connected components, linked transitively by shared or reassigned tickers."""
    entries = _load_snapshot_entries(Archive(spark, data_dir)).filter(
        "padded_cik IS NOT NULL"
    )
    return group_lineages(
        materialize(entries.select("padded_cik", "ticker").distinct())
    )


def _get_ciks_with_readable_payload(archive: Archive, table: str) -> DataFrame:
    return (
        Extraction(archive)
        .payloads(table, parse_headers)
        .filter("payload IS NOT NULL")
        .select("cik")
    )


def _resolve_report_requests(archive: Archive) -> DataFrame:
    return resolve_tickers(
        archive.table("report_requests"), archive.table("company_tickers")
    )


def _load_snapshot_entries(archive: Archive) -> DataFrame:
    return explode_registry(
        parse_bodies(archive.table("registry_files"), REGISTRY_SCHEMA)
    )
