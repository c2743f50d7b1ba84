"""Find pending downloads and schedule them under a rate limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.identifiers import (
    COMPANY_FACTS_URL,
    COMPANY_TICKERS_URL,
    SUBMISSIONS_URL,
    build_payload_url,
)
from filinglake.operators.filings import filter_annual_reports
from filinglake.scaling.joins import union_all
from filinglake.scaling.ranking import rank_values
from filinglake.scratch import materialize
from filinglake.sources.fetches import DOCUMENT_KEY

PAYLOAD_URLS = {"submissions": SUBMISSIONS_URL, "company_facts": COMPANY_FACTS_URL}


def find_pending_payloads(
    source: str, companies: DataFrame, readable_ciks: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the ``source`` URLs for companies that do not have a readable payload yet."""
    return (
        companies.join(readable_ciks, "cik", "left_anti")
        .join(fetches.groupBy("cik").agg(*_build_attempt_aggregates()), "cik", "left")
        .withColumns(
            {
                "url": build_payload_url(PAYLOAD_URLS[source], "cik"),
                "source": F.lit(source),
            }
        )
    )


def find_pending_documents(filings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the URLs of annual reports with a primary document whose latest successful fetch is missing or empty."""
    has_content = F.expr(
        "max_by(html != '', IF(http_status = 200, struct(fetched_at, fetch_id), NULL)) AS held"
    )
    return (
        filter_annual_reports(filings.filter("primary_document != ''"))
        .join(
            fetches.groupBy(*DOCUMENT_KEY).agg(
                has_content, *_build_attempt_aggregates()
            ),
            list(DOCUMENT_KEY),
            "left",
        )
        .filter("held IS NOT TRUE")
        .selectExpr(
            "filing_url AS url",
            "'filing_documents' AS source",
            "cik",
            "attempts",
            "last_status",
        )
    )


def schedule_downloads(pending: DataFrame, requests_per_second: float) -> DataFrame:
    """Assign each URL a ``seq`` and ``start_second``: the registry first, then ``pending`` URLs by fewest attempts."""
    if requests_per_second <= 0:
        raise ValueError("The request rate must be positive.")
    registry = pending.sparkSession.range(1).select(
        F.lit(COMPANY_TICKERS_URL).alias("url"), F.lit("registry").alias("source")
    )
    request_sql = "struct(source != 'registry' AS waits, coalesce(attempts, 0) AS attempts, url, source, cik, last_status)"
    requests = materialize(
        union_all([registry, pending])
        .groupBy("url")
        .agg(F.expr(f"max({request_sql}) AS request"))
    )
    return rank_values(requests, [], "request").select(
        *(
            f"request.{name}"
            for name in ("url", "source", "cik", "attempts", "last_status")
        ),
        (F.col("below") + 1).alias("seq"),
        F.floor(F.col("below") / requests_per_second).alias("start_second"),
    )


def _build_attempt_aggregates() -> list[Column]:
    return [
        F.count("*").alias("attempts"),
        F.expr("max_by(http_status, struct(fetched_at, fetch_id)) AS last_status"),
    ]
