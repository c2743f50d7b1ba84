"""Stateful streaming queries that update their results incrementally.

Each is a keyed aggregation that does not depend on input order, so duplicates, late rows and
micro-batch boundaries do not affect the result. Rows are partially aggregated before the shuffle, and
the state is one row per key. The same functions return the same results on batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.dates import utc_date
from filinglake.operators.checks import BALANCE_METRICS, evaluate_balance_equation
from filinglake.operators.feed import filter_standard_records
from filinglake.operators.filings import classify_filings
from filinglake.operators.html_tables import extract_revenue_rows, locate_tables
from filinglake.operators.registry import resolve_tickers
from filinglake.operators.screening import accepted
from filinglake.scaling.joins import fan_out_join, union_all
from filinglake.sources.dictionary import MetricDictionary
from filinglake.sources.fetches import DOCUMENT_KEY, filter_successful_fetches
from filinglake.sources.markup import scan_documents
from filinglake.sources.payloads import parse_submissions

ANNUAL_FACT_KEY = ("cik", "fiscal_year", "metric", "unit")
BALANCE_SHEET_KEY = ("cik", "accn", "unit", "end_date")
TABLE_KEY = (*DOCUMENT_KEY, "kind")
REVENUE_LINES_SCHEMA = (
    "cik bigint, accession_folder string, document_name string, kind string, fetch_id bigint,"
    " lines array<struct<row_pos: int, year: int, name: string, value: decimal(28,6)>>"
)


def get_latest_annual_facts(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Return the latest filed annual value of each preferred tag, per :data:`ANNUAL_FACT_KEY`."""
    return (
        filter_standard_records(feed, dictionary.preferred())
        .filter("fp = 'FY' AND fy IS NOT NULL")
        .withColumnRenamed("fy", "fiscal_year")
        .groupBy(*ANNUAL_FACT_KEY)
        .agg(F.expr("max(struct(filed, end_date, record_id, val, accn)) AS latest"))
        .selectExpr(
            *ANNUAL_FACT_KEY,
            "latest.val AS value",
            "latest.filed",
            "latest.end_date",
            "latest.accn",
            "latest.record_id",
        )
    )


def validate_balance_sheets(
    feed: DataFrame, dictionary: MetricDictionary, tolerance_pct: float
) -> DataFrame:
    """Check the balance equation per :data:`BALANCE_SHEET_KEY` once all three totals have arrived.

    Incomplete balance sheets remain in the state store.
    """
    total_exprs = (
        F.expr(
            f"max_by(val, IF(metric = '{metric}', struct(-priority AS preference, record_id), NULL)) AS {metric}"
        )
        for metric in BALANCE_METRICS
    )
    totals = (
        filter_standard_records(feed, dictionary, BALANCE_METRICS)
        .groupBy(*BALANCE_SHEET_KEY)
        .agg(*total_exprs)
    )
    return evaluate_balance_equation(totals, tolerance_pct)


def get_latest_document_tables(documents: DataFrame) -> DataFrame:
    """Return the table located in the latest fetch, per :data:`TABLE_KEY`; ``rows`` is null if none was found.

    Documents are parsed before the shuffle, so the state holds only small cell grids, never raw HTML.
    """
    # Null out the error so that an unusable fetch is treated as having no tables, which clears both table kinds.
    scanned = scan_documents(filter_successful_fetches(documents)).withColumn(
        "error", F.lit(None)
    )
    return (
        locate_tables(scanned)
        .groupBy(*TABLE_KEY)
        .agg(
            F.expr(
                "max_by(struct(fetch_id, rows), struct(fetched_at, fetch_id)) AS current"
            )
        )
        .select(*TABLE_KEY, "current.*")
    )


def collect_revenue_lines(tables: DataFrame) -> DataFrame:
    """Collect each table's revenue ``lines`` into one row.

    An upsert then replaces all previous lines atomically, even when the new array is empty.
    """
    key_cols = [*TABLE_KEY, "fetch_id"]
    lines = extract_revenue_rows(tables).selectExpr(
        *key_cols, "struct(row_pos, year, name, value) AS line"
    )
    return (
        union_all([tables.select(*key_cols), lines])
        .groupBy(*key_cols)
        .agg(F.collect_list("line").alias("lines"))
    )


def build_watchlist(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the requested tickers that resolve to a ``cik``, with the date each was first requested."""
    first_requests = requests.groupBy("ticker").agg(
        utc_date("min(requested_at)").alias("watched_since")
    )
    return (
        resolve_tickers(first_requests, registry)
        .filter("cik IS NOT NULL")
        .select("ticker", "cik", "watched_since")
    )


def build_new_filing_alerts(fetches: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one alert per watched ticker and periodic report filed on or after ``watched_since``.

    Deduplication keeps the first listing seen.
    """
    filings = accepted(
        classify_filings(
            parse_submissions(filter_successful_fetches(fetches)), years_back=None
        )
    )
    return (
        fan_out_join(filings, watchlist, ["cik"], "accession_number")
        .filter("filing_date >= watched_since")
        .select(
            "ticker",
            "accession_number",
            "cik",
            "watched_since",
            "fetch_id",
            "form",
            "filing_date",
        )
        .dropDuplicates(["ticker", "accession_number"])
    )
