"""Determine each company's processing status and, if it failed, the cause."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.identifiers import normalize_cik
from filinglake.operators.registry import resolve_tickers
from filinglake.operators.screening import IS_ACCEPTED, IS_REJECTED, get_company_key
from filinglake.scaling.joins import join_aggregate, union_all

FAILURE_CAUSES = ("unresolved", "missing_input", "bad_input", "no_facts")
RECORD_COUNT_COLUMNS = ("financial_records", "filings_count")


def resolve_registry_entries(registry: DataFrame) -> DataFrame:
    """Return every registry entry as listed, with the ``cik`` that its ticker resolves to."""
    entries = registry.select(
        "entry_no", "ticker", normalize_cik("cik").alias("padded_cik"), "title"
    )
    return resolve_tickers(entries, registry).selectExpr(
        "entry_no", "ticker", "padded_cik", "title AS company_name", "cik"
    )


def count_records(screened_filings: DataFrame, screened_facts: DataFrame) -> DataFrame:
    """Count the accepted facts, accepted filings and ``rejected`` inputs of each company that has both payloads."""
    key = get_company_key(screened_facts)
    rejected_count = f"count_if({IS_REJECTED})"
    filing_counts = screened_filings.groupBy(*key).agg(
        F.expr(f"count_if({IS_ACCEPTED}) AS filings_count"),
        F.expr(f"{rejected_count} AS bad_filings"),
    )
    fact_counts = screened_facts.groupBy(*key).agg(
        F.expr(f"count_if({IS_ACCEPTED}) AS financial_records"),
        F.expr(f"{rejected_count} AS bad_facts"),
    )
    return fact_counts.join(filing_counts, key).selectExpr(
        *key, *RECORD_COUNT_COLUMNS, "bad_facts + bad_filings AS rejected"
    )


def assign_company_status(resolved: DataFrame, counts: DataFrame) -> DataFrame:
    """Set ``status``, the first applicable ``error``, and the record counts for successful companies.

    Only missing or invalid input fails a company; failed quality checks and an empty filing list do not.
    """
    error = """CASE WHEN cik IS NULL THEN 'unresolved'
                    WHEN rejected IS NULL THEN 'missing_input'
                    WHEN rejected > 0 THEN 'bad_input'
                    WHEN financial_records = 0 THEN 'no_facts' END"""
    return (
        join_aggregate(resolved, counts, get_company_key(counts), "left")
        .withColumn("error", F.expr(error))
        .selectExpr(
            *resolved.drop("status").columns,
            "IF(error IS NULL, 'success', 'failed') AS status",
            "error",
            *(
                f"IF(error IS NULL, {name}, NULL) AS {name}"
                for name in RECORD_COUNT_COLUMNS
            ),
        )
    )


def with_first_rejection(ledger: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add each company's rejection count as ``flaws``, and the source, tag, position and reason of its first rejection."""
    fields = ("source", "tag", "pos", "reason")
    rejection_summary = rejected.groupBy("cik").agg(
        F.count("*").alias("flaws"), F.min(F.struct(*fields)).alias("flaw")
    )
    return join_aggregate(ledger, rejection_summary, "cik", "left").selectExpr(
        *ledger.columns,
        "coalesce(flaws, 0) AS flaws",
        *(f"flaw.{field} AS flaw_{field}" for field in fields),
    )


def with_row_counts(companies: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add one column per table, named after it, with the company's row count in that table."""
    key = get_company_key(companies)
    tagged_rows = union_all(
        df.select(*key, F.lit(True).alias(name)) for name, df in tables.items()
    )
    counts = tagged_rows.groupBy(*key).agg(
        *(F.count(name).alias(name) for name in tables)
    )
    return (
        join_aggregate(companies, counts, key, "left")
        .select(*companies.columns, *tables)
        .fillna(0, list(tables))
    )


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Return a single row with the counts of entries, successes, failures by cause, and records."""
    return ledger.selectExpr(
        "count(*) AS entries",
        "count_if(status = 'success') AS successes",
        "count_if(status = 'failed') AS failures",
        *(f"count_if(error = '{cause}') AS {cause}" for cause in FAILURE_CAUSES),
        *(f"coalesce(sum({name}), 0) AS {name}" for name in RECORD_COUNT_COLUMNS),
    )
