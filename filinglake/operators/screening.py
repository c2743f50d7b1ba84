"""Classify payload entries as accepted, ignored or rejected.

Screening labels every entry with an ``outcome`` instead of raising, so one company's invalid input
does not fail the whole job. Every payload keeps at least one row, even if it is empty or malformed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.dates import within_lookback
from filinglake.sources.fetches import never_fetched

IS_ACCEPTED = "outcome = 'accepted'"
IS_REJECTED = "outcome IN ('unreadable', 'bad_date', 'missing_field')"


def get_company_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify one company's data.

    A table that serves requests with different lookback periods includes ``years_back``, and each
    period is then numbered and validated independently. All rows for a key come from a single payload,
    which was one input row, so a window partitioned by the key is bounded regardless of company size.
    """
    return ["cik", "years_back"] if "years_back" in df.columns else ["cik"]


def accepted(screened: DataFrame) -> DataFrame:
    """Return the accepted entries without the ``outcome`` column."""
    return screened.filter(IS_ACCEPTED).drop("outcome")


def drop_ignored(screened: DataFrame, position_col: str) -> DataFrame:
    """Drop ignored entries, but keep the first entry of each list to record that its payload exists."""
    return screened.filter(f"outcome != 'ignored' OR coalesce({position_col}, 0) = 0")


def apply_per_row_lookback(
    screened: DataFrame, filed_col: str, as_of: date
) -> DataFrame:
    """Mark dated entries as ignored if ``filed_col`` is before the row's ``years_back`` lookback period."""
    is_too_old = F.col("outcome").isin("accepted", "missing_field") & ~within_lookback(
        filed_col, as_of, F.col("years_back")
    )
    return screened.withColumn(
        "outcome", F.when(is_too_old, "ignored").otherwise(F.col("outcome"))
    )


def get_rejected_filings(screened: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the quarantine rows for filing lists: failed downloads, unreadable payloads and invalid entries."""
    rejected = screened.filter(IS_REJECTED).selectExpr(
        "cik", "string(NULL) AS tag", "source_pos AS pos", "outcome"
    )
    return _build_quarantine_rows("submissions", rejected, fetches)


def get_rejected_facts(screened: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the quarantine rows for company facts: failed downloads, unreadable payloads and invalid records."""
    rejected = screened.filter(IS_REJECTED).selectExpr(
        "cik", "metric_name AS tag", "record_pos AS pos", "outcome"
    )
    return _build_quarantine_rows("company_facts", rejected, fetches)


def _build_quarantine_rows(
    source: str, rejected: DataFrame, fetches: DataFrame
) -> DataFrame:
    not_fetched = never_fetched(fetches).withColumn("outcome", F.lit("not_fetched"))
    return rejected.unionByName(not_fetched, allowMissingColumns=True).selectExpr(
        f"'{source}' AS source", "cik", "tag", "pos", "outcome AS reason"
    )
