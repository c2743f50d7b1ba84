"""Jobs that run data quality checks on the extracted facts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import (
    AS_OF,
    BALANCE_TOLERANCE_PCT,
    CASH_TOLERANCE_PCT,
    LOOKBACK_YEARS,
)
from filinglake.operators.checks import (
    BALANCE_METRICS,
    annual_cash,
    check_balance_sheet,
    check_cash_after_capex,
    check_cash_rollforward,
    build_company_years,
    find_missing_required_metrics,
)
from filinglake.operators.facts import filter_annual_facts, order_facts
from filinglake.operators.findings import (
    QualityRules,
    build_quality_report,
    count_findings,
    find_failure_streaks,
    merge_quality_findings,
    roll_up_by_industry,
)
from filinglake.plans.extraction import Extraction
from filinglake.plans.facts import FACT_COLUMNS
from filinglake.scratch import cached, materialize
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    balance_tolerance_pct: float = BALANCE_TOLERANCE_PCT,
    cash_tolerance_pct: float = CASH_TOLERANCE_PCT,
    cash_rule: str = "cash_rollforward",
    alternate_tags: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build each company's ordered report of checks, warnings and errors from the raw facts payloads.

    ``cash_rule`` also accepts ``cash_after_capex``. ``alternate_tags`` extends the checks to companies that do not use
    the preferred tags, and ``ciks`` restricts the job to the given companies. Writes ``facts``, ``annual_cash`` and
    ``findings``.
    """
    rules = QualityRules(balance_tolerance_pct, cash_tolerance_pct, cash_rule)
    extraction = Extraction(Archive(spark, data_dir).only(ciks), as_of, years_back)
    extracted_facts = (
        extraction.facts_with_alternates() if alternate_tags else extraction.facts()
    )
    with publish(spark, output_dir, "quality_report") as output:
        facts = output.write(
            "facts", order_facts(extracted_facts).select(*FACT_COLUMNS)
        )
        with cached(build_company_years(facts)) as company_years:
            output.write("annual_cash", annual_cash(company_years))
            return output.write("findings", build_quality_report(company_years, rules))


def balance_sheet_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    tolerance_pct: float = BALANCE_TOLERANCE_PCT,
    pick: str = "first",
) -> DataFrame:
    """Check that assets equal liabilities plus equity for each company-year.

    By default each total uses the ``first`` listed value, which may be a prior-period comparative.
    ``pick="latest"`` uses the most recently filed value.
    """
    facts = Extraction(Archive(spark, data_dir), as_of, years_back).facts(
        BALANCE_METRICS
    )
    return check_balance_sheet(
        build_company_years(filter_annual_facts(facts), pick), tolerance_pct
    )


def listed_years(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """List each company's fiscal years with annual facts, flagging whether the cash flow data is complete."""
    company_years = _load_company_years(spark, data_dir, as_of, years_back)
    return company_years.filter("fiscal_year IS NOT NULL").select(
        "cik", "fiscal_year", "prior_year", "complete"
    )


def annual_cash_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Build each company's annual cash flow table from the latest filed values, including the change in cash."""
    return annual_cash(_load_company_years(spark, data_dir, as_of, years_back))


def missing_cash_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """List companies whose annual facts are missing a metric required by the cash checks."""
    return find_missing_required_metrics(
        _load_company_years(spark, data_dir, as_of, years_back)
    )


def cash_rollforward_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    tolerance_pct: float = CASH_TOLERANCE_PCT,
) -> DataFrame:
    """Check that operating, investing and financing cash flows sum to the annual change in cash."""
    return check_cash_rollforward(
        _load_company_years(spark, data_dir, as_of, years_back), tolerance_pct
    )


def cash_after_capex_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    tolerance_pct: float = CASH_TOLERANCE_PCT,
) -> DataFrame:
    """Check the alternative cash rule: operating cash flow minus capex equals the ``fcf`` metric."""
    return check_cash_after_capex(
        _load_company_years(spark, data_dir, as_of, years_back), tolerance_pct
    ).drop("prior_year")


def quality_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Count each company's passed checks, warnings and errors."""
    return count_findings(_build_findings(spark, data_dir, as_of, years_back))


def quality_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Find companies that fail the same check in two or more consecutive years."""
    return find_failure_streaks(_build_findings(spark, data_dir, as_of, years_back))


def industry_quality_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Roll up check failure rates by industry and year, with subtotals."""
    industries = Extraction(Archive(spark, data_dir)).industries()
    return roll_up_by_industry(
        _build_findings(spark, data_dir, as_of, years_back), industries
    )


def _load_company_years(
    spark: SparkSession, data_dir: str, as_of: date, years_back: int
) -> DataFrame:
    return build_company_years(
        Extraction(Archive(spark, data_dir), as_of, years_back).facts()
    )


def _build_findings(
    spark: SparkSession, data_dir: str, as_of: date, years_back: int
) -> DataFrame:
    # Both checks read the company-year summary, so materialize it to avoid parsing the payloads twice.
    return merge_quality_findings(
        materialize(_load_company_years(spark, data_dir, as_of, years_back))
    )
