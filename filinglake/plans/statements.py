"""Jobs that build financial statements and valuations from the fact feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import CASH_TOLERANCE_PCT
from filinglake.operators.cross_section import benchmark_margins
from filinglake.operators.quarters import (
    check_quarterly_cash,
    derive_quarters,
    compute_trailing_twelve_months,
    score_earnings_surprises,
)
from filinglake.operators.statements import (
    GROWTH_RATES,
    RATIOS,
    build_statements,
    build_quarter_end_snapshots,
    with_growth,
    with_ratios,
)
from filinglake.operators.valuation import (
    discount_cash_flows,
    get_latest_market_values,
    solve_discount_rates,
    build_valuation_inputs,
)
from filinglake.plans.extraction import Extraction
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive


def build_statement_panel(archive: Archive) -> DataFrame:
    """Build the annual statement panel for use by other jobs, without publishing it."""
    return build_statements(archive.table("fact_feed"), archive.dictionary)


def annual_statements(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the company-year panel of all twelve metrics, aligned to each year's period end. Writes ``panel``."""
    with publish(spark, output_dir, "annual_statements") as output:
        return output.write("panel", build_statement_panel(Archive(spark, data_dir)))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, returns, leverage, accruals and free cash flow for every company-year."""
    return with_ratios(build_statement_panel(Archive(spark, data_dir))).select(
        "cik", "fiscal_year", *RATIOS, "free_cash"
    )


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year and three-year growth, and its change in operating cash flow."""
    return with_growth(build_statement_panel(Archive(spark, data_dir))).select(
        "cik", "fiscal_year", *GROWTH_RATES
    )


def quarterly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive discrete quarters from year-to-date and annual amounts, including the rarely reported Q4."""
    archive = Archive(spark, data_dir)
    return derive_quarters(archive.table("fact_feed"), archive.dictionary)


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly revenue, income and cash flows into trailing twelve-month totals."""
    return compute_trailing_twelve_months(quarterly_flows(spark, data_dir))


def quarterly_cash_check(
    spark: SparkSession, data_dir: str, *, tolerance_pct: float = CASH_TOLERANCE_PCT
) -> DataFrame:
    """Run the cash roll-forward check per quarter instead of per year."""
    archive = Archive(spark, data_dir)
    return check_quarterly_cash(
        archive.table("fact_feed"), archive.dictionary, tolerance_pct
    )


def earnings_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's year-over-year earnings change, scaled by its historical volatility."""
    archive = Archive(spark, data_dir)
    return score_earnings_surprises(
        derive_quarters(archive.table("fact_feed"), archive.dictionary, ["net_income"])
    )


def point_in_time_fundamentals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2017,
    last_year: int = 2024,
    max_age_days: int = 550
) -> DataFrame:
    """Snapshot the balance-sheet figures that were public at each quarter end, avoiding look-ahead bias in backtests."""
    archive = Archive(spark, data_dir)
    return build_quarter_end_snapshots(
        archive.table("fact_feed"),
        archive.dictionary,
        first_year,
        last_year,
        max_age_days,
    )


def industry_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each company's net margin against its industry in the same year."""
    archive = Archive(spark, data_dir)
    return benchmark_margins(
        build_statement_panel(archive), Extraction(archive).industries()
    )


def dcf_valuation(
    spark: SparkSession, data_dir: str, *, discount_pcts: Sequence[int] = (8, 10, 12)
) -> DataFrame:
    """Compute a DCF valuation at each discount rate for every company with positive free cash flow."""
    return discount_cash_flows(
        build_valuation_inputs(build_statement_panel(Archive(spark, data_dir))),
        discount_pcts,
    )


def implied_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the discount rate at which each company's discounted cash flows equal its market value."""
    archive = Archive(spark, data_dir)
    return solve_discount_rates(
        build_valuation_inputs(build_statement_panel(archive)),
        get_latest_market_values(archive.table("fact_feed")),
    )
