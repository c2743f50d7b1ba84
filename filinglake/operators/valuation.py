"""Discounted cash flow (DCF) valuation and market-implied discount rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import clip
from filinglake.operators.feed import filter_valid_records
from filinglake.operators.statements import with_growth, with_ratios

FORECAST_YEARS = 5
GROWTH_LIMITS = (-0.05, 0.15)
TERMINAL_GROWTH = 0.02

RATE_LIMITS = (0.025, 1.0)
# Enough iterations to narrow the rate interval to double precision.
BISECTION_ITERATIONS = 52


def build_valuation_inputs(statements: DataFrame) -> DataFrame:
    """Return each company's latest non-null ``free_cash``, if positive, with its fiscal year and clipped ``growth``."""
    return (
        with_growth(with_ratios(statements))
        .filter("free_cash IS NOT NULL")
        .groupBy("cik")
        .agg(
            F.max("fiscal_year").alias("fiscal_year"),
            F.expr("max_by(free_cash, fiscal_year) AS free_cash"),
            clip(
                "max_by(coalesce(revenue_cagr, 0), fiscal_year)", *GROWTH_LIMITS
            ).alias("growth"),
        )
        .filter("free_cash > 0")
    )


def compute_dcf_multiple(growth: Column, discount_rate: Column) -> Column:
    """Return the present value per dollar of free cash flow over the forecast period, plus the terminal value."""
    annual_factor = (1 + growth) / (1 + discount_rate)
    terminal_value = (
        F.pow(annual_factor, FORECAST_YEARS)
        * (1 + TERMINAL_GROWTH)
        / (discount_rate - TERMINAL_GROWTH)
    )
    return sum(
        (F.pow(annual_factor, year) for year in range(1, FORECAST_YEARS + 1)),
        terminal_value,
    )


def discount_cash_flows(inputs: DataFrame, discount_pcts: Sequence[int]) -> DataFrame:
    """Compute each company's ``present_value`` at each discount rate."""
    if min(discount_pcts) <= 100 * TERMINAL_GROWTH:
        raise ValueError("Discount rates must be above the terminal growth rate.")
    present_value = F.expr("double(free_cash)") * compute_dcf_multiple(
        F.col("growth"), F.expr("discount_pct / 100")
    )
    return inputs.withColumn(
        "discount_pct", F.explode(F.lit(list(discount_pcts)))
    ).select(
        "cik",
        "discount_pct",
        "fiscal_year",
        "free_cash",
        "growth",
        present_value.alias("present_value"),
    )


def get_latest_market_values(feed: DataFrame) -> DataFrame:
    """Return each company's latest positive public float, in USD."""
    return (
        filter_valid_records(feed)
        .filter(
            "taxonomy = 'dei' AND tag = 'EntityPublicFloat' AND unit = 'USD' AND val > 0"
        )
        .groupBy("cik")
        .agg(F.expr("max_by(val, struct(end_date, filed, record_id)) AS market_value"))
    )


def solve_discount_rates(inputs: DataFrame, market_values: DataFrame) -> DataFrame:
    """Solve for the ``implied_rate`` at which present value equals ``market_value``, using per-row bisection."""
    min_rate, max_rate = RATE_LIMITS
    growth = F.col("growth")
    market_multiple = F.col("paid")

    def update_lower_bound(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + (max_rate - min_rate) / F.pow(2.0, iteration)
        return F.when(
            compute_dcf_multiple(growth, midpoint) >= market_multiple, midpoint
        ).otherwise(lower_bound)

    status = (
        F.when(
            compute_dcf_multiple(growth, F.lit(min_rate)) < market_multiple,
            "below_range",
        )
        .when(
            compute_dcf_multiple(growth, F.lit(max_rate)) > market_multiple,
            "above_range",
        )
        .otherwise("solved")
    )
    implied_rate = F.aggregate(
        F.expr(f"sequence(1, {BISECTION_ITERATIONS})"),
        F.lit(min_rate),
        update_lower_bound,
    )
    return (
        inputs.join(market_values, "cik")
        .withColumn("paid", F.expr("double(market_value) / double(free_cash)"))
        .withColumn("status", status)
        .select(
            "cik",
            "market_value",
            "status",
            F.when(F.expr("status = 'solved'"), implied_rate).alias("implied_rate"),
        )
    )
