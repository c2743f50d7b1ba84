"""Consistency checks on balance sheets and cash flows.

:func:`build_company_years` aggregates the facts to a few rows per company; the annual checks are projections
of that table. A check fails only when the deviation is strictly above its tolerance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.defaults import BALANCE_TOLERANCE_PCT, CASH_TOLERANCE_PCT
from filinglake.functions.columns import TOTAL
from filinglake.functions.ratios import deviation_pct, exceeds_tolerance
from filinglake.operators.facts import pick_version
from filinglake.operators.screening import get_company_key

BALANCE_METRICS = ("assets", "liabilities", "equity")
CASH_METRICS = ("ocf", "icf", "fcf", "capex", "cash")
ROLLFORWARD_METRICS = ("ocf", "icf", "fcf", "cash")


def build_company_years(
    facts_df: DataFrame, balance_version: str = "first"
) -> DataFrame:
    """Pivot annual facts to one row per company and fiscal year, with the columns the checks need.

    Cash metrics use the latest filed version, so amendments take precedence; balance metrics use
    ``balance_version``. A year is ``complete`` if it has all of the cash roll-forward metrics.
    ``prior_year`` is the previous year with any annual fact, so it is computed before incomplete years
    are dropped. Facts with no annual period are grouped into a row with a null year, which keeps their
    company in the table and its ``unreported`` cash metrics accurate.
    """
    key_cols = get_company_key(facts_df)
    versions = dict.fromkeys(BALANCE_METRICS, balance_version) | dict.fromkeys(
        CASH_METRICS, "latest"
    )
    annual_cols = {
        name: F.expr(f"IF(fiscal_period = 'FY', {name}, NULL)")
        for name in ("fiscal_year", "metric")
    }
    years = (
        facts_df.withColumns(annual_cols)
        .groupBy(*key_cols, "fiscal_year")
        .agg(
            *(
                pick_version("value", version, f"metric = '{metric}'").alias(metric)
                for metric, version in versions.items()
            )
        )
    )
    complete_expr = " AND ".join(
        f"{name} IS NOT NULL" for name in ("fiscal_year", *ROLLFORWARD_METRICS)
    )
    company_window = f"PARTITION BY {', '.join(key_cols)}"
    ordered_window = f"{company_window} ORDER BY fiscal_year NULLS FIRST"
    unreported_exprs = ", ".join(
        f"IF(count({metric}) OVER ({company_window}) = 0, '{metric}', NULL)"
        for metric in CASH_METRICS
    )
    return years.selectExpr("*", f"{complete_expr} AS complete").selectExpr(
        "*",
        f"lag(fiscal_year) OVER ({ordered_window}) AS prior_year",
        f"CAST(cash - lag(IF(complete, cash, NULL)) OVER ({ordered_window}) AS {TOTAL}) AS cash_delta",
        f"lag(capex) OVER ({ordered_window}) AS prior_capex",
        f"array_compact(array({unreported_exprs})) AS unreported",
        f"row_number() OVER ({ordered_window}) = 1 AS first_row",
    )


def annual_cash(years: DataFrame) -> DataFrame:
    """Return the cash flow metrics for complete years, with the change in cash since the prior year."""
    columns = ["fiscal_year", *ROLLFORWARD_METRICS, "capex", "prior_year", "cash_delta"]
    return years.filter("complete").select(*get_company_key(years), *columns)


def find_missing_required_metrics(years: DataFrame) -> DataFrame:
    """Return companies with at least one cash metric that never appears in their annual facts."""
    key_cols = get_company_key(years)
    return (
        years.withColumn(
            "annual_years", F.count("fiscal_year").over(Window.partitionBy(*key_cols))
        )
        .filter("first_row AND size(unreported) > 0")
        .selectExpr(
            *key_cols,
            "array_join(unreported, ',') AS missing",
            "size(unreported) AS missing_count",
            "annual_years",
        )
    )


def evaluate_balance_equation(
    balance_sheets_df: DataFrame, tolerance_pct: float = BALANCE_TOLERANCE_PCT
) -> DataFrame:
    """Return rows that have all three totals, with ``diff``, ``diff_pct`` and ``status``. Zero-asset rows pass."""
    is_failed = F.expr("assets != 0") & exceeds_tolerance(
        "diff", "assets", tolerance_pct
    )
    return (
        balance_sheets_df.dropna(subset=BALANCE_METRICS)
        .withColumn("diff", F.expr(f"CAST(assets - (liabilities + equity) AS {TOTAL})"))
        .withColumns(
            {
                "diff_pct": F.coalesce(deviation_pct("diff", "assets"), F.lit(0.0)),
                "status": F.when(is_failed, "failed").otherwise("passed"),
            }
        )
    )


def compare_amounts(
    left_col: str, right_col: str, tolerance_pct: float
) -> dict[str, Column]:
    """Build ``diff``, ``diff_pct`` and ``verdict`` columns comparing two amounts, relative to the larger magnitude."""
    diff_expr = f"{left_col} - {right_col}"
    max_abs_expr = f"greatest(abs({left_col}), abs({right_col}))"
    verdict = (
        F.when(F.expr(f"{left_col} = 0 AND {right_col} = 0"), "both_zero")
        .when(exceeds_tolerance(diff_expr, max_abs_expr, tolerance_pct), "failed")
        .otherwise("passed")
    )
    return {
        "diff": F.expr(f"CAST(abs({diff_expr}) AS {TOTAL})"),
        "diff_pct": deviation_pct(diff_expr, max_abs_expr),
        "verdict": verdict,
    }


def check_balance_sheet(
    years: DataFrame, tolerance_pct: float = BALANCE_TOLERANCE_PCT
) -> DataFrame:
    """Check that assets equal liabilities plus equity for each year that reports all three."""
    balance_sheets_df = years.filter("fiscal_year IS NOT NULL").select(
        *get_company_key(years), "fiscal_year", *BALANCE_METRICS
    )
    return evaluate_balance_equation(balance_sheets_df, tolerance_pct)


def check_cash_rollforward(
    years: DataFrame, tolerance_pct: float = CASH_TOLERANCE_PCT
) -> DataFrame:
    """Check that operating, investing and financing cash flows sum to the change in cash for each complete year."""
    status_expr = """CASE WHEN prior_year IS NULL THEN 'first_year'
                     WHEN cash_delta IS NULL THEN 'prior_missing'
                     ELSE verdict END"""
    checked_df = (
        years.withColumn("flow_sum", F.expr(f"CAST(ocf + icf + fcf AS {TOTAL})"))
        .withColumns(compare_amounts("flow_sum", "cash_delta", tolerance_pct))
        .withColumn("status", F.expr(status_expr))
    )
    return _build_cash_results(
        checked_df,
        ROLLFORWARD_METRICS,
        ["prior_year", "flow_sum", "cash_delta", "diff", "diff_pct"],
    )


def check_cash_after_capex(
    years: DataFrame, tolerance_pct: float = CASH_TOLERANCE_PCT
) -> DataFrame:
    """Check that operating cash flow minus capital expenditure equals the ``fcf`` metric for each complete year.

    This rule interprets ``fcf`` as free cash flow. The standard dictionary defines it as financing cash flow,
    so most companies fail; use :func:`check_cash_rollforward` by default.
    """
    status_expr = """CASE WHEN capex IS NULL THEN 'missing_capex'
                     WHEN prior_year IS NULL THEN 'first_year'
                     WHEN cash_delta IS NULL OR prior_capex IS NULL THEN 'prior_missing'
                     ELSE verdict END"""
    diff_cols = ["cash_delta", "diff", "diff_pct"]
    checked_df = (
        years.withColumn("after_capex", F.expr(f"CAST(ocf - abs(capex) AS {TOTAL})"))
        .withColumns(compare_amounts("after_capex", "fcf", tolerance_pct))
        .withColumn("status", F.expr(status_expr))
        .withColumns(
            {
                name: F.expr(f"IF(status IN ('passed', 'failed'), {name}, NULL)")
                for name in diff_cols
            }
        )
    )
    return _build_cash_results(
        checked_df, CASH_METRICS, ["prior_year", "after_capex", "fcf", *diff_cols]
    )


def _build_cash_results(
    checked_df: DataFrame, required_metrics: Sequence[str], detail_cols: Sequence[str]
) -> DataFrame:
    """Return each company's complete years, or one ``missing_metrics`` row if it never reports a required metric."""
    missing = F.nullif(
        F.array_join(
            F.array_intersect("unreported", F.lit(list(required_metrics))), ","
        ),
        F.lit(""),
    )
    return (
        checked_df.withColumn("missing", missing)
        .filter("IF(missing IS NULL, complete, first_row)")
        .selectExpr(
            *get_company_key(checked_df),
            "IF(missing IS NULL, fiscal_year, NULL) AS fiscal_year",
            "IF(missing IS NULL, status, 'missing_metrics') AS status",
            "missing",
            *(f"IF(missing IS NULL, {name}, NULL) AS {name}" for name in detail_cols),
        )
    )
