"""Build the data quality report from check results and summarize its findings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.defaults import BALANCE_TOLERANCE_PCT, CASH_TOLERANCE_PCT
from filinglake.functions.amounts import format_money, format_pct
from filinglake.operators.checks import (
    check_balance_sheet,
    check_cash_after_capex,
    check_cash_rollforward,
)
from filinglake.operators.screening import get_company_key

# Maps each cash rule to its check function and the column that holds its summed cash flows.
CASH_RULES = {
    "cash_rollforward": (check_cash_rollforward, "flow_sum"),
    "cash_after_capex": (check_cash_after_capex, "after_capex"),
}


@dataclass(frozen=True)
class QualityRules:
    """Check selection and tolerances for a quality report."""

    balance_tolerance_pct: float = BALANCE_TOLERANCE_PCT
    cash_tolerance_pct: float = CASH_TOLERANCE_PCT
    cash_rule: str = "cash_rollforward"

    def __post_init__(self):
        if self.cash_rule not in CASH_RULES:
            raise ValueError(
                f"cash_rule must be one of {list(CASH_RULES)}, not {self.cash_rule!r}."
            )


DEFAULT_QUALITY_RULES = QualityRules()


def merge_quality_findings(
    company_years: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Run the balance sheet and cash checks and union the results, adding ``type`` and ``message``.

    The type is ``check`` for a passed check, ``error`` for missing inputs and ``warning`` otherwise.
    """
    check_cash, flow_col = CASH_RULES[rules.cash_rule]
    common_cols = [*get_company_key(company_years), "fiscal_year", "status", "diff_pct"]
    balance_findings = check_balance_sheet(
        company_years, rules.balance_tolerance_pct
    ).select(
        *common_cols,
        F.lit("balance_sheet").alias("rule"),
        _format_balance_message().alias("message"),
    )
    cash_findings = check_cash(company_years, rules.cash_tolerance_pct).select(
        *common_cols,
        F.lit(rules.cash_rule).alias("rule"),
        _format_cash_message(flow_col).alias("message"),
    )
    finding_type = """CASE WHEN status IN ('passed', 'both_zero') THEN 'check'
                           WHEN status IN ('missing_metrics', 'missing_capex') THEN 'error'
                           ELSE 'warning' END"""
    return balance_findings.unionByName(cash_findings).withColumn(
        "type", F.expr(finding_type)
    )


def flatten_quality_report(findings: DataFrame) -> DataFrame:
    """Add a per-company row number ``seq``: checks first, then warnings, then errors.

    Within a type, balance sheet findings come first (year descending), then cash findings (year ascending).
    """
    company_key = get_company_key(findings)
    window = Window.partitionBy(*company_key).orderBy(
        F.expr("array_position(array('check', 'warning', 'error'), type)"),
        F.expr("rule != 'balance_sheet'"),
        F.expr("IF(rule = 'balance_sheet', -1L, 1L) * fiscal_year"),
    )
    return findings.select(
        *company_key,
        F.row_number().over(window).alias("seq"),
        "rule",
        "fiscal_year",
        "status",
        "type",
        "message",
    )


def build_quality_report(
    company_years: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Run the quality checks and return each company's ordered findings."""
    return flatten_quality_report(merge_quality_findings(company_years, rules))


def count_findings(findings: DataFrame) -> DataFrame:
    """Count each company's passed ``checks``, ``warnings`` and ``errors``."""
    counts = (
        F.expr(f"count_if(type = '{kind}') AS {kind}s")
        for kind in ("check", "warning", "error")
    )
    return findings.groupBy(*get_company_key(findings)).agg(*counts)


def find_failure_streaks(findings: DataFrame, min_years: int = 2) -> DataFrame:
    """Find runs of at least ``min_years`` consecutive fiscal years in which a company fails the same rule."""
    streak_id = F.expr(
        "bigint(fiscal_year) - row_number() OVER (PARTITION BY cik, rule ORDER BY fiscal_year)"
    )
    return (
        findings.filter("status = 'failed'")
        .withColumn("streak", streak_id)
        .groupBy("cik", "rule", "streak")
        .agg(
            F.expr("min(fiscal_year) AS first_year"),
            F.expr("max(fiscal_year) AS last_year"),
            F.expr("int(count(*)) AS years"),
            F.expr("max(diff_pct) AS worst_diff_pct"),
        )
        .filter(F.col("years") >= min_years)
        .drop("streak")
    )


def roll_up_by_industry(findings: DataFrame, industries: DataFrame) -> DataFrame:
    """Compute each rule's failure rate by industry and year, with all subtotals. Skipped checks are excluded."""
    level_sql = """CASE WHEN industry IS NULL AND fiscal_year IS NULL THEN 'all'
                    WHEN industry IS NULL THEN 'year'
                    WHEN fiscal_year IS NULL THEN 'industry'
                    ELSE 'industry_year' END AS level"""
    grouping_sets = [
        ["rule", "industry", "fiscal_year"],
        ["rule", "industry"],
        ["rule", "fiscal_year"],
        ["rule"],
    ]
    return (
        findings.filter("status IN ('passed', 'both_zero', 'failed')")
        .join(industries, "cik", "left")
        .fillna({"industry": "unknown"})
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("count(*) AS checked"),
            F.expr("count_if(status = 'failed') AS failed"),
            F.expr("count(DISTINCT cik) AS companies"),
        )
        .selectExpr(
            "rule",
            level_sql,
            "industry",
            "fiscal_year",
            "checked",
            "failed",
            "companies",
            "failed / checked AS failure_rate",
        )
    )


def _format_balance_message() -> Column:
    failure_message = F.format_string(
        "failed. Difference: %s (%s)", format_money("diff"), format_pct("diff_pct")
    )
    result = F.when(F.expr("status = 'failed'"), failure_message).otherwise("passed")
    return F.format_string("FY%s: Assets balance check %s", "fiscal_year", result)


def _format_cash_message(flow_col: str) -> Column:
    comparison_message = F.format_string(
        "%s. OCF+ICF+FCF: %s, ΔCash: %s, Difference: %s (%s)",
        "status",
        format_money(flow_col),
        format_money("cash_delta"),
        format_money("diff"),
        format_pct("diff_pct"),
    )
    prior_missing_message = F.format_string(
        "skipped - Previous year (%s) data missing", "prior_year"
    )
    result = (
        F.when(
            F.expr("status = 'first_year'"),
            "skipped - First year, no prior cash balance",
        )
        .when(F.expr("status = 'prior_missing'"), prior_missing_message)
        .when(F.expr("status = 'missing_capex'"), "skipped - capex missing")
        .when(F.expr("status = 'both_zero'"), "passed (both values are zero)")
        .otherwise(comparison_message)
    )
    missing_metrics = F.replace("missing", F.lit(","), F.lit("', '"))
    return F.coalesce(
        F.concat(
            F.lit("Missing required cashflow metrics: ['"), missing_metrics, F.lit("']")
        ),
        F.format_string("FY%s: Cashflow balance check %s", "fiscal_year", result),
    )
