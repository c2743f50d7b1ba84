"""Annual statements built from the fact feed, with derived ratios and growth rates.

The feed is always aggregated first. Map-side partial aggregation reduces a company with many filings
to one row per year before any shuffle or window, which limits skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import TOTAL
from filinglake.functions.ratios import ratio
from filinglake.operators.feed import (
    IS_USD_UNIT,
    IS_BALANCE_OR_YEAR,
    PRECEDENCE_COLUMNS,
    filter_standard_records,
    filter_valid_records,
)
from filinglake.scaling.joins import join_aggregate, union_all
from filinglake.sources.dictionary import STANDARD_METRICS, MetricDictionary

# Maps each ratio name to its (numerator, denominator).
RATIOS = {
    "operating_margin": ("operating_income", "revenue"),
    "net_margin": ("net_income", "revenue"),
    "return_on_assets": ("net_income", "assets"),
    "return_on_equity": ("net_income", "equity"),
    "leverage": ("liabilities", "assets"),
    "accruals": ("net_income - ocf", "assets"),
}
GROWTH_RATES = ("revenue_growth", "asset_growth", "ocf_change", "revenue_cagr")
POINT_IN_TIME_METRICS = ("assets", "liabilities", "equity", "cash")


def build_statements(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Return one row per company and fiscal year, with a column per standard metric.

    Only values whose period ends on the year's ``period_end`` are used, so a prior-year comparative never
    fills in a missing value.
    """
    annual_records = filter_standard_records(feed, dictionary).filter(
        f"fp = 'FY' AND fy IS NOT NULL AND {IS_USD_UNIT} AND {IS_BALANCE_OR_YEAR}"
    )
    best_records = annual_records.groupBy(
        "cik", F.col("fy").alias("fiscal_year"), "metric"
    ).agg(F.expr(f"max(struct(end_date, {PRECEDENCE_COLUMNS}, val)) AS best"))
    return _pivot_metrics(best_records, ["cik", "fiscal_year"], list(STANDARD_METRICS))


def with_ratios(statements: DataFrame) -> DataFrame:
    """Add ``free_cash`` and the :data:`RATIOS`. A ratio is null unless its denominator is positive."""
    ratio_cols = {name: ratio(*operands) for name, operands in RATIOS.items()}
    return statements.withColumns(
        {**ratio_cols, "free_cash": F.expr(f"CAST(ocf - abs(capex) AS {TOTAL})")}
    )


def value_at_year_offset(value_expr: str, offset: int) -> Column:
    """Return ``value_expr`` for the same company at exactly ``fiscal_year + offset``, or null if that year is missing."""
    frame = f"RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
    return F.expr(
        f"max({value_expr}) OVER (PARTITION BY cik ORDER BY bigint(fiscal_year) {frame})"
    )


def with_growth(statements: DataFrame) -> DataFrame:
    """Add the :data:`GROWTH_RATES`: year-over-year changes and the three-year revenue CAGR."""
    lag_cols = {
        "before": value_at_year_offset("struct(revenue, assets, ocf)", -1),
        "base_revenue": value_at_year_offset("revenue", -3),
    }
    growth_cols = {
        "revenue_growth": ratio("revenue - before.revenue", "before.revenue"),
        "asset_growth": ratio("assets - before.assets", "before.assets"),
        "ocf_change": F.expr(f"CAST(ocf - before.ocf AS {TOTAL})"),
        "revenue_cagr": F.cbrt(ratio("IF(revenue > 0, revenue, NULL)", "base_revenue"))
        - 1,
    }
    return statements.withColumns(lag_cols).withColumns(growth_cols).drop(*lag_cols)


def build_quarter_end_snapshots(
    feed: DataFrame,
    dictionary: MetricDictionary,
    first_year: int,
    last_year: int,
    max_age_days: int,
) -> DataFrame:
    """Return the latest balance sheet values filed as of each calendar quarter end, excluding stale values.

    Among records first published in the same quarter, the highest-ranked one is also the last to become
    stale, so only that record is forward-filled to later quarters.
    """
    range_start = date(first_year, 1, 1)
    range_end = date(last_year, 12, 31)
    quarters_expr = f"sequence(public_from, least(date_add(best.end_date, {max_age_days}), DATE'{range_end}'), INTERVAL 3 MONTHS)"
    return (
        filter_standard_records(feed, dictionary, POINT_IN_TIME_METRICS)
        .filter(f"unit = 'USD' AND filed <= DATE'{range_end}'")
        .withColumn(
            "public_from",
            F.expr(f"greatest(trunc(filed, 'quarter'), DATE'{range_start}')"),
        )
        .filter(f"datediff(public_from, end_date) <= {max_age_days}")
        .groupBy("cik", "metric", "public_from")
        .agg(F.expr(f"max(struct(end_date, {PRECEDENCE_COLUMNS}, val, accn)) AS best"))
        .selectExpr("cik", "metric", "best", f"explode({quarters_expr}) AS quarter")
        .withColumn("as_of", F.expr("last_day(add_months(quarter, 2))"))
        .filter(f"datediff(as_of, best.end_date) <= {max_age_days}")
        .groupBy("cik", "metric", "as_of")
        .agg(F.max("best").alias("best"))
        .selectExpr(
            "cik",
            "metric",
            "as_of",
            "best.val AS value",
            "best.end_date",
            "best.filed",
            "best.accn",
        )
    )


def build_report_features(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Build point-in-time model features for each original annual report, using only that filing and earlier ones."""
    best_records = (
        filter_standard_records(feed, dictionary)
        .filter(f"unit = 'USD' AND form = '10-K' AND {IS_BALANCE_OR_YEAR}")
        .groupBy("cik", "accn", "metric")
        .agg(
            F.expr(
                "max(struct(end_date, -priority AS preference, record_id, val)) AS best"
            ),
            F.expr("max(fy) AS fiscal_year"),
            F.expr("max(filed) AS filed"),
        )
    )
    metrics = ["assets", "liabilities", "net_income", "ocf"]
    reports = _pivot_metrics(
        best_records, ["cik", "accn"], metrics, greatest=["fiscal_year", "filed"]
    )
    return join_aggregate(
        reports, _count_prior_amendments(feed), ["cik", "filed"]
    ).select(
        "cik",
        "accn",
        "fiscal_year",
        "filed",
        "period_end",
        F.expr("datediff(filed, period_end) AS delay_days"),
        F.expr("ln(double(assets)) AS log_assets"),
        *(
            ratio(*RATIOS[name]).alias(name)
            for name in ("return_on_assets", "leverage", "accruals")
        ),
        "prior_amendments",
    )


def _count_prior_amendments(feed: DataFrame) -> DataFrame:
    """Count a company's amendments before each date on which it filed an annual report or amendment."""
    records = filter_valid_records(feed)
    amendments = (
        records.filter("endswith(form, '/A')")
        .groupBy("cik", "accn")
        .agg(F.min("filed").alias("filed"))
    )
    report_dates = records.filter("form = '10-K'").select("cik", "filed")
    running_total_expr = "sum(amendments) OVER (PARTITION BY cik ORDER BY filed)"
    return (
        union_all([amendments, report_dates])
        .groupBy("cik", "filed")
        .agg(F.count("accn").alias("amendments"))
        .selectExpr(
            "cik", "filed", f"{running_total_expr} - amendments AS prior_amendments"
        )
    )


def _pivot_metrics(
    best_records: DataFrame,
    key_cols: Sequence[str],
    metrics: Sequence[str],
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Pivot each metric's ``best`` record into its own column, keeping only values that end on ``period_end``.

    The columns listed in ``greatest`` are aggregated with ``max`` and included in the output.
    """
    return (
        best_records.groupBy(*key_cols)
        .agg(
            *(F.max(name).alias(name) for name in greatest),
            F.expr("max(best.end_date) AS period_end"),
            *(
                F.expr(f"max(IF(metric = '{metric}', best.val, NULL)) AS {metric}")
                for metric in metrics
            ),
            *(
                F.expr(
                    f"max(IF(metric = '{metric}', best.end_date, NULL)) AS {metric}_end"
                )
                for metric in metrics
            ),
        )
        .selectExpr(
            *key_cols,
            *greatest,
            "period_end",
            *(
                f"IF({name}_end = period_end, {name}, NULL) AS {name}"
                for name in metrics
            ),
        )
    )
