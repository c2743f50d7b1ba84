"""Single-quarter flow metrics and the measures derived from them.

The feed is first deduplicated to one value per company, metric and period. The number of periods per
company is bounded by the calendar, so downstream window partitions stay small regardless of filing volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.defaults import CASH_TOLERANCE_PCT
from filinglake.functions.columns import TOTAL
from filinglake.operators.checks import compare_amounts
from filinglake.operators.feed import (
    PRECEDENCE_COLUMNS,
    QUARTER_DAYS_RANGE,
    SPANS_QUARTER,
    SPANS_YEAR,
    YEAR_DAYS_RANGE,
    build_lookback_window,
    filter_standard_records,
)
from filinglake.sources.dictionary import MetricDictionary

FLOW_METRICS = (
    "revenue",
    "operating_income",
    "net_income",
    "ocf",
    "icf",
    "fcf",
    "capex",
)

# Four consecutive quarter ends fall within 300 days, the prior-year quarter ends about 365 days earlier,
# and the previous eight quarters end within 750 days.
TRAILING_DAYS = 300
YEAR_AGO_DAYS_RANGE = (355, 375)
HISTORY_DAYS = 750
MIN_HISTORY_QUARTERS = 4


def derive_quarters(
    feed: DataFrame, dictionary: MetricDictionary, metrics: Sequence[str] = FLOW_METRICS
) -> DataFrame:
    """Return one ``value`` per company, metric and quarter end, using the first available ``basis``.

    ``reported``: the quarter was reported directly. ``difference``: a year-to-date amount minus the previous
    quarter's year-to-date amount. ``remainder``: an annual amount minus its reported quarters, if there are exactly three.
    """
    min_days, max_days = QUARTER_DAYS_RANGE
    periods = (
        filter_standard_records(feed, dictionary, metrics)
        .filter("unit = 'USD' AND start_date IS NOT NULL")
        .groupBy("cik", "metric", "start_date", "end_date")
        .agg(F.expr(f"max_by(val, struct({PRECEDENCE_COLUMNS})) AS val"))
    )
    prior_ytd_window = build_lookback_window(
        "cik, metric, start_date", max_days, min_days
    )
    past_year_window = build_lookback_window(
        "cik, metric", YEAR_DAYS_RANGE[1] - min_days, 0
    )
    recent_quarters_expr = f"collect_list(IF({SPANS_QUARTER}, struct(start_date, val), NULL)) OVER {past_year_window}"
    quarters_in_year_expr = f"IF({SPANS_YEAR}, filter(recent_quarters, quarter -> quarter.start_date >= start_date).val, NULL)"
    basis_exprs = {
        "reported": f"IF({SPANS_QUARTER}, val, NULL)",
        "difference": "val - earlier",
        "remainder": "IF(size(inside) = 3, val - inside[0] - inside[1] - inside[2], NULL)",
    }
    candidate_values = (
        F.expr(
            f"CAST(max_by({expr}, IF({expr} IS NULL, NULL, start_date)) AS {TOTAL}) AS {basis}"
        )
        for basis, expr in basis_exprs.items()
    )
    first_basis = F.coalesce(
        *(F.when(F.isnotnull(basis), basis) for basis in basis_exprs)
    )
    return (
        periods.withColumn("recent_quarters", F.expr(recent_quarters_expr))
        .withColumn("inside", F.expr(quarters_in_year_expr))
        .withColumn("earlier", F.expr(f"last(val) OVER {prior_ytd_window}"))
        .groupBy("cik", "metric", "end_date")
        .agg(*candidate_values)
        .select(
            "cik",
            "metric",
            "end_date",
            F.coalesce(*basis_exprs).alias("value"),
            first_basis.alias("basis"),
        )
        .filter("value IS NOT NULL")
    )


def compute_trailing_twelve_months(quarters: DataFrame) -> DataFrame:
    """Compute TTM totals where the window has exactly four quarters. Missing quarters are never treated as zero."""
    ttm_window = build_lookback_window("cik, metric", TRAILING_DAYS, 0)
    return (
        quarters.selectExpr(
            "cik",
            "metric",
            "end_date",
            f"min(end_date) OVER {ttm_window} AS first_end_date",
            f"sum(value) OVER {ttm_window} AS trailing_value",
            f"int(count_if(basis != 'reported') OVER {ttm_window}) AS derived_quarters",
            f"count(*) OVER {ttm_window} AS quarters",
        )
        .filter("quarters = 4")
        .drop("quarters")
    )


def check_quarterly_cash(
    feed: DataFrame,
    dictionary: MetricDictionary,
    tolerance_pct: float = CASH_TOLERANCE_PCT,
) -> DataFrame:
    """Reconcile each quarter's operating, investing and financing cash flows with its change in cash."""
    min_days, max_days = QUARTER_DAYS_RANGE
    cash_flows = (
        derive_quarters(feed, dictionary, ["ocf", "icf", "fcf"])
        .groupBy("cik", "end_date")
        .agg(F.sum("value").alias("flow_sum"), F.count("*").alias("flows"))
        .filter("flows = 3")
    )
    cash_delta_expr = f"CAST(cash - last(cash) OVER {build_lookback_window('cik', max_days, min_days)} AS {TOTAL}) AS cash_delta"
    cash_deltas = (
        filter_standard_records(feed, dictionary, ["cash"])
        .filter("unit = 'USD'")
        .groupBy("cik", "end_date")
        .agg(F.expr(f"max_by(val, struct({PRECEDENCE_COLUMNS})) AS cash"))
        .selectExpr("cik", "end_date", cash_delta_expr)
    )
    status_expr = "IF(cash_delta IS NULL, 'cash_missing', verdict) AS status"
    return (
        cash_flows.join(cash_deltas, ["cik", "end_date"], "left")
        .withColumns(compare_amounts("flow_sum", "cash_delta", tolerance_pct))
        .selectExpr(
            "cik", "end_date", "flow_sum", "cash_delta", "diff_pct", status_expr
        )
    )


def score_earnings_surprises(earnings: DataFrame) -> DataFrame:
    """Score each quarter's year-over-year change in standard deviations of the company's prior changes."""
    year_ago_window = build_lookback_window(
        "cik, metric", YEAR_AGO_DAYS_RANGE[1], YEAR_AGO_DAYS_RANGE[0]
    )
    history_window = build_lookback_window("cik, metric", HISTORY_DAYS, 1)
    is_scorable = f"varies AND history_quarters >= {MIN_HISTORY_QUARTERS}"
    return (
        earnings.withColumn(
            "change",
            F.expr(f"CAST(value - last(value) OVER {year_ago_window} AS {TOTAL})"),
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            "cik",
            "end_date",
            "change",
            f"int(count(*) OVER {history_window}) AS history_quarters",
            f"min(change) OVER {history_window} < max(change) OVER {history_window} AS varies",
            f"stddev_samp(double(change)) OVER {history_window} AS spread",
        )
        .withColumn(
            "surprise",
            F.when(F.expr(is_scorable), F.expr("try_divide(double(change), spread)")),
        )
        .drop("varies", "spread")
    )
