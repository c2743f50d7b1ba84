"""Rank company-years by how anomalous their financial statements are.

Each measure is scored twice against all companies in the same year: once on its level, and once on its
shift from the company's historical median. Scores are absolute robust z-scores (distance from the median
in robust standard deviations), so outliers do not mask one another. They are log-transformed before
averaging, so that one extreme measure does not dominate several moderately unusual ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import ratio
from filinglake.operators.statements import with_growth, with_ratios
from filinglake.scaling.joins import join_aggregate
from filinglake.scaling.ranking import rank_values
from filinglake.scratch import materialize

MEASURES = (
    "operating_margin",
    "net_margin",
    "return_on_assets",
    "leverage",
    "accruals",
    "revenue_growth",
    "asset_growth",
    "log_asset_turnover",
    "cash_share",
    "balance_gap",
)
# The interquartile range of a normal distribution in standard deviations, and a floor on the
# spread for measures that are nearly constant across companies.
IQR_PER_STDDEV = 1.349
MIN_SPREAD = 0.01


def rank_anomalies(statements_df: DataFrame) -> DataFrame:
    """Rank all company-years by descending anomaly score and report the most anomalous measure for each."""
    scores_df = materialize(
        _score_company_years(materialize(_unpivot_measures(statements_df))).withColumn(
            "queue", F.lit("all")
        )
    )
    return join_aggregate(
        scores_df, rank_values(scores_df, ["queue"], "anomaly_score"), "anomaly_score"
    ).selectExpr(
        "cik",
        "fiscal_year",
        "total - below - ties + 1 AS queue_rank",
        "anomaly_score",
        "peer_score",
        "history_score",
        "top.measure AS top_measure",
        "top.level AS top_value",
        "top.peers AS peer_median",
        "top.own AS own_median",
    )


def _unpivot_measures(statements_df: DataFrame) -> DataFrame:
    """Unpivot to one row per company-year and non-null ``measure``, with ``level`` and ``shift`` (null in year one)."""
    derived_measures = {
        "log_asset_turnover": F.log(ratio("revenue", "assets")),
        "cash_share": ratio("cash", "assets"),
        "balance_gap": ratio("assets - liabilities - equity", "assets"),
    }
    history_window = "PARTITION BY cik, measure ORDER BY fiscal_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        with_growth(with_ratios(statements_df))
        .withColumns(derived_measures)
        .unpivot(["cik", "fiscal_year"], list(MEASURES), "measure", "level")
        .filter("level IS NOT NULL")
        .selectExpr(
            "*", f"level - percentile(level, 0.5) OVER ({history_window}) AS shift"
        )
    )


def _score_company_years(measures_df: DataFrame) -> DataFrame:
    quartiles_df = measures_df.groupBy("fiscal_year", "measure").agg(
        F.percentile_approx("level", [0.25, 0.5, 0.75]).alias("levels"),
        F.percentile_approx("shift", [0.25, 0.5, 0.75]).alias("shifts"),
    )
    return (
        join_aggregate(measures_df, quartiles_df, ["fiscal_year", "measure"])
        .withColumns(
            {
                "from_peers": _robust_distance("level", "levels"),
                "from_past": _robust_distance("shift", "shifts"),
            }
        )
        .withColumn(
            "oddness",
            F.expr(
                "(pow(from_peers, 2) + pow(coalesce(from_past, from_peers), 2)) / 2"
            ),
        )
        .groupBy("cik", "fiscal_year")
        .agg(
            # Round to nine decimals so that floating-point summation order cannot break ties.
            F.expr("round(sqrt(avg(oddness)), 9) AS anomaly_score"),
            F.expr("sqrt(avg(pow(from_peers, 2))) AS peer_score"),
            F.expr("sqrt(avg(pow(from_past, 2))) AS history_score"),
            F.expr(
                "max(struct(oddness, measure, level, levels[1] AS peers, level - shift AS own)) AS top"
            ),
        )
    )


def _robust_distance(value_col: str, quartiles_col: str) -> Column:
    spread_expr = f"greatest(({quartiles_col}[2] - {quartiles_col}[0]) / {IQR_PER_STDDEV}, {MIN_SPREAD})"
    return F.expr(f"log1p(abs({value_col} - {quartiles_col}[1]) / {spread_expr})")
