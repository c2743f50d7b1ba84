"""Cross-sectional comparisons of companies within a fiscal year or an industry.

A peer group can span the whole market, so ranks and quantiles use ``rank_values`` instead of window functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import clip, ratio
from filinglake.operators.statements import with_growth, with_ratios
from filinglake.scaling.joins import join_aggregate
from filinglake.scaling.ranking import quantile, rank_values
from filinglake.scratch import materialize

FACTORS = ("return_on_assets", "leverage", "accruals", "asset_growth")
WINSORIZE_QUANTILES = (0.01, 0.99)


def score_factors(statements: DataFrame) -> DataFrame:
    """Compute the ``z_score`` and ``decile`` of each company's factors within each fiscal year.

    Values are winsorized at the year's exact 1st and 99th percentiles before they are standardized.
    """
    group_cols = ["fiscal_year", "factor"]
    factor_values = materialize(
        with_growth(with_ratios(statements))
        .unpivot(["cik", "fiscal_year"], list(FACTORS), "factor", "raw_value")
        .filter("raw_value IS NOT NULL")
    )
    ranks = rank_values(factor_values, group_cols, "raw_value")
    low, high = (quantile("raw_value", fraction) for fraction in WINSORIZE_QUANTILES)
    bounds = ranks.groupBy(*group_cols).agg(low.alias("low"), high.alias("high"))
    clipped = clip("raw_value", F.col("low"), F.col("high"))
    moments = (
        join_aggregate(factor_values, bounds, group_cols)
        .groupBy(*group_cols, "low", "high")
        .agg(F.avg(clipped).alias("mean"), F.stddev_samp(clipped).alias("spread"))
    )
    return join_aggregate(
        join_aggregate(factor_values, ranks, [*group_cols, "raw_value"]),
        moments,
        group_cols,
    ).select(
        "cik",
        *group_cols,
        "raw_value",
        F.when(
            F.expr("low < high"), F.try_divide(clipped - F.col("mean"), "spread")
        ).alias("z_score"),
        F.expr("int(1 + 10 * below DIV total) AS decile"),
    )


def build_factor_profiles(scores: DataFrame) -> DataFrame:
    """Collect z-scores into a ``profile`` array for each company-year that has a score for every factor."""
    z_scores_sql = ", ".join(
        f"max(IF(factor = '{factor}', z_score, NULL))" for factor in FACTORS
    )
    return (
        scores.groupBy("cik", "fiscal_year")
        .agg(
            F.expr(f"array({z_scores_sql}) AS profile"),
            F.count("z_score").alias("scores"),
        )
        .filter(F.col("scores") == len(FACTORS))
        .drop("scores")
    )


def benchmark_margins(statements: DataFrame, industries: DataFrame) -> DataFrame:
    """Compare each company's net margin with the exact industry-year median, adding rank and revenue share."""
    group_cols = ["fiscal_year", "industry"]
    margins = materialize(
        with_ratios(statements)
        .filter("net_margin IS NOT NULL")
        .join(industries, "cik")
        .select("cik", *group_cols, "net_margin", "revenue")
    )
    ranked = join_aggregate(
        margins,
        rank_values(margins, group_cols, "net_margin"),
        [*group_cols, "net_margin"],
    )
    industry_stats = ranked.groupBy(*group_cols).agg(
        quantile("net_margin", 0.5).alias("industry_median"),
        F.sum("revenue").alias("industry_revenue"),
    )
    return join_aggregate(ranked, industry_stats, group_cols).select(
        "cik",
        *group_cols,
        "net_margin",
        F.expr("total AS peers"),
        "industry_median",
        F.expr("total - below - ties + 1 AS margin_rank"),
        ratio("revenue", "industry_revenue").alias("revenue_share"),
    )
