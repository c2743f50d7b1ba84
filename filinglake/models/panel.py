"""Least-squares models of the company-year panel, solved from aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.ratios import clip
from filinglake.models.year_effects import solve_year_effects
from filinglake.operators.statements import with_growth, with_ratios
from filinglake.scaling.joins import broadcast_if_small, join_aggregate
from filinglake.scratch import materialize

MIN_OBSERVATIONS = 4
# Regressors are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_firm_year_effects(statements_df: DataFrame) -> DataFrame:
    """Fit company and year fixed effects to return on assets, clipped to [-1, 1], and compute the ``residual``.

    Demeaning by company removes the company effects and leaves one equation per year, so the
    linear system does not grow with the number of companies.
    """
    company_window = Window.partitionBy("cik")
    panel_df = materialize(
        with_ratios(statements_df)
        .filter("return_on_assets IS NOT NULL")
        .select(
            "cik", "fiscal_year", clip("return_on_assets", -1.0, 1.0).alias("observed")
        )
        .withColumn("company_mean", F.avg("observed").over(company_window))
    )
    return (
        panel_df.join(broadcast_if_small(solve_year_effects(panel_df)), "fiscal_year")
        .withColumn(
            "fitted",
            F.expr("company_mean + year_effect")
            - F.avg("year_effect").over(company_window),
        )
        .selectExpr(
            "cik", "fiscal_year", "observed", "fitted", "observed - fitted AS residual"
        )
    )


def build_accrual_sample(statements_df: DataFrame) -> DataFrame:
    """Return company-years with non-null accruals, revenue growth and return on assets, each clipped to [-1, 1]."""
    clipped_cols = (
        clip(name, -1.0, 1.0).alias(name)
        for name in ("accruals", "revenue_growth", "return_on_assets")
    )
    return (
        with_growth(with_ratios(statements_df))
        .select("cik", "fiscal_year", *clipped_cols)
        .dropna()
    )


def fit_accrual_model(sample_df: DataFrame) -> DataFrame:
    """Regress accruals on revenue growth and return on assets for each fiscal year.

    Years with too few companies or no unique solution are omitted.
    """
    moments_df = sample_df.groupBy("fiscal_year").agg(
        F.expr("count(*) AS observations"),
        F.expr(
            "min(revenue_growth) < max(revenue_growth) AND min(return_on_assets) < max(return_on_assets) AS varies"
        ),
        F.expr("avg(accruals) AS mean_a"),
        F.expr("avg(revenue_growth) AS mean_g"),
        F.expr("avg(return_on_assets) AS mean_r"),
        F.expr("var_pop(revenue_growth) AS gg"),
        F.expr("var_pop(return_on_assets) AS rr"),
        F.expr("covar_pop(revenue_growth, return_on_assets) AS gr"),
        F.expr("covar_pop(revenue_growth, accruals) AS ga"),
        F.expr("covar_pop(return_on_assets, accruals) AS ra"),
    )
    return (
        moments_df.withColumn("determinant", F.expr("gg * rr - gr * gr"))
        .filter(
            f"observations >= {MIN_OBSERVATIONS} AND varies AND determinant > {COLLINEARITY_TOLERANCE} * gg * rr"
        )
        .selectExpr(
            "*",
            "(ga * rr - ra * gr) / determinant AS growth_slope",
            "(ra * gg - ga * gr) / determinant AS return_slope",
        )
        .selectExpr(
            "fiscal_year",
            "observations",
            "mean_a - growth_slope * mean_g - return_slope * mean_r AS intercept",
            "growth_slope",
            "return_slope",
        )
    )


def decompose_accruals(sample_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    """Split each company's accruals into the fitted ``normal_accruals`` and the ``abnormal`` residual."""
    normal_accruals = F.expr(
        "intercept + growth_slope * revenue_growth + return_slope * return_on_assets"
    )
    return (
        join_aggregate(sample_df, coefficients_df, "fiscal_year")
        .select(
            "cik",
            "fiscal_year",
            "observations",
            "accruals",
            normal_accruals.alias("normal_accruals"),
        )
        .withColumn("abnormal", F.expr("accruals - normal_accruals"))
    )
