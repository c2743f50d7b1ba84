"""Forecast next year's return on assets (ROA)."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import clip
from filinglake.models.training import add_prior_examples
from filinglake.operators.statements import with_ratios, value_at_year_offset

# Ratios above this magnitude are almost always scale errors. They are excluded from features and clipped in labels.
MAX_PLAUSIBLE_ROA = 0.4
FEATURE_COLUMNS = ("recent_roa", "usual_roa", "accruals")


def build_forecast_panel(statements_df: DataFrame) -> DataFrame:
    """Return company-years that have a ``current_roa``, with point-in-time features and the ``next_roa`` target."""
    plausible_roa_expr = (
        f"IF(abs(current_roa) <= {MAX_PLAUSIBLE_ROA}, current_roa, NULL)"
    )
    return (
        with_ratios(statements_df)
        .filter("return_on_assets IS NOT NULL")
        .withColumn("current_roa", clip("return_on_assets", -1.0, 1.0))
        .select(
            "cik",
            "fiscal_year",
            "current_roa",
            value_at_year_offset("current_roa", 1).alias("next_roa"),
            F.expr(
                f"avg({plausible_roa_expr}) OVER (PARTITION BY cik ORDER BY bigint(fiscal_year)) AS usual_roa"
            ),
            F.expr(
                f"IF(abs(accruals) <= {MAX_PLAUSIBLE_ROA}, accruals, NULL) AS accruals"
            ),
        )
        .withColumn("recent_roa", F.expr(f"coalesce({plausible_roa_expr}, usual_roa)"))
    )


def train_forecast_model(panel_df: DataFrame) -> LinearRegressionModel:
    """Fit a linear mean-reversion model: earnings revert to the company's mean, faster when driven by accruals.

    All rows with a non-null ``next_roa`` are used for training.
    """
    label = clip("next_roa", -MAX_PLAUSIBLE_ROA, MAX_PLAUSIBLE_ROA).alias("label")
    train_df = _with_features(panel_df.filter("next_roa IS NOT NULL")).select(
        "features", label
    )
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    return estimator.fit(add_prior_examples(train_df, len(FEATURE_COLUMNS), [0.0]))


def forecast_roa(panel_df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return a ``forecast`` of ``next_roa`` for each row, clipped to [-1, 1]."""
    forecast = clip("prediction", -1.0, 1.0).alias("forecast")
    return model.transform(_with_features(panel_df)).select(
        "cik", "fiscal_year", "current_roa", "next_roa", forecast
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a naive no-change baseline."""
    return forecasts_df.selectExpr(
        "count(next_roa) AS outcomes",
        "avg(abs(forecast - next_roa)) AS model_error",
        "avg(abs(current_roa - next_roa)) AS no_change_error",
    )


def _with_features(panel_df: DataFrame) -> DataFrame:
    return panel_df.withColumn(
        "features",
        array_to_vector(
            F.array(*(F.expr(f"coalesce({name}, 0D)") for name in FEATURE_COLUMNS))
        ),
    )
