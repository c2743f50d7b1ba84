"""Predict which annual reports will be amended."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import clip
from filinglake.models.training import add_prior_examples
from filinglake.operators.feed import filter_valid_records
from filinglake.operators.filings import DUE_DAYS
from filinglake.scaling.joins import join_aggregate

HORIZON_DAYS = 365

# Feature expressions and their clipping bounds. Filings contain values that are off by orders of magnitude.
FEATURE_BOUNDS = {
    "delay_days": (0, 180),
    f"int(delay_days > {DUE_DAYS['10-K']})": (0, 1),
    "log_assets - 19": (-8, 8),
    "int(log_assets IS NULL)": (0, 1),
    "return_on_assets": (-0.3, 0.3),
    "int(return_on_assets < 0)": (0, 1),
    "leverage - 0.5": (-0.5, 1),
    "accruals": (-0.2, 0.2),
    "abs(accruals)": (0, 0.2),
    "prior_amendments": (0, 3),
}


def label_amended(reports_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Add an ``amended`` label, true if a 10-K/A for the report's fiscal year was filed within ``HORIZON_DAYS``."""
    amendments_df = (
        filter_valid_records(feed_df)
        .filter("form = '10-K/A'")
        .groupBy("cik", F.col("fy").alias("fiscal_year"))
        .agg(F.collect_set("filed").alias("days"))
    )
    amended_expr = f"exists(days, day -> datediff(day, filed) BETWEEN 0 AND {HORIZON_DAYS}) IS TRUE AS amended"
    return join_aggregate(
        reports_df, amendments_df, ["cik", "fiscal_year"], "left"
    ).selectExpr(*reports_df.columns, amended_expr)


def train_amendment_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the report features. Identifiers are not used as features."""
    train_df = _with_features(labelled_df).selectExpr(
        "features", "double(amended) AS label"
    )
    estimator = LogisticRegression(
        regParam=0.01, maxIter=30, tol=1e-4, weightCol="weight"
    )
    return estimator.fit(add_prior_examples(train_df, len(FEATURE_BOUNDS), [0.0, 1.0]))


def score_amendment_risk(
    reports_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add a ``risk`` column with each report's predicted probability of being amended."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_with_features(reports_df)).select(*reports_df.columns, risk)


def evaluate_amendment_risk(scored_df: DataFrame) -> DataFrame:
    """Return one row of ``reports`` and ``amended`` counts and ``area_under_roc`` (null unless both classes occur)."""
    predictions_df = scored_df.selectExpr("risk", "double(amended) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        predictions_df
    )
    counts_df = scored_df.selectExpr(
        "count(*) AS reports", "count_if(amended) AS amended"
    )
    return counts_df.withColumn(
        "area_under_roc", F.when(F.expr("amended BETWEEN 1 AND reports - 1"), auc)
    )


def _with_features(reports_df: DataFrame) -> DataFrame:
    features = (
        F.coalesce(clip(f"double({expr})", *bounds), F.lit(0.0))
        for expr, bounds in FEATURE_BOUNDS.items()
    )
    return reports_df.withColumn("features", array_to_vector(F.array(*features)))
