"""Jobs that build research datasets and fit models on them."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.dates import utc_date
from filinglake.models import amendments, earnings, panel, styles, table_kinds
from filinglake.operators.cross_section import (
    FACTORS,
    build_factor_profiles,
    score_factors,
)
from filinglake.operators.neighbours import find_nearest_peers
from filinglake.operators.statements import build_report_features
from filinglake.plans.statements import build_statement_panel
from filinglake.scratch import materialize
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive
from filinglake.sources.fetches import parse_fetches
from filinglake.sources.markup import scan_documents


def factor_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute winsorised, standardised factor scores and deciles within each year. Writes ``factors``."""
    with publish(spark, output_dir, "factor_scores") as output:
        return output.write(
            "factors", score_factors(build_statement_panel(Archive(spark, data_dir)))
        )


def comparable_companies(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find each company's exact nearest neighbours by factor profile among all companies in the same year."""
    return find_nearest_peers(
        _build_profiles(Archive(spark, data_dir)), len(FACTORS), peers
    )


def peer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 8,
    output_dir: str | None = None
) -> DataFrame:
    """Cluster company-years into financial styles by factor profile. Writes centroids and sizes as ``clusters``."""
    assignments_df = styles.assign_style_clusters(
        _build_profiles(Archive(spark, data_dir)), clusters
    )
    with publish(spark, output_dir, "peer_clusters") as output:
        summary_df = output.write(
            "clusters", styles.summarize_style_clusters(assignments_df, len(FACTORS))
        )
    return styles.compute_centroid_distances(assignments_df, summary_df)


def firm_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose profitability into firm and year fixed effects and a residual over the full unbalanced panel."""
    return panel.fit_firm_year_effects(build_statement_panel(Archive(spark, data_dir)))


def abnormal_accruals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Measure earnings quality as the residual of a per-year accruals regression. Writes ``coefficients``."""
    sample_df = materialize(
        panel.build_accrual_sample(build_statement_panel(Archive(spark, data_dir)))
    )
    with publish(spark, output_dir, "abnormal_accruals") as output:
        return panel.decompose_accruals(
            sample_df, output.write("coefficients", panel.fit_accrual_model(sample_df))
        )


def annual_report_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build point-in-time model features for each annual report as of its filing date. Writes ``features``."""
    archive = Archive(spark, data_dir)
    with publish(spark, output_dir, "annual_report_features") as output:
        return output.write(
            "features",
            build_report_features(archive.table("fact_feed"), archive.dictionary),
        )


def amendment_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(2023, 1, 1),
    output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for amendment within a year, and score annual reports filed on or after ``score_from``.

    The training set ends a year before ``score_from`` to avoid label leakage. Writes ``model``,
    and ``evaluation`` for the first scored calendar year.
    """
    archive = Archive(spark, data_dir)
    feed_df = archive.table("fact_feed")
    reports_df = materialize(
        amendments.label_amended(
            build_report_features(feed_df, archive.dictionary), feed_df
        )
    )
    train_df = reports_df.filter(
        F.col("filed") < score_from - timedelta(days=amendments.HORIZON_DAYS)
    )
    with publish(spark, output_dir, "amendment_risk") as output:
        amendments.train_amendment_model(train_df).save(output.path("model"))
        model = LogisticRegressionModel.load(output.path("model"))
        scored_df = amendments.score_amendment_risk(
            reports_df.filter(F.col("filed") >= score_from), model
        )
        output.write(
            "evaluation",
            amendments.evaluate_amendment_risk(
                scored_df.filter(F.year("filed") == score_from.year)
            ),
        )
    return scored_df.select("cik", "accn", "filed", "amended", "risk")


def earnings_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_from: int = 2022,
    output_dir: str | None = None
) -> DataFrame:
    """Train a model of next year's return on assets, and apply it to fiscal years from ``forecast_from`` onwards.

    Those years are excluded from training, both as features and as targets. Writes ``model`` and ``evaluation``.
    """
    panel_df = materialize(
        earnings.build_forecast_panel(build_statement_panel(Archive(spark, data_dir)))
    )
    model = earnings.train_forecast_model(
        panel_df.filter(F.col("fiscal_year") < forecast_from - 1)
    )
    forecasts_df = earnings.forecast_roa(
        panel_df.filter(F.col("fiscal_year") >= forecast_from), model
    )
    with publish(spark, output_dir, "earnings_forecast") as output:
        model.save(output.path("model"))
        output.write("evaluation", earnings.evaluate_forecasts(forecasts_df))
    return forecasts_df


def table_kind_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_out_from: date = date(2023, 1, 1),
    output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled tables to find segment and geographic revenue tables that keywords miss.

    Documents fetched on or after ``hold_out_from`` form the holdout set. Writes ``model`` and holdout ``evaluation``.
    """
    archive = Archive(spark, data_dir)
    documents_df = archive.table("filing_documents").select(
        "fetch_id", "fetched_at", "http_status", "html"
    )
    tables_df = materialize(
        table_kinds.extract_table_terms(parse_fetches(documents_df, scan_documents))
        .join(
            table_kinds.get_latest_labels(archive.table("table_labels")),
            ["fetch_id", "table_pos"],
            "left",
        )
        .withColumn("held_out", utc_date("fetched_at") >= hold_out_from)
    )
    model = table_kinds.train_table_model(tables_df.filter("NOT held_out"))
    predictions_df = table_kinds.predict_table_kinds(tables_df, model)
    with publish(spark, output_dir, "table_kind_classifier") as output:
        model.save(output.path("model"))
        output.write(
            "evaluation",
            table_kinds.evaluate_table_model(predictions_df.filter("held_out")),
        )
    return predictions_df.select(
        "fetch_id", "table_pos", "held_out", "label", "predicted"
    )


def _build_profiles(archive: Archive) -> DataFrame:
    return materialize(
        build_factor_profiles(score_factors(build_statement_panel(archive)))
    )
