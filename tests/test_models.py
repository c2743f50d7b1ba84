"""Tests for approximate aggregates and models, validated against brute-force results or held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from filinglake.models.styles import assign_style_clusters
from filinglake.plans import audits, research
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from tests.archives import day, record, to_sorted_tuples
from tests.expected import assert_same_rows, expected_in

KEY = ["cik", "fiscal_year"]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data(request):
    """Return an archive directory and a function that returns a named reference SQL query's result for it."""
    archive_dir = request.getfixturevalue(request.param)
    expected = expected_in(archive_dir)
    return archive_dir, lambda name: expected.result(name).to_pandas()


def frame(df):
    return df.toArrow().to_pandas()


def get_factor_profiles(get_expected):
    return (
        get_expected("factor_scores")
        .pivot(index=KEY, columns="factor", values="z_score")
        .dropna()
    )


def fitted(features, target):
    features = np.asarray(features, float)
    return features @ np.linalg.lstsq(features, target)[0]


def test_approx_tag_usage_is_within_five_percent(spark, data):
    archive_dir, get_expected = data
    feed = get_expected("valid_feed")
    periods = pd.concat(
        [
            feed.assign(period=[str(filed.year) for filed in feed.filed]),
            feed.assign(period="all"),
        ]
    )
    exact = periods.groupby(["taxonomy", "tag", "period"]).agg(
        companies=("cik", "nunique"),
        filings=("accn", "nunique"),
        mapped=("metric", "any"),
    )
    estimated = (
        frame(audits.approx_tag_usage(spark, archive_dir))
        .set_index(exact.index.names)
        .sort_index()
    )
    assert estimated.mapped.to_dict() == exact.mapped.to_dict()
    for column in ("companies", "filings"):
        assert (
            (estimated[column] - exact[column]).abs()
            <= np.maximum(2, 0.05 * exact[column])
        ).all()


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data):
    archive_dir, get_expected = data
    feed = get_expected("valid_feed")
    groups = dict(
        list(
            feed[feed.unit == np.where(feed.metric == "eps", "USD/shares", "USD")]
            .groupby(["metric", "fy", "fp"])
            .val
        )
    )
    estimates = audits.approx_metric_quantiles(spark, archive_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for *group_key, percentile, record_count, estimate in estimates:
        values = sorted(groups[tuple(group_key)])
        assert record_count == len(values)
        assert any(
            value == estimate
            and abs(rank - percentile / 100 * record_count) <= 0.01 * record_count + 1
            for rank, value in enumerate(values, 1)
        )


def test_peers_match_exact_nearest_neighbors(spark, data):
    archive_dir, get_expected = data
    profiles = get_factor_profiles(get_expected)
    peer_groups = (
        frame(research.comparable_companies(spark, archive_dir))
        .sort_values("peer_rank")
        .groupby(KEY)
    )
    assert len(peer_groups) == len(profiles) > 0
    for (cik, year), peers in peer_groups:
        candidates = profiles.xs(year, level="fiscal_year").drop(cik)
        distances = ((candidates - profiles.loc[cik, year]) ** 2).sum(axis=1) ** 0.5
        assert list(peers.distance) == pytest.approx(sorted(distances)[:5])
        assert list(peers.distance) == pytest.approx(list(distances[peers.peer_cik]))


def test_clusters_are_compact_and_converged(spark, data, tmp_path):
    archive_dir, get_expected = data
    profiles = get_factor_profiles(get_expected)
    result = (
        frame(research.peer_clusters(spark, archive_dir, output_dir=str(tmp_path)))
        .set_index(KEY)
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.cluster].values, axis=1
    )
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert list(result.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    sizes = to_sorted_tuples(
        Store(spark, f"{tmp_path}/peer_clusters").latest().read("clusters"),
        "cluster",
        "size",
    )
    assert dict(sizes) == result.cluster.value_counts().to_dict()


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_distinct_profiles_than_clusters(spark, distinct):
    profiles_df = spark.range(9).selectExpr(
        "id AS cik", f"array(1D, double(id % {distinct})) AS profile"
    )
    assignments = set(
        to_sorted_tuples(assign_style_clusters(profiles_df, 8), "profile[1]", "cluster")
    )
    assert len(assignments) == len({cluster for _, cluster in assignments}) == distinct


def test_firm_year_effects_match_dummy_variable_regression(spark, data):
    archive_dir, get_expected = data
    panel = (
        get_expected("financial_ratios")
        .dropna(subset="return_on_assets")
        .sort_values(KEY)
    )
    result = frame(research.firm_year_effects(spark, archive_dir)).sort_values(KEY)
    expected = fitted(
        pd.get_dummies(panel[KEY].astype(str)), panel.return_on_assets.clip(-1, 1)
    )
    assert list(result.fitted) == pytest.approx(expected, abs=1e-9)


def test_firm_year_effects_on_disconnected_panel(spark, archive):
    incomes = {
        (1, 2018): 10,
        (1, 2019): 20,
        (2, 2018): 10,
        (2, 2019): 40,
        (3, 2022): 5,
        (3, 2023): 900,
        (4, 2020): 7,
    }
    feed = [
        record(metric, val, fy=year, cik=cik)
        for (cik, year), income in incomes.items()
        for metric, val in [("assets", 100), ("net_income", income)]
    ]
    residuals = to_sorted_tuples(
        research.firm_year_effects(spark, archive(fact_feed=feed)), *KEY, "residual"
    )
    assert [row[-1] for row in residuals] == pytest.approx(
        [0.05, -0.05, -0.05, 0.05, 0, 0, 0], abs=1e-9
    )


def test_firm_year_effects_on_panel_with_over_1000_years(spark, archive):
    """One company reports every year, 300 report overlapping two-year windows, and eight report five random years."""
    rng = np.random.default_rng(1)
    years = range(1000, 2002)
    firm_years = [(0, year) for year in years] + [
        (year, year + offset) for year in years[:300] for offset in (0, 1)
    ]
    firm_years += [
        (cik, int(year))
        for cik in range(1, 9)
        for year in rng.choice(years, 5, replace=False)
    ]
    panel = pd.DataFrame(sorted(firm_years), columns=KEY).assign(
        income=rng.integers(-50, 50, len(firm_years))
    )
    feed = [
        record(metric, val, fy=year, cik=cik)
        for cik, year, income in panel.itertuples(index=False)
        for metric, val in [("assets", 100), ("net_income", income)]
    ]
    result = frame(
        research.firm_year_effects(spark, archive(fact_feed=feed))
    ).sort_values(KEY)
    expected = fitted(pd.get_dummies(panel[KEY].astype(str)), panel.income / 100)
    assert list(result.fitted) == pytest.approx(expected, abs=1e-7)


def test_forecast_training_includes_extreme_targets(spark, archive):
    feed = [
        record(metric, val, fy=year)
        for year in range(2017, 2023)
        for metric, val in [("assets", 100), ("net_income", 90)]
    ]
    ((forecast,),) = to_sorted_tuples(
        research.earnings_forecast(spark, archive(fact_feed=feed)), "forecast"
    )
    assert forecast > 0.35


def test_abnormal_accruals_match_least_squares(spark, data):
    archive_dir, get_expected = data
    columns = ["accruals", "revenue_growth", "return_on_assets"]
    sample = (
        get_expected("financial_ratios")
        .merge(get_expected("annual_growth"))
        .set_index(KEY)[columns]
        .dropna()
        .clip(-1, 1)
    )
    expected = {}
    for _, year_df in sample.groupby("fiscal_year"):
        features = year_df[columns[1:]].assign(intercept=1)
        if len(year_df) >= 4 and np.linalg.matrix_rank(features) == 3:
            expected |= dict(
                zip(
                    year_df.index, year_df.accruals - fitted(features, year_df.accruals)
                )
            )
    assert frame(research.abnormal_accruals(spark, archive_dir)).set_index(
        KEY
    ).abnormal.to_dict() == pytest.approx(expected, abs=1e-9)


def test_year_with_collinear_regressors_is_excluded(spark, archive):
    feed = []
    for cik in range(1, 8):
        values = {
            "assets": 100,
            "net_income": cik,
            "ocf": cik % 3,
            "revenue": 110 + 3 * cik,
        }
        feed += [record(metric, val, cik=cik) for metric, val in values.items()] + [
            record("revenue", 100, cik=cik, fy=2022)
        ]
    assert research.abnormal_accruals(spark, archive(fact_feed=feed)).isEmpty()


def test_injected_anomaly_ranks_first(spark, archive):
    rng = np.random.default_rng(0)
    baseline = {
        "assets": 1000,
        "liabilities": 600,
        "revenue": 800,
        "net_income": 50,
        "ocf": 70,
        "cash": 100,
    }
    feed = [
        record(
            metric,
            round(
                val
                * rng.normal(1, 0.05)
                * (8 if (cik, year, metric) == (3, 2022, "cash") else 1)
            ),
            cik=cik,
            fy=year,
        )
        for cik in range(30)
        for year in range(2019, 2024)
        for metric, val in baseline.items()
    ]
    anomalies = to_sorted_tuples(
        audits.statement_anomalies(spark, archive(fact_feed=feed)),
        "queue_rank",
        *KEY,
        "top_measure",
        "anomaly_score",
    )
    assert anomalies[0][:4] == (1, 3, 2022, "cash_share")
    assert [row[0] for row in anomalies] == list(range(1, 151))
    assert [row[-1] for row in anomalies] == sorted(
        (row[-1] for row in anomalies), reverse=True
    )


def test_amendment_risk_meets_auc_threshold_on_held_out_reports(
    spark, large_dir, tmp_path
):
    scored = frame(research.amendment_risk(spark, large_dir, output_dir=str(tmp_path)))
    assert scored.risk.between(0, 1).all()
    first_year = scored[scored.filed < day("2024-01-01")]
    auc = (
        first_year.risk[first_year.amended].values[:, None]
        > first_year.risk[~first_year.amended].values
    ).mean()
    assert auc >= 0.72
    evaluation = (
        Store(spark, f"{tmp_path}/amendment_risk").latest().read("evaluation").first()
    )
    assert evaluation.area_under_roc == pytest.approx(auc, abs=0.01)


def test_forecasts_beat_naive_baseline_on_held_out_years(spark, large_dir, tmp_path):
    result = frame(
        research.earnings_forecast(spark, large_dir, output_dir=str(tmp_path))
    )
    assert result.forecast.between(-1, 1).all()
    mae = (result.forecast - result.next_roa).abs().mean()
    assert mae < (result.current_roa - result.next_roa).abs().mean()
    output = Store(spark, f"{tmp_path}/earnings_forecast").latest()
    assert output.read("evaluation").first().model_error == pytest.approx(mae)
    assert LinearRegressionModel.load(output.path("model")).numFeatures > 0


@pytest.mark.parametrize(
    ("job", "known", "predictions"),
    [
        (research.amendment_risk, "filed < '2023-07-01'", ["cik", "accn", "risk"]),
        (research.earnings_forecast, "fy <= 2022", ["cik", "fy", "forecast"]),
    ],
)
def test_predictions_have_no_lookahead_bias(
    spark, sample_dir, archive, job, known, predictions
):
    truncated_dir = archive(
        fact_feed=Archive(spark, sample_dir)
        .table("fact_feed")
        .where(known)
        .toArrow()
        .to_pylist()
    )
    truncated_df, full_df = (
        job(spark, archive_dir).withColumnRenamed("fiscal_year", "fy").where(known)
        for archive_dir in (truncated_dir, sample_dir)
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(
        truncated_df.select(predictions).toArrow(),
        full_df.select(predictions).toArrow(),
    )


def test_table_classifier_meets_f1_threshold_on_held_out_documents(
    spark, large_dir, tmp_path
):
    tables = frame(
        research.table_kind_classifier(spark, large_dir, output_dir=str(tmp_path))
    )
    assert set(tables.predicted) == {"segment", "geographic", "other"}
    held_out = tables[tables.held_out].dropna(subset="label")
    confusion = pd.crosstab(held_out.label, held_out.predicted)
    f1 = 2 * np.diag(confusion) / (confusion.sum(axis=0) + confusion.sum(axis=1))
    assert f1.mean() >= 0.85
    output = Store(spark, f"{tmp_path}/table_kind_classifier").latest()
    assert dict(
        to_sorted_tuples(output.read("evaluation"), "kind", "f1")
    ) == pytest.approx(f1.to_dict())
    assert LogisticRegressionModel.load(output.path("model")).numClasses == 3


def test_all_edge_case_reports_are_labelled_and_scored(spark, odd_dir):
    scored = research.amendment_risk(spark, odd_dir).toArrow()
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())
    assert_same_rows(
        scored.drop_columns("risk"), expected_in(odd_dir).result("scored_reports")
    )


def test_all_edge_case_years_are_forecast(spark, odd_dir):
    forecasts = research.earnings_forecast(spark, odd_dir).toArrow()
    assert all(-1 <= forecast <= 1 for forecast in forecasts["forecast"].to_pylist())
    assert_same_rows(
        forecasts.drop_columns("forecast"),
        expected_in(odd_dir).result("forecast_years"),
    )


def test_all_edge_case_tables_are_labelled_and_classified(spark, odd_dir):
    tables = research.table_kind_classifier(spark, odd_dir).toArrow()
    assert set(tables["predicted"].to_pylist()) <= {"segment", "geographic", "other"}
    assert_same_rows(
        tables.drop_columns("predicted"), expected_in(odd_dir).result("labelled_tables")
    )
