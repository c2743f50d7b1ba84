from decimal import Decimal

import pytest

from filinglake.plans import audits, statements
from filinglake.plans.research import annual_report_features
from tests.archives import day, record, to_sorted_tuples


def test_missing_values_are_not_filled_from_comparatives(spark, archive):
    feed = [
        record("assets", 100),
        record("assets", 110, filed="2024-06-01"),
        record("equity", 1, filed="2024-06-01", tag="StockholdersEquity"),
        record("equity", 40),
        record("cash", 5, end="2022-12-31", fy=2023),
        record("revenue", 7, start="2023-10-01"),
    ]
    statements_df = statements.annual_statements(spark, archive(fact_feed=feed))
    assert to_sorted_tuples(
        statements_df, "period_end", "assets", "equity", "cash", "revenue"
    ) == [(day("2023-12-31"), 110, 40, None, None)]


def test_quarterly_flows_are_reported_or_derived_from_ytd_and_annual_totals(
    spark, archive
):
    end_dates = ["2023-03-31", "2023-06-30", "2023-09-30", "2023-12-31"]
    start_dates = ["2023-01-01", "2023-04-01", "2023-07-01", "2023-01-01"]
    feed = [
        record("revenue", val, end, start=start)
        for val, start, end in zip([1, 2, 3, 10], start_dates, end_dates)
    ]
    feed += [
        record("ocf", val, end, start="2023-01-01")
        for val, end in zip([5, 11, 18], end_dates)
    ]
    archive_dir = archive(fact_feed=feed)
    assert to_sorted_tuples(
        statements.quarterly_flows(spark, archive_dir),
        "metric",
        "quarter(end_date)",
        "value",
        "basis",
    ) == [
        ("ocf", 1, 5, "reported"),
        ("ocf", 2, 6, "difference"),
        ("ocf", 3, 7, "difference"),
        ("revenue", 1, 1, "reported"),
        ("revenue", 2, 2, "reported"),
        ("revenue", 3, 3, "reported"),
        ("revenue", 4, 4, "remainder"),
    ]
    assert to_sorted_tuples(
        statements.trailing_twelve_months(spark, archive_dir),
        "metric",
        "trailing_value",
        "derived_quarters",
    ) == [("revenue", 10, 1)]


def test_point_in_time_values_ignore_later_filings(spark, archive):
    archive_dir = archive(
        fact_feed=[
            record("assets", 1, "2020-12-31", "2021-03-31"),
            record("assets", 2, "2020-12-31", "2021-10-01", form="10-K/A"),
        ]
    )
    snapshots_df = statements.point_in_time_fundamentals(spark, archive_dir)
    assert to_sorted_tuples(snapshots_df, "string(as_of)", "value") == [
        ("2021-03-31", 1),
        ("2021-06-30", 1),
        ("2021-09-30", 1),
        ("2021-12-31", 2),
        ("2022-03-31", 2),
        ("2022-06-30", 2),
    ]
    assert to_sorted_tuples(
        annual_report_features(spark, archive_dir), "log_assets", "prior_amendments"
    ) == [(0, 0)]


def test_implied_discount_rate_inverts_dcf_valuation(spark, archive):
    pv_at_ten_percent = (
        sum(100 / 1.1**year for year in range(1, 6)) + 102 / 0.08 / 1.1**5
    )
    feed = []
    for cik, market_value in enumerate([round(pv_at_ten_percent, 6), 10**6, 1]):
        feed += [record("ocf", 130, cik=cik), record("capex", -30, cik=cik)]
        feed += [
            record(
                "cash", market_value, cik=cik, taxonomy="dei", tag="EntityPublicFloat"
            )
        ]
    archive_dir = archive(fact_feed=feed)
    assert statements.dcf_valuation(
        spark, archive_dir, discount_pcts=[10]
    ).first().present_value == pytest.approx(pv_at_ten_percent)
    assert to_sorted_tuples(
        statements.implied_discount_rate(spark, archive_dir),
        "cik",
        "status",
        "implied_rate",
    ) == [
        (0, "solved", pytest.approx(0.1)),
        (1, "below_range", None),
        (2, "above_range", None),
    ]


def test_reverted_change_is_not_a_restatement(spark, archive):
    def make_versions(cik, *versions):
        return [
            record(
                "revenue",
                val,
                start="2023-01-01",
                filed=f"2024-0{n + 1}-01",
                cik=cik,
                form=form,
            )
            for n, (val, form) in enumerate(versions)
        ]

    feed = make_versions(1, (10, "10-K"), (12, "10-K/A"), (10, "10-K")) + make_versions(
        2, (-10, "10-K"), (5, "10-K/A"), (5, None)
    )
    assert to_sorted_tuples(
        audits.restatements(spark, archive(fact_feed=feed)),
        "cik",
        "versions",
        "change_pct",
        "amended",
    ) == [(2, 3, 150, True)]


def test_scale_error_detection_uses_exact_median(spark, archive):
    series = [
        record("assets", val) for val in (1, 1, 1, -1, 2, 2, Decimal("449.999999"), 450)
    ]
    short_series = [record("cash", val) for val in (1, 1, 1, 1, 1, 1, 9000)]
    suspects_df = audits.scale_error_suspects(
        spark, archive(fact_feed=series + short_series * 2)
    )
    assert to_sorted_tuples(suspects_df, "val", "typical", "ratio") == [(450, 1.5, 300)]


def test_quantile_estimates_preserve_decimal_precision(spark, archive):
    value = Decimal("1234567890123456789.123456")
    estimates_df = audits.approx_metric_quantiles(
        spark, archive(fact_feed=[record("assets", value)] * 2), percentiles=[50]
    )
    assert to_sorted_tuples(estimates_df, "records", "estimate") == [(1, value)]
