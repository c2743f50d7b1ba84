import pytest

from filinglake.plans.quality import (
    balance_sheet_check,
    cash_after_capex_check,
    cash_rollforward_check,
    quality_report,
)
from filinglake.sinks.store import Store
from tests.archives import (
    make_facts_body,
    make_fetch,
    figure,
    to_sorted_tuples,
    write_archive,
    make_annual_figures,
)

BALANCE_SHEETS = [
    *make_annual_figures(2019, assets=1000, liabilities=600, equity=400),
    *make_annual_figures(2020, assets=1000, liabilities=600, equity=390),
    *make_annual_figures(2021, assets=1000, liabilities=600, equity=389),
    *make_annual_figures(2022, assets=1_000_000, liabilities=700_000, equity=400_000),
    *make_annual_figures(2023, assets=0, liabilities=5, equity=5),
    *make_annual_figures(2024, assets=1000, liabilities=600),
    figure("equity", 2022, 300_000, filed="2023-06-01"),
]
COMPLETE_CASH_FLOWS = [
    *make_annual_figures(2020, ocf=100, icf=-40, fcf=-30, capex=40, cash=500),
    *make_annual_figures(2021, ocf=120, icf=-50, fcf=-20, capex=50, cash=550),
    *make_annual_figures(2022, ocf=100, icf=-30, fcf=70, capex=-30, cash=600),
    *make_annual_figures(2023, ocf=10, icf=-10, fcf=0, capex=10, cash=600),
]
INCOMPLETE_CASH_FLOWS = [
    *make_annual_figures(2020, ocf=100, fcf=-30, capex=40, cash=500),
    *make_annual_figures(2021, ocf=120, icf=-50, fcf=-20, capex=50, cash=550),
    *make_annual_figures(2023, ocf=120, icf=-50, fcf=-20, capex=50, cash=600),
    *make_annual_figures(2024, ocf=120, icf=-50, fcf=-20, cash=650),
]
SPARSE_CASH_FLOWS = make_annual_figures(2023, ocf=100, fcf=-30, cash=500)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    payloads = [
        make_fetch(cik, make_facts_body(*figures))
        for cik, figures in enumerate(
            [
                BALANCE_SHEETS,
                COMPLETE_CASH_FLOWS,
                INCOMPLETE_CASH_FLOWS,
                SPARSE_CASH_FLOWS,
            ]
        )
    ]
    return write_archive(tmp_path_factory.mktemp("quality"), company_facts=payloads)


def format_statuses(check_df):
    return " ".join(
        row[-1]
        for row in to_sorted_tuples(
            check_df, "cik", "fiscal_year", "coalesce(missing, status)"
        )
    )


@pytest.mark.parametrize(
    ("options", "failed"),
    [
        ({}, [2021, 2022]),
        ({"tolerance_pct": 1.1}, [2022]),
        ({"pick": "latest"}, [2021]),
    ],
)
def test_balance_check_fails_only_when_tolerance_is_exceeded(
    spark, folder, options, failed
):
    status_by_year = dict(
        to_sorted_tuples(
            balance_sheet_check(spark, folder, **options), "fiscal_year", "status"
        )
    )
    assert status_by_year == {
        year: "failed" if year in failed else "passed" for year in range(2019, 2024)
    }


def test_cash_rollforward(spark, folder):
    assert format_statuses(cash_rollforward_check(spark, folder)) == (
        "ocf,icf,fcf,cash first_year passed failed both_zero prior_missing passed passed icf"
    )
    assert "failed" not in format_statuses(
        cash_rollforward_check(spark, folder, tolerance_pct=65)
    )


def test_cash_after_capex(spark, folder):
    assert format_statuses(cash_after_capex_check(spark, folder)) == (
        "ocf,icf,fcf,capex,cash first_year failed passed both_zero prior_missing failed missing_capex icf,capex"
    )


def test_report_messages_and_order(spark, folder, tmp_path):
    report_rows = to_sorted_tuples(
        quality_report(spark, folder, output_dir=str(tmp_path)),
        "cik",
        "seq",
        "type || ': ' || message",
    )
    assert [message for cik, _, message in report_rows if cik < 2] == [
        "check: FY2023: Assets balance check passed",
        "check: FY2020: Assets balance check passed",
        "check: FY2019: Assets balance check passed",
        "warning: FY2022: Assets balance check failed. Difference: $-100,000 (10.00%)",
        "warning: FY2021: Assets balance check failed. Difference: $11 (1.10%)",
        "error: Missing required cashflow metrics: ['ocf', 'icf', 'fcf', 'cash']",
        "check: FY2021: Cashflow balance check passed. OCF+ICF+FCF: $50, ΔCash: $50, Difference: $0 (0.00%)",
        "check: FY2023: Cashflow balance check passed (both values are zero)",
        "warning: FY2020: Cashflow balance check skipped - First year, no prior cash balance",
        "warning: FY2022: Cashflow balance check failed. OCF+ICF+FCF: $140, ΔCash: $50, Difference: $90 (64.29%)",
    ]
    assert (
        2,
        3,
        "warning: FY2021: Cashflow balance check skipped - Previous year (2020) data missing",
    ) in report_rows
    output = Store(spark, f"{tmp_path}/quality_report").latest()
    assert output.read("facts").count() == len(
        BALANCE_SHEETS + COMPLETE_CASH_FLOWS + INCOMPLETE_CASH_FLOWS + SPARSE_CASH_FLOWS
    )
    assert output.read("annual_cash").count() == 7


def test_report_with_cash_after_capex_rule(spark, folder):
    report_df = quality_report(spark, folder, cash_rule="cash_after_capex").filter(
        "fiscal_year = 2024"
    )
    assert to_sorted_tuples(report_df, "rule", "type", "message") == [
        (
            "cash_after_capex",
            "error",
            "FY2024: Cashflow balance check skipped - capex missing",
        )
    ]
    with pytest.raises(ValueError, match="cash_rule"):
        quality_report(spark, folder, cash_rule="other")


def test_alternate_tags_increase_check_coverage(spark, archive):
    equity = ("StockholdersEquity", figure("equity", 2023, 4)[1])
    archive_dir = archive(
        company_facts=[
            make_fetch(
                1,
                make_facts_body(
                    *make_annual_figures(2023, assets=10, liabilities=6), equity
                ),
            )
        ]
    )
    assert to_sorted_tuples(quality_report(spark, archive_dir), "status") == [
        ("missing_metrics",)
    ]
    assert to_sorted_tuples(
        quality_report(spark, archive_dir, alternate_tags=True), "status"
    ) == [("missing_metrics",), ("passed",)]
