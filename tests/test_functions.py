from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filinglake.functions.amounts import (
    format_money,
    format_pct,
    parse_accounting_amount,
    parse_money,
    printed_scale,
)
from filinglake.functions.columns import sql_name, sql_text
from filinglake.functions.dates import parse_date, utc_date, within_lookback
from filinglake.functions.identifiers import export_prefix, filing_url, normalize_cik
from filinglake.functions.names import (
    is_total_line,
    loose_name_key,
    name_key,
    starts_with_total,
)
from filinglake.functions.ratios import clip, deviation_pct, exceeds_tolerance, ratio
from tests.archives import utc_timestamp


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {data_type}"
        )
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in input_df.select(column_fn("given")).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_ciks_are_zero_padded_without_truncation(check):
    check(
        normalize_cik,
        "bigint",
        {1001: "0000001001", 12345678901: "12345678901", None: None},
    )
    check(
        lambda ticker: export_prefix(ticker, "7"),
        "string",
        {"B/WS": "B/WS_0000000007", None: None},
    )


def test_filing_url_uses_unpadded_cik_and_strips_accession_hyphens(check):
    url = "https://www.sec.gov/Archives/edgar/data/1001/000000100124000002/k-1.htm"
    check(
        lambda accession: filing_url("1001", accession, "'k-1.htm'"),
        "string",
        {"0000001001-24-000002": url, None: None},
    )


def test_parse_date_accepts_only_complete_valid_dates(check):
    invalid_dates = [
        "2023-02-29",
        "2023-03",
        "2023",
        " 2023-03-05",
        "2023-03-05\n",
        "2023-03-05T01",
        "0000-01-01",
        "２０２３-1-1",
        "",
        None,
    ]
    check(
        parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2024-2-5": date(2024, 2, 5)}
        | dict.fromkeys(invalid_dates),
    )


def test_lookback_excludes_the_cutoff_day_and_has_no_upper_bound(check):
    cases = {date(2020, 1, 3): False, date(2020, 1, 4): True, date(2031, 1, 1): True}
    check(
        lambda date_col: within_lookback(date_col, date(2025, 1, 1), 5), "date", cases
    )
    check(
        lambda date_col: within_lookback(date_col, date(2025, 1, 1), 2**31 - 1),
        "date",
        {date(1900, 1, 1): True},
    )


def test_utc_date_ignores_the_session_time_zone(check):
    cases = {
        utc_timestamp("2024-03-01T23:59:59.999999"): date(2024, 3, 1),
        utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    check(utc_date, "timestamp", cases)


def test_parses_accounting_amounts(check):
    cases = {
        "$1,234": 1234,
        "(56)": -56,
        "(56": -56,
        "-7.5": -7.5,
        "$-5": -5,
        "$ -5": 5,
        "−5": 5,
        "12%": 12,
        "12.": 12,
    }
    cases |= {
        ".75": 0.75,
        "1,234 (1)": -1234,
        "1,234(1)": -12341,
        "0.0000005": Decimal("0.000001"),
        "0" * 50 + "7": 7,
    }
    check(
        parse_accounting_amount,
        "string",
        cases | dict.fromkeys(["—", "n.a. 5", "1.2.3", "1..", "$", "", "9" * 23, None]),
    )


def test_parse_money_ignores_footnotes_and_rejects_non_monetary_values(check):
    cases = {
        "1,234(1)": 1234,
        "1,234 (1)": 1234,
        "(56)(a)": -56,
        "(5)": -5,
        "$ -5": -5,
        "−5": -5,
        "4.638.125": 4638125,
        "€ 7*": 7,
    }
    check(
        parse_money,
        "string",
        cases | dict.fromkeys(["12%", "—", "n.a.", "$", "Note 5", "", None]),
    )


def test_printed_scale_prefers_millions(check):
    check(
        printed_scale,
        "string",
        {
            "IN THOUSANDS": 1000,
            "in thousands|In Millions": 10**6,
            "in  millions": 1,
            None: 1,
        },
    )


def test_formatting_rounds_half_to_even(check):
    check(
        format_money,
        "decimal(38,6)",
        {Decimal("-1234"): "$-1,234", Decimal("2.5"): "$2", Decimal("3.5"): "$4"},
    )
    check(
        format_pct,
        "double",
        {0.125: "0.12%", 1.135: "1.14%", 12345.6: "12345.60%", 0.0: "0.00%"},
    )


def test_tolerance_is_exact_at_the_boundary(check):
    cases = {Decimal("3"): False, Decimal("-3"): False, Decimal("3.000001"): True}
    check(
        lambda difference: exceeds_tolerance(difference, "-1000", 0.3),
        "decimal(38,6)",
        cases,
    )


def test_ratios_return_null_for_invalid_denominators(check):
    check(
        lambda denominator: ratio("1", denominator),
        "int",
        {4: 0.25, 0: None, -4: None, None: None},
    )
    check(
        lambda denominator: deviation_pct("-1", denominator), "int", {-4: 25.0, 0: None}
    )
    check(
        lambda value: clip(value, -1.0, 1.0),
        "double",
        {-3.0: -1.0, 0.5: 0.5, 3.0: 1.0, None: None},
    )


def test_normalizes_names_and_detects_total_lines(check):
    check(name_key, "string", {"Asia-Pacific 2": "asiapacific2", "MÉXICO": "méxico"})
    check(
        loose_name_key,
        "string",
        {"Parts and Repair": "partsrepair", "Türkiye": "turkiye", "Brand": "brand"},
    )
    check(
        starts_with_total,
        "string",
        {"TOTAL": True, "TotalCare": True, "Subtotal": False},
    )
    check(
        is_total_line,
        "string",
        {"Total revenue": True, "TotalCare": False, "Subtotal": True},
    )


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a \\ `tag`"
    assert spark.range(1).select(
        F.expr(f"{sql_text(text)} AS {sql_name(text)}")
    ).first().asDict() == {text: text}
