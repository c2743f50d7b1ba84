import json

import pytest

from filinglake.plans.facts import (
    annual_fact_versions,
    fallback_tag_facts,
    financial_facts,
    usd_only_facts,
)
from filinglake.sinks.store import Store
from filinglake.sources.dictionary import MAX_TAGS, MetricDictionary
from tests.archives import make_facts_body, make_fetch, figure, to_sorted_tuples


def test_prefers_usd_even_when_empty_and_falls_back_to_first_unit(spark, archive):
    _, record = figure("assets", 2023, 1)
    unit_cases = [
        {"JPY": [record], "EUR": [record]},
        {"EUR": [record], "USD": []},
        {"EUR": [record], "USD": [record]},
        {},
    ]
    bodies = [
        json.dumps({"facts": {"us-gaap": {"Assets": {"units": units}}}})
        for units in unit_cases
    ]
    archive_dir = archive(
        company_facts=[make_fetch(cik, body) for cik, body in enumerate(bodies)]
    )
    assert to_sorted_tuples(financial_facts(spark, archive_dir), "cik", "unit") == [
        (0, "JPY"),
        (2, "USD"),
    ]
    assert to_sorted_tuples(
        usd_only_facts(spark, archive_dir, unit="JPY"), "cik", "seq"
    ) == [(0, 1)]


def test_sorts_facts_by_year_and_period_string_descending_with_nulls_last(
    spark, archive, tmp_path
):
    figures = [
        figure("assets", 2023, 1, fp=period) for period in ("FY", "Q1", None, "Q3")
    ]
    figures += [
        figure("revenue", 2023, 1, fy=None),
        figure("cash", 2024, 1),
        figure("cash", 2024, None),
        figure("cash", 2001, 1, end=""),
    ]
    facts_df = financial_facts(
        spark,
        archive(company_facts=[make_fetch(1, make_facts_body(*figures))]),
        output_dir=str(tmp_path),
    )
    expected_periods = [
        (2024, "FY"),
        (2023, "Q3"),
        (2023, "Q1"),
        (2023, "FY"),
        (2023, None),
        (None, "FY"),
    ]
    assert [
        row[1:]
        for row in to_sorted_tuples(facts_df, "seq", "fiscal_year", "fiscal_period")
    ] == expected_periods
    quarantine_df = (
        Store(spark, f"{tmp_path}/financial_facts").latest().read("quarantine")
    )
    assert to_sorted_tuples(quarantine_df, "pos", "reason") == [
        (1, "missing_field"),
        (2, "bad_date"),
    ]


def test_first_listed_version_can_be_a_prior_year_comparative(spark, archive):
    body = make_facts_body(
        figure("assets", 2023, 900, end="2022-12-31"),
        figure("assets", 2023, 1010, filed="2024-06-15", form="10-K/A"),
        figure("assets", 2023, 1000),
    )
    versions_df = annual_fact_versions(
        spark, archive(company_facts=[make_fetch(1, body)])
    )
    assert to_sorted_tuples(
        versions_df, "versions", "first_listed_value", "latest_value", "latest_form"
    ) == [(3, 900, 1010, "10-K/A")]


def test_fallback_tags_fill_only_periods_missing_the_preferred_tag(spark, archive):
    fallback_figures = [
        ("SalesRevenueNet", figure("revenue", year, 9)[1]) for year in (2022, 2023)
    ]
    archive_dir = archive(
        company_facts=[
            make_fetch(
                1, make_facts_body(figure("revenue", 2023, 10), *fallback_figures)
            )
        ]
    )
    assert to_sorted_tuples(
        fallback_tag_facts(spark, archive_dir), "fiscal_year", "priority", "value"
    ) == [
        (2022, 1, 9),
        (2023, 0, 10),
    ]
    custom_dictionary = MetricDictionary.of({"sales": ["SalesRevenueNet", "Revenues"]})
    assert to_sorted_tuples(
        financial_facts(spark, archive_dir, dictionary=custom_dictionary),
        "metric",
        "value",
    ) == [("sales", 9), ("sales", 9)]


def test_metric_dictionary_rejects_table_exceeding_max_tags(spark):
    oversized_df = spark.range(MAX_TAGS + 1).selectExpr(
        "string(id) AS tag", "'m' AS metric", "0 AS metric_pos", "id AS priority"
    )
    with pytest.raises(ValueError, match="metric dictionary"):
        MetricDictionary.from_table(oversized_df)
