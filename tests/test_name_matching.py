"""Tests for matching renamed revenue lines across reports. All companies and revenue lines are synthetic."""

from datetime import date
from decimal import Decimal
from random import Random
from string import ascii_lowercase

import pytest

from filinglake.functions.identifiers import ARCHIVES_URL
from filinglake.operators.name_matching import (
    match_names,
    union_archived_lines,
    with_series_ids,
)
from filinglake.sources.archive import OPTIONAL_SCHEMAS
from tests.archives import to_sorted_tuples

LINES_SCHEMA = (
    "cik bigint, filing_url string, filing_date date, kind string, row_pos int, name string, year int,"
    " revenue decimal(38,6), scale int, is_total boolean"
)


def report(cik, year, lines, kind="segment", folder=None, scale=1):
    """Build the rows of one report. ``lines`` maps each name to its revenue for ``year``, then for prior years."""
    url = f"{ARCHIVES_URL}{cik}/{folder or year}/k.htm"
    return [
        (
            cik,
            url,
            date(year + 1, 3, 1),
            kind,
            row_pos,
            name,
            year - year_offset,
            Decimal(value),
            scale,
            False,
        )
        for row_pos, (name, values) in enumerate(lines.items())
        for year_offset, value in enumerate(values)
    ]


@pytest.fixture
def match(spark):
    def run(rows, **optional_tables):
        series_df, archived_df, synonyms_df = (
            spark.createDataFrame(optional_tables.get(name, []), OPTIONAL_SCHEMAS[name])
            for name in ("filing_series", "archived_reports", "name_synonyms")
        )
        lines_df = with_series_ids(spark.createDataFrame(rows, LINES_SCHEMA), series_df)
        return match_names(
            (
                union_archived_lines(lines_df, archived_df)
                if optional_tables
                else lines_df
            ),
            synonyms_df,
        )

    return run


def test_superficially_similar_lines_are_not_matched(match):
    long_name = "Tools" * 60
    rows = report(1, 2021, {"Iceland": [5]}, "geographic") + report(
        1, 2022, {"Ireland": [900]}, "geographic"
    )
    rows += report(2, 2021, {"Tools": [9], "Mining": [40]}) + report(
        2, 2022, {"Tools": [9, 9], "Software": [41, 7]}
    )
    rows += report(3, 2021, {"Oil": [10], long_name: [50]}) + report(
        3, 2022, {f"{long_name}x": [55], "Oils": [15]}
    )
    assert to_sorted_tuples(
        match(rows).filter("series_name != 'Tools'"),
        "cik",
        "series_name",
        "year",
        "revenue",
    ) == [
        (1, "Iceland", 2021, 5),
        (1, "Ireland", 2022, 900),
        (2, "Mining", 2021, 40),
        (2, "Software", 2021, 7),
        (2, "Software", 2022, 41),
        (3, "Oils", 2021, 10),
        (3, "Oils", 2022, 15),
        (3, f"{long_name}x", 2021, 50),
        (3, f"{long_name}x", 2022, 55),
    ]


def test_matching_uses_filing_series_synonyms_and_archived_reports(match):
    rows = report(1, 2021, {"Trade Sales": [5000]}, folder="a", scale=1000)
    rows += report(1, 2022, {"Wholesale": [9000]}, folder="b") + report(
        1, 2022, {"Wholesale": [7]}, folder="c"
    )
    archived_lines = [("segment", "Wholesale", 2019, Decimal(4))] * 2 + [
        ("segment", None, 2019, Decimal(1)),
        None,
    ]
    matched_df = match(
        rows,
        filing_series=[(1, 1, "a", 99), (2, 1, "a", 1), (3, 1, "b", 1), (4, 1, "c", 2)],
        archived_reports=[
            (1, 1, 1, date(2019, 3, 1), archived_lines),
            (2, 1, 2, date(2019, 3, 1), None),
        ],
        name_synonyms=[("tradesales", "Wholesale"), ("wholesale", "Wholesale")],
    )
    assert to_sorted_tuples(
        matched_df, "series_id", "series_name", "year", "revenue", "matched_by"
    ) == [
        (1, "Wholesale", 2019, 4000, "same_name"),
        (1, "Wholesale", 2021, 5000, "synonym"),
        (1, "Wholesale", 2022, 9000, "same_name"),
        (2, "Wholesale", 2022, 7, "same_name"),
    ]


def test_distinguishes_renames_from_replacements(match):
    """Lines are renamed, misspelt or replaced in place. Some reports recast the prior year, and some omit it."""
    rng, rows, true_renames = Random(1), [], set()

    def random_name():
        return "".join(rng.choices(ascii_lowercase, k=9))

    def random_revenue():
        return round(rng.lognormvariate(13, 1.5))

    for cik in range(150):
        prior_lines = {
            random_name(): [random_revenue(), random_revenue()] for _ in range(6)
        }
        current_lines = {}
        recast_factor = rng.choice([1, 1, rng.uniform(0.7, 1.3)])
        num_years = rng.choice([2, 2, 2, 1])
        for name, (value, _) in prior_lines.items():
            event = rng.choices(["kept", "renamed", "replaced"], [4, 1, 1])[0]
            new_name = (
                name
                if event == "kept"
                else rng.choice([random_name(), name[:-1] + "0"])
            )
            value = random_revenue() if event == "replaced" else value
            current_lines[new_name] = [
                round(value * rng.uniform(0.85, 1.25)),
                round(value * recast_factor),
            ][:num_years]
            true_renames |= {(name, new_name)} if event == "renamed" else set()
        rows += report(cik, 2021, prior_lines) + report(cik, 2022, current_lines)

    predicted_renames = set(
        to_sorted_tuples(
            match(rows).filter("printed_name != series_name"),
            "printed_name",
            "series_name",
        )
    )
    assert len(predicted_renames & true_renames) >= 0.95 * len(predicted_renames)
    assert len(predicted_renames & true_renames) >= 0.9 * len(true_renames)
