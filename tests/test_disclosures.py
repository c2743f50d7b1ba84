"""Tests for revenue table extraction. The reports are synthetic, and some are intentionally irregular."""

import time

import pytest

from filinglake.operators.disclosures import (
    check_disclosed_revenue,
    pivot_revenue_years,
    sum_disclosures,
    unpivot_revenue_years,
)
from filinglake.operators.irregular_tables import read_irregular_tables
from filinglake.operators.revenue_mix import measure_concentration
from filinglake.plans import disclosures as jobs
from filinglake.plans.documents import revenue_table_locations
from filinglake.plans.extraction import Extraction
from filinglake.scratch import materialize
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from tests.archives import (
    document,
    make_facts_body,
    make_fetch,
    figure,
    filing,
    make_submissions_body,
    to_sorted_tuples,
)


def table(*rows):
    html_rows = ("".join(f"<td>{cell}</td>" for cell in row.split("|")) for row in rows)
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in html_rows) + "</table>"


def section(title, *rows):
    return f"<div><h2>{title}</h2>{table(*rows)}</div>"


def segments(*rows):
    return section("Segment Information", *rows)


REPORT = segments(
    "|2023|2022", "Products|$1,200|$1,000", "Eliminations|(200)|&mdash;"
) + table("Revenue by region|2023", "Americas|700", "Europe|260")


@pytest.fixture
def reports(archive):
    """Return a factory for an archive in which one company files the given documents on consecutive days.

    Passing None as a document creates a filing whose document was never downloaded.
    """

    def build_archive(*documents, revenue=1000):
        filings = [
            filing("10-K", f"2024-03-{i + 1}", f"{i}") for i in range(len(documents))
        ]
        return archive(
            submissions=[make_fetch(1, make_submissions_body(*filings))],
            filing_documents=[
                document(1, f"{i}", html)
                for i, html in enumerate(documents)
                if html is not None
            ],
            company_facts=[
                make_fetch(1, make_facts_body(figure("revenue", 2023, revenue)))
            ],
        )

    return build_archive


def test_extracts_revenue_and_reports_missing_disclosures(spark, reports, tmp_path):
    archive_dir = reports(REPORT, None, segments("|FY2023", "Products|5"))
    disclosures_df = jobs.revenue_disclosures(
        spark, archive_dir, output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(
        disclosures_df, "source_section", "name", "year", "value"
    ) == [
        ("geographic_table", "Americas", 2023, 700),
        ("geographic_table", "Europe", 2023, 260),
        ("segment information", "Eliminations", 2023, -200),
        ("segment information", "Products", 2022, 1000),
        ("segment information", "Products", 2023, 1200),
    ]
    output = Store(spark, f"{tmp_path}/revenue_disclosures").latest()
    assert to_sorted_tuples(
        measure_concentration(output.read("revenue")), "top_name"
    ) == [("Americas",), *[("Products",)] * 2]
    assert to_sorted_tuples(
        output.read("missing_reports"), "day(filing_date)", "type"
    ) == [(2, "error"), (3, "geographic")]
    with_unparsed_df = jobs.missing_disclosures(
        spark, archive_dir, report_unparsed=True
    )
    assert to_sorted_tuples(with_unparsed_df, "day(filing_date)", "type") == [
        (2, "error"),
        (3, "geographic"),
        (3, "unparsed"),
    ]


def test_keyword_order_takes_precedence_over_document_order(spark, reports):
    archive_dir = reports(
        table("operating segments")
        + section("Reportable segments", "a")
        + segments("b")
        + section("Divisions", "c")
    )
    assert to_sorted_tuples(
        revenue_table_locations(spark, archive_dir), "table_pos", "source_section"
    ) == [(2, "segment information")]
    locations_df = revenue_table_locations(
        spark, archive_dir, segment_keywords=["DIVISIONS"], geographic_keywords=[]
    )
    assert to_sorted_tuples(locations_df, "kind", "table_pos") == [("segment", 3)]


def test_uses_rightmost_numeric_value_and_skips_invalid_rows(spark, reports):
    rows = [
        "|2023|2023",
        "Rightmost|5|7",
        "Left|5|n.a.",
        "Short|5",
        "X|1|1",
        "Sign alone|$|$|9",
    ]
    assert to_sorted_tuples(
        jobs.revenue_disclosures(spark, reports(segments(*rows))), "name", "value"
    ) == [
        ("Left", 5),
        ("Rightmost", 7),
    ]


def test_reconciliation_compares_sums_to_total_revenue_within_tolerance(spark, reports):
    archive_dir = reports(
        REPORT,
        segments("|2023", "Tools|970"),
        segments("|2023", "Tools|1000", "Total|1000"),
    )
    assert [
        row[-1]
        for row in to_sorted_tuples(
            jobs.revenue_reconciliation(spark, archive_dir), "filing_url", "message"
        )
    ] == [
        "FY2023: Geographic sum differs from total revenue by 4.00%",
        "FY2023: Segment validation passed (0.00% diff)",
        "FY2023: Segment validation passed (3.00% diff)",
        "FY2023: Segment sum differs from total revenue by 100.00%",
    ]
    assert (
        jobs.revenue_reconciliation(spark, archive_dir, tolerance_pct=4)
        .filter("status = 'failed'")
        .count()
        == 1
    )


def test_scaled_reconciliation_excludes_totals_and_applies_caption_scale(
    spark, reports
):
    archive_dir = reports(
        segments("(In Millions)", "|2023", "Tools|600", "Toys|400", "TOTAL|1000"),
        revenue=10**9,
    )
    assert to_sorted_tuples(
        jobs.scaled_revenue_reconciliation(spark, archive_dir),
        "scale",
        "diff_pct",
        "status",
    ) == [(10**6, 0, "passed")]


def test_pivot_includes_all_years_and_round_trips(spark, reports, tmp_path):
    archive_dir = reports(REPORT, segments("|1999|2023", "Tools|1|2", "Tools|3|"))
    wide_df = jobs.disclosures_wide(
        spark, archive_dir, output_dir=str(tmp_path)
    ).filter("name = 'Tools'")
    assert to_sorted_tuples(wide_df, "row_pos", "year_2023", "other_years") == [
        (1, 2, 1),
        (2, None, 1),
    ]
    written_df = Store(spark, f"{tmp_path}/disclosures_wide").latest().read("wide")
    assert written_df.columns[-3:] == ["year_1999", "year_2022", "year_2023"]
    disclosures_df = jobs.revenue_disclosures(spark, archive_dir)
    assert to_sorted_tuples(
        unpivot_revenue_years(written_df), *disclosures_df.columns
    ) == to_sorted_tuples(disclosures_df)
    assert unpivot_revenue_years(pivot_revenue_years(disclosures_df, [])).count() == 0


def test_recovers_revenue_from_irregular_tables(spark, reports):
    html_by_layout = {
        "spanned_header,currency_cells": segments(
            "|2023|2022", "Tools|$|12|$|(11)"
        ).replace("<td>20", "<td colspan=2>20"),
        "currency_cells": segments("|2023|2022", "Tools|$|12|$|(11|)"),
        "labelled_years": section(
            "Lines of Business", "|FY2023|Year ended June 30, 2022", "Tools|12|-11"
        ),
        "": segments("|2023|2023|2022", "Tools (a)|12<sup>1</sup>|40%|&minus;11 (2)"),
        "unclosed_cells": segments("|2023|2022", "Tools|12|-11").replace("</td>", ""),
        "plain_text,currency_cells": (
            "REPORT\n\nSEGMENT INFORMATION\n        2023   2022\n\n  Tools  $  12   (11)\n\nWe sell.\nPage  7\n"
        ),
    }
    regular_html = segments("|2023", "Tools|12", "Bad &#99999999; entity|") + section(
        "Assets by Region", "|2023", "Europe|3"
    )
    recovered_df = jobs.irregular_table_revenue(
        spark, reports(*html_by_layout.values(), regular_html)
    )
    assert to_sorted_tuples(
        recovered_df, "day(filing_date)", "layout", "name", "year", "value"
    ) == [
        (i + 1, layout, "Tools", year, value)
        for i, layout in enumerate(html_by_layout)
        for year, value in [(2022, -11), (2023, 12)]
    ]
    misaligned_df = recovered_df.filter("layout = 'currency_cells'")
    assert to_sorted_tuples(misaligned_df, "year", "status", "standard_value") == [
        (2022, "corrected", 12),
        (2023, "recovered", None),
    ]


def test_identifies_revenue_tables_by_title_and_caption(spark, reports):
    revenue_table = table("|FY2023", "Tools|12")
    income_table = table("|FY2023", "Tools|3")
    text_table = "<pre>\n          2023\n  Tools     12\n</pre>"
    mixed_title = "Revenue and long-lived assets by geographic area"
    cases = [
        (
            f"<h3>Operating income by segment</h3>{income_table}<h3>Revenue by segment</h3>{revenue_table}",
            "segment",
            1,
        ),
        (
            f"<h2>Segment Information</h2><p>We have two lines.</p><p>(in millions)</p>{revenue_table}",
            "segment",
            10**6,
        ),
        (f"<h2>Note 12. Segment information.</h2>{revenue_table}", "segment", 1),
        (f"<p><b>Note 12. Segment Information.</b></p>{revenue_table}", "segment", 1),
        (f"<h2>{mixed_title}</h2>{revenue_table}", "geographic", 1),
        (
            section(
                mixed_title,
                "|FY2023",
                "Long-lived assets:|",
                "Tools|3",
                "Net sales:|",
                "Tools|12",
            ),
            "geographic",
            1,
        ),
        (
            section(
                mixed_title,
                "|Long-lived assets|Revenue",
                "|FY2023|FY2023",
                "Tools|3|12",
            ),
            "geographic",
            1,
        ),
        (
            f"{table('Contents|1')}<h2>Segments (in thousands)</h2>{text_table}{table('Exhibits|9')}",
            "segment",
            1000,
        ),
        (
            f"{table('Contents|1')}<pre>SEGMENT DATA\n\n(in millions)\n\n{text_table[5:]}",
            "segment",
            10**6,
        ),
        (
            f"<h2>Segments</h2><p>Operating profit:</p>{income_table}<p>Net sales</p>{revenue_table}",
            "segment",
            1,
        ),
        (
            f"<h2>Segments</h2>{revenue_table}<h2>Borrowings</h2><p>(in millions)</p>{income_table}",
            "segment",
            1,
        ),
    ]
    non_revenue_docs = [
        f"<h3>Cost of sales by segment</h3>{income_table}",
        segments("Operating income|FY2023", "Tools|3"),
    ]
    recovered_df = jobs.irregular_table_revenue(
        spark, reports(*(html for html, _, _ in cases), *non_revenue_docs)
    )
    assert to_sorted_tuples(
        recovered_df, "day(filing_date)", "kind", "name", "year", "revenue"
    ) == [
        (i + 1, kind, "Tools", 2023, 12 * scale)
        for i, (_, kind, scale) in enumerate(cases)
    ]


def test_parses_large_documents_with_unclosed_tags_in_linear_time(spark):
    revenue_section = segments("|FY2023", "Tools|12<sup>1")
    html_docs = [
        "note<sup>1 " * 100_000 + revenue_section,
        revenue_section + "<script>x " * 100_000,
        revenue_section + "<!-- <style>" * 100_000,
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(html_docs)), "fetch_id bigint, html string"
    )
    start_time = time.monotonic()
    assert to_sorted_tuples(
        read_irregular_tables(documents_df), "fetch_id", "value"
    ) == [(0, 12), (1, 12), (2, 12)]
    assert time.monotonic() - start_time < 30


def test_table_detection_meets_recall_and_precision_thresholds(spark, sample_dir):
    archive = Archive(spark, sample_dir)
    labels = to_sorted_tuples(
        archive.table("table_labels"), "label_id", "fetch_id", "table_pos", "kind"
    )
    kind_by_table = {
        (fetch_id, table_pos): kind for _, fetch_id, table_pos, kind in labels
    }
    expected = {
        (fetch_id, kind)
        for (fetch_id, _), kind in kind_by_table.items()
        if kind in ("segment", "geographic")
    }
    detected = set(
        to_sorted_tuples(
            read_irregular_tables(archive.table("filing_documents")), "fetch_id", "kind"
        )
    )
    labelled_fetch_ids = {fetch_id for fetch_id, _ in kind_by_table}
    assert len(expected & detected) >= 0.95 * len(expected) > 50
    assert len(expected & detected) >= 0.9 * sum(
        fetch_id in labelled_fetch_ids for fetch_id, _ in detected
    )


def test_most_recovered_line_items_sum_to_printed_totals(spark, sample_dir):
    totals_df = jobs.irregular_table_revenue(spark, sample_dir).filter("is_total")
    total_count, match_rate = totals_df.selectExpr(
        "count(*)", "avg(int(adds_up))"
    ).first()
    assert total_count > 100
    assert match_rate > 0.8


def test_recovered_tables_reconcile_with_reported_revenue(spark, sample_dir):
    def get_passed_keys(checks_df):
        return set(
            to_sorted_tuples(
                checks_df.filter("status = 'passed'"), "filing_url", "kind", "year"
            )
        )

    recovered_df = materialize(jobs.irregular_table_revenue(spark, sample_dir))
    revenue_df = Extraction(Archive(spark, sample_dir)).facts(["revenue"])
    passed_by_items, passed_by_total = (
        get_passed_keys(
            check_disclosed_revenue(
                sum_disclosures(recovered_df.filter(condition), apply_scale=True),
                revenue_df,
                pick="latest",
            )
        )
        for condition in ("NOT is_total", "is_total")
    )
    # A report with an incorrect printed total cannot reconcile, even if it is parsed correctly.
    assert len(passed_by_items & passed_by_total) > 0.7 * len(passed_by_total)
    assert len(passed_by_items) > 2 * len(
        passed_by_items
        & get_passed_keys(jobs.scaled_revenue_reconciliation(spark, sample_dir))
    )


def test_revenue_series_matches_renamed_line_items(spark, reports):
    def make_geographic_section(*rows):
        return section("Geographic Information", *rows)

    archive_dir = reports(
        segments(
            "|2020", "Caf&eacute; &amp; Bar|10", "Boats|20", "Leasng|30", "Sold Unit|40"
        )
        + make_geographic_section("|2020", "U.S.|1", "Japan|2"),
        segments("|2021|2020", "Leasing|31|", "CAFE AND BAR|11|", "Marine|21|20")
        + make_geographic_section("|2021", "United States|3", "Peru|2"),
        segments("|2022", "Leasing|32", "Cafe and Bar|12", "Ocean|22", "Total|66"),
    )
    series_df = jobs.revenue_series(spark, archive_dir)
    assert to_sorted_tuples(
        series_df, "series_name", "year", "printed_name", "matched_by", "revenue"
    ) == [
        ("Cafe and Bar", 2020, "Café & Bar", "respelling", 10),
        ("Cafe and Bar", 2021, "CAFE AND BAR", "respelling", 11),
        ("Cafe and Bar", 2022, "Cafe and Bar", "same_name", 12),
        ("Japan", 2020, "Japan", "same_name", 2),
        ("Leasing", 2020, "Leasng", "similar_spelling", 30),
        ("Leasing", 2021, "Leasing", "same_name", 31),
        ("Leasing", 2022, "Leasing", "same_name", 32),
        ("Ocean", 2020, "Marine", "same_place", 20),
        ("Ocean", 2021, "Marine", "same_place", 21),
        ("Ocean", 2022, "Ocean", "same_name", 22),
        ("Peru", 2021, "Peru", "same_name", 2),
        ("Sold Unit", 2020, "Sold Unit", "same_name", 40),
        ("United States", 2020, "U.S.", "synonym", 1),
        ("United States", 2021, "United States", "same_name", 3),
    ]


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (jobs.irregular_table_revenue, ["filing_url", "kind", "row_pos", "year"]),
        (jobs.revenue_series, ["cik", "series_id", "kind", "series_key", "year"]),
    ],
)
def test_output_keys_are_unique_for_malformed_documents(spark, odd_dir, job, key):
    keys = to_sorted_tuples(job(spark, odd_dir), *key)
    assert len(set(keys)) == len(keys) > 0
