"""Tests for layout-aware table parsing. The exhibits are synthetic, and some are intentionally malformed."""

import re
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filinglake.operators.disclosures import sum_disclosures
from filinglake.operators.irregular_tables import read_irregular_tables
from filinglake.operators.page_tables import extract_revenue_lines
from filinglake.plans.disclosures import exhibit_revenue, irregular_table_revenue
from filinglake.plans.documents import report_table_grids, report_table_units
from filinglake.plans.extraction import Extraction
from filinglake.sources.archive import Archive
from filinglake.sources.page_tables import parse_html_tables, read_page_tables
from tests.archives import (
    document,
    exhibit,
    make_fetch,
    filing,
    make_submissions_body,
    to_sorted_tuples,
)

TWO_ROW_HEADER = """<h3>Segment Information</h3><p>{caption}</p><table>
    <tr><th rowspan="2">Segment</th><th colspan="2">Twelve months<br>ended</th></tr>
    <tr><th>2023</th><th>2022</th></tr>
    <tr><td>Tools</td><td>12.5</td><td>11</td></tr></table>"""
GROUPED_ROWS = """<h3>Revenue by Region</h3><table>
    <tr><th colspan=2 rowspan=2></th><th ROWSPAN='9'>&nbsp;</th>
        <th colspan=2>FY<br>2023</th><th>2022<sup>1</sup></th></tr>
    <tr><th>Amount</th><th>Share</th><th>Amount</th></tr>
    <tr><td rowspan=2>Main markets</td><td>Peru (a)</td><td>5</td><td>62%</td><td>4</td></tr>
    <tr><td>Japan</td><td>3</td><td>38%</td><td>(2)</td></tr>
    <tr><td colspan=2>Total</td><td>8</td><td>100%</td><td>9</td></tr></table>"""
GROUPED_LINES = [
    ("Japan", 2022, -2),
    ("Japan", 2023, 3),
    ("Peru", 2022, 4),
    ("Peru", 2023, 5),
    ("Total", 2022, 9),
    ("Total", 2023, 8),
]
PLAIN_TEXT_DOCUMENT = (
    "NOTES\r\n \r\nOperating Segments\r\n\r\n"
    "($000s)      Fiscal 2023   Fiscal 2022\r\n"
    "Power Tools        1,200         1,100\r\n"
    "Boats                              300\r\n"
    "  Page 7\r\n"
)
SCALE_BY_CAPTION = {
    "(in billions)": 10**9,
    "($ millions)": 10**6,
    "($000s)": 1000,
    "Thousands of dollars": 1000,
    "(in millions; staff in thousands)": 10**6,
    "(unaudited)": 1,
}


@pytest.fixture
def filed(archive):
    """Return a factory for archives with one 10-K per text, filed on consecutive days.

    Each text is used as both the filing's document and its exhibit.
    """

    def make_archive(*texts):
        filings = [
            filing("10-K", f"2024-03-{day}", f"1-{day}")
            for day in range(1, len(texts) + 1)
        ]
        return archive(
            submissions=[make_fetch(1, make_submissions_body(*filings))],
            filing_documents=[
                document(1, f"1-{day}", text) for day, text in enumerate(texts, 1)
            ],
            report_exhibits=[
                exhibit(1, f"1-{day}", text) for day, text in enumerate(texts, 1)
            ],
        )

    return make_archive


def test_merged_cells_start_in_first_unoccupied_column(spark, archive):
    html = """<table><tr><td rowspan=2>a</td><td colspan="2" rowspan=50>b<sup>1</sup></td><td colspan=0>c</td></tr>
              <tr><td>d<table><tr><td>inner</td></tr></table>&nbsp;e<br>f</td></tr>
              <tr><td><td colspan=1001>g</tr></table><table></table><table><tr><td>cut o"""
    cells_df = report_table_grids(
        spark, archive(report_exhibits=[exhibit(1, "1", html)])
    )
    assert to_sorted_tuples(cells_df.drop("source", "text_id")) == [
        (0, 0, 0, 2, 1, "a"),
        (0, 0, 1, 50, 2, "b"),
        (0, 0, 3, 1, 1, "c"),
        (0, 1, 3, 1, 1, "d e f"),
        (0, 2, 3, 1, 1, "g"),
        (1, 0, 0, 1, 1, "inner"),
        (3, 0, 0, 1, 1, "cut o"),
    ]


def test_plain_text_is_split_into_cells_on_whitespace_runs(spark, archive):
    cells_df = report_table_grids(
        spark, archive(filing_documents=[document(1, "1", PLAIN_TEXT_DOCUMENT)])
    )
    assert to_sorted_tuples(
        cells_df.filter("row_pos > 0"), "row_pos", "col_pos", "cell_text"
    ) == [
        (1, 0, "Power Tools"),
        (1, 1, "1,200"),
        (1, 2, "1,100"),
        (2, 0, "Boats"),
        (2, 1, "300"),
        (3, 1, "Page 7"),
    ]


def test_detects_title_header_row_and_unit(spark, archive):
    unit_in_cell = TWO_ROW_HEADER.format(caption="(in billions)").replace(
        ">Segment<", ">$ MILLIONS<"
    )
    no_year_header = "<table><tr><td>2023</td><td>12023</td>"
    texts = [
        TWO_ROW_HEADER.format(caption="(in&nbsp;Billions)"),
        unit_in_cell,
        PLAIN_TEXT_DOCUMENT,
        no_year_header,
    ]
    units_df = report_table_units(
        spark, archive(report_exhibits=[exhibit(1, "1", text) for text in texts])
    )
    assert [row[3:] for row in to_sorted_tuples(units_df)] == [
        ("Segment Information (in Billions)", 1, "billions", 10**9),
        ("Segment Information (in billions)", 1, "millions", 10**6),
        ("NOTES Operating Segments", 0, "$000", 1000),
        ("", None, None, 1),
    ]


@pytest.mark.parametrize("job", [irregular_table_revenue, exhibit_revenue])
def test_amounts_below_rowspans_get_correct_year_and_unit(spark, filed, job):
    lines_df = job(
        spark,
        filed(
            GROUPED_ROWS,
            *(TWO_ROW_HEADER.format(caption=caption) for caption in SCALE_BY_CAPTION),
        ),
    )
    assert to_sorted_tuples(
        lines_df, "day(filing_date)", "name", "year", "revenue"
    ) == [(1, *line) for line in GROUPED_LINES] + [
        (day, "Tools", year, Decimal(value) * scale)
        for day, scale in enumerate(SCALE_BY_CAPTION.values(), 2)
        for year, value in [(2022, "11"), (2023, "12.5")]
    ]


def test_excludes_row_groups_with_non_revenue_labels(spark):
    html = """<h3>Segments</h3><table><tr><td></td><td></td><td>2023</td></tr>
              <tr><td rowspan=2>Net sales</td><td>Tools</td><td>9</td></tr><tr><td>Boats</td><td>8</td></tr>
              <tr><td rowspan=2>Profit</td><td>Tools</td><td>2</td></tr><tr><td>Boats</td><td>1</td></tr></table>"""
    documents_df = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    for lines_df in (
        read_irregular_tables(documents_df),
        extract_revenue_lines(read_page_tables(documents_df), ["fetch_id"]),
    ):
        assert to_sorted_tuples(lines_df, "name", "value") == [
            ("Boats", 8),
            ("Tools", 9),
        ]


def test_uses_latest_exhibit_with_table_and_blank_amounts_do_not_shift_columns(
    spark, archive
):
    submissions_body = make_submissions_body(
        filing("10-K", "2024-03-01", "1-1"), filing("10-Q", "2024-05-01", "1-2")
    )
    earlier_html = TWO_ROW_HEADER.format(caption="") + GROUPED_ROWS
    exhibits = [
        exhibit(1, "1-1", text)
        for text in (earlier_html, PLAIN_TEXT_DOCUMENT, "<p>No tables.</p>", None)
    ]
    unrelated_exhibits = [
        exhibit(1, "1-2", earlier_html),
        exhibit(2, "1-1", earlier_html),
    ]
    lines_df = exhibit_revenue(
        spark,
        archive(
            submissions=[make_fetch(1, submissions_body)],
            report_exhibits=exhibits + unrelated_exhibits,
        ),
    )
    assert to_sorted_tuples(
        lines_df.filter("kind = 'segment'"), "name", "year", "revenue"
    ) == [
        ("Boats", 2022, 300_000),
        ("Power Tools", 2022, 1_100_000),
        ("Power Tools", 2023, 1_200_000),
    ]
    assert to_sorted_tuples(lines_df.filter("is_total"), "kind", "year", "adds_up") == [
        ("geographic", 2022, False),
        ("geographic", 2023, True),
    ]


def test_most_exhibit_tables_reconcile_with_reported_revenue(spark, sample_dir):
    lines_df = exhibit_revenue(spark, sample_dir)
    assert lines_df.filter("is_total").selectExpr("avg(int(adds_up))").first()[0] > 0.9

    # A year's revenue facts include comparatives and Q4 values, and some tables in the sample data are inaccurate.
    revenue_df = (
        Extraction(Archive(spark, sample_dir))
        .facts(["revenue"])
        .filter("fiscal_period = 'FY'")
    )
    totals_df = sum_disclosures(lines_df.filter("NOT is_total"), apply_scale=True)
    joined_df = totals_df.join(
        revenue_df.withColumnRenamed("fiscal_year", "year"), ["cik", "year"]
    )
    within_tolerance = F.expr(
        "bool_or(abs(disclosed_total - value) <= 0.03 * value) AS agrees"
    )
    results = to_sorted_tuples(
        joined_df.groupBy("filing_url", "kind", "year", "scale").agg(within_tolerance),
        "scale",
        "agrees",
    )
    for scale in (1000, 10**6, 10**9):
        outcomes = [outcome for row_scale, outcome in results if row_scale == scale]
        assert sum(outcomes) > 0.6 * len(outcomes) > 10


def test_table_parsing_runs_in_single_pass_without_shuffle(spark, sample_dir, capsys):
    report_table_units(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and len(
        re.findall("FileScan", plan)
    ) == 2 >= plan.count("ArrowEvalPython")


def test_large_spans_and_deep_nesting_are_parsed_in_linear_time():
    start_time = time.process_time()
    ((_, cells),) = parse_html_tables(
        "<table>" + "<tr><td rowspan=1000 colspan=1000>x</td></tr>" * 3000
    )
    assert [cell[1] for cell in cells[998:1002]] == [998_000, 999_000, 0, 1000]
    assert len(parse_html_tables("<table><tr><td>x</b>" * 100_000)) == 100_000
    assert time.process_time() - start_time < 30
