import csv
from pathlib import Path

import pytest

from filinglake.plans import batch
from filinglake.plans.reports import (
    company_disclosure_report,
    company_report,
    process_tickers,
)
from filinglake.sinks.csv import EXPORT_COLUMNS, read_csv, write_csv
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from tests.archives import (
    document,
    entry,
    make_facts_body,
    make_fetch,
    figure,
    filing,
    make_submissions_body,
    to_sorted_tuples,
    write_archive,
    make_annual_figures,
)

SUBMISSIONS_BODY = make_submissions_body(
    *(filing("10-K", f"{year}-03-01", f"1-{year}") for year in (2022, 2024, 2023))
)
FACTS_BODY = make_facts_body(
    *make_annual_figures(2022, assets=9, liabilities=1, equity=1),
    *make_annual_figures(2023, assets=2, liabilities=1, equity=1),
)
REPORT = '<h2>Operating segments</h2><table><tr><td></td><td>2023</td></tr><tr><td>Tools, "big"</td><td>5</table>'

LEDGER = [
    (1, "success", None, 6, 3),
    (2, "success", None, 6, 3),
    (3, "success", None, 6, 3),
    (4, "failed", "unresolved", None, None),
    (5, "failed", "missing_input", None, None),
    (6, "failed", "bad_input", None, None),
    (7, "failed", "no_facts", None, None),
    (8, "success", None, 6, 0),
]
LEDGER_COLUMNS = ("entry_no", "status", "error", "financial_records", "filings_count")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ticker_ciks = [
        ("A", 1),
        ("A/WS", 1),
        ("A", 2),
        (None, 1),
        ("B", 2),
        ("C", 3),
        ("D", 4),
        ("007.É", 5),
    ]
    return write_archive(
        tmp_path_factory.mktemp("batch"),
        company_tickers=[
            entry(i + 1, ticker, cik, 'Acme, "The"\nFirm ')
            for i, (ticker, cik) in enumerate(ticker_ciks)
        ],
        submissions=[make_fetch(cik, SUBMISSIONS_BODY) for cik in (1, 2, 3, 4)]
        + [make_fetch(5, "{}")],
        company_facts=[
            make_fetch(1, FACTS_BODY),
            make_fetch(3, make_facts_body(figure("cash", 2023, None))),
            make_fetch(4, "{}"),
            make_fetch(5, FACTS_BODY),
        ],
        filing_documents=[document(1, "1-2024", REPORT)],
    )


def read_csv_rows(path):
    rows = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def snapshot_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_each_entry_is_written_to_exactly_one_ledger(spark, folder, tmp_path):
    assert (
        to_sorted_tuples(
            batch.batch_ledger(spark, folder, output_dir=str(tmp_path)), *LEDGER_COLUMNS
        )
        == LEDGER
    )
    output = Store(spark, f"{tmp_path}/batch_ledger").latest()
    successes = read_csv_rows(output.path("successes"))
    failures = read_csv_rows(output.path("failures"))
    assert sorted(row["entry_no"] for row in successes) == ["1", "2", "3", "8"]
    assert sorted(row["entry_no"] for row in failures) == ["4", "5", "6", "7"]
    assert {row["company_name"] for row in successes + failures} == {
        'Acme, "The"\nFirm '
    }
    assert to_sorted_tuples(output.read("financial").groupBy("cik").count()) == [
        (1, 6),
        (5, 6),
    ]
    assert to_sorted_tuples(output.read("quarantine"), "cik", "pos", "reason") == [
        (3, 0, "missing_field")
    ]


def test_batch_resumes_after_stopping(spark, folder):
    ledger_df = batch.batch_resume(spark, folder)
    assert to_sorted_tuples(ledger_df, *LEDGER_COLUMNS) == LEDGER
    assert set(to_sorted_tuples(ledger_df, "run_no")) == {(1,), (2,)}


def test_crash_recovery_has_no_data_loss_or_duplicates(
    spark, folder, tmp_path, monkeypatch
):
    def raise_disk_error(*_):
        raise OSError("disk gone")

    archive = Archive(spark, folder)
    store = Store(spark, str(tmp_path))
    assert batch.resume_batch(archive, store, waves=3, stop_after=1) == 1
    initial_mtimes = snapshot_mtimes(tmp_path)
    committed_rows = to_sorted_tuples(store.appended("ledger", batch.LEDGER_SCHEMA))
    assert 0 < len(committed_rows) < len(LEDGER)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch, "write_csv", raise_disk_error)
        batch.resume_batch(archive, store, waves=3)
    assert (
        to_sorted_tuples(store.appended("ledger", batch.LEDGER_SCHEMA))
        == committed_rows
    )

    assert batch.resume_batch(archive, store, waves=3) == 2
    assert (
        to_sorted_tuples(store.appended("ledger", batch.LEDGER_SCHEMA), *LEDGER_COLUMNS)
        == LEDGER
    )
    final_mtimes = snapshot_mtimes(tmp_path)
    assert initial_mtimes.items() <= final_mtimes.items()
    assert batch.resume_batch(archive, store, waves=3) == 0
    assert snapshot_mtimes(tmp_path) == final_mtimes


def test_csv_export_round_trips_and_is_replaced_on_rerun(spark, folder, tmp_path):
    audit_df = batch.company_csv_export(spark, folder, output_dir=str(tmp_path))
    assert to_sorted_tuples(audit_df.filter("ticker != 'A'")) == [
        ("007.É", "filings", "0000000005", 0, None),
        ("007.É", "financial", "0000000005", 6, 15),
        ("007.É", "quality_report", "0000000005", 3, None),
        ("A/WS", "filings", "0000000001", 3, None),
        ("A/WS", "financial", "0000000001", 6, 15),
        ("A/WS", "quality_report", "0000000001", 3, None),
    ]
    store = Store(spark, f"{tmp_path}/company_csv_export")
    (header_only_file,) = Path(store.latest().path("filings")).glob(
        "company=007.*/*.csv"
    )
    assert header_only_file.read_text() == ",".join(EXPORT_COLUMNS["filings"]) + "\n"
    filings = read_csv_rows(store.latest().path("filings/company=A_0000000001"))
    assert [
        (row["cik"], row["filing_date"], row["fiscal_year"]) for row in filings
    ] == [("0000000001", f"{year}-03-01", "") for year in (2024, 2023, 2022)]
    facts = read_csv_rows(store.latest().path("financial/company=A_0000000001"))
    assert [(row["Accession_Number"], row["metric"]) for row in facts] == [
        (f"a-{year}", metric)
        for year in (2023, 2022)
        for metric in ("assets", "liabilities", "equity")
    ]

    batch.company_csv_export(spark, folder, years_back=1, output_dir=str(tmp_path))
    assert len(read_csv_rows(store.latest().path("filings/company=A_0000000001"))) == 1


def test_company_report_matches_batch_results(spark, folder, tmp_path):
    report_df = company_report(
        spark, folder, tickers=["A", "C", "NOPE"], output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(report_df.drop("years_back", "cik", "company_name")) == [
        ("A", "success", 3, 6, 1, 1, 1),
        ("C", "failed", None, None, None, None, None),
        ("NOPE", "unresolved", None, None, None, None, None),
    ]
    store = Store(spark, f"{tmp_path}/company_report")
    assert to_sorted_tuples(store.latest().read("failures"), "ticker", "error") == [
        ("C", "bad_input"),
        ("NOPE", "unresolved"),
    ]
    report_dir = Path(store.latest().path("quality_report/years_back=5"))
    assert [path.name for path in report_dir.iterdir()] == ["company=A_0000000001"]
    assert [
        row["type"] for row in read_csv_rows(report_dir / "company=A_0000000001")
    ] == ["check", "warning", "error"]

    company_report(spark, folder, tickers=["A"], save=False, output_dir=str(tmp_path))
    assert len(store.commits()) == 1


def test_process_tickers_returns_dataframes_for_single_ticker(spark, folder):
    run = process_tickers(Archive(spark, folder), ["A"])
    assert {name: df.count() for name, df in run.tables.items()} == {
        "filings": 3,
        "financial": 6,
        "quality_report": 3,
    }
    assert run.annual_cash.isEmpty()
    assert to_sorted_tuples(run.disclosures, "year", "value") == [(2023, 5)]


def test_disclosure_report_saves_only_non_empty_tables(spark, folder, tmp_path):
    report_df = company_disclosure_report(
        spark, folder, tickers=["A"], years_back=2, output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(report_df) == [("A", 2, 1, 1, 0, 2, 0, 0)]
    output = Store(spark, f"{tmp_path}/company_disclosure_report").latest()
    (row,) = read_csv_rows(output.path("segment/years_back=2/company=A_0000000001"))
    assert (row["name"], float(row["year_2023"])) == ('Tools, "big"', 5)
    assert not list(Path(output.path("geographic")).glob("years_back=*"))


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write an archive with four companies.

    CIK 1 uses an alternate tag in 2023, CIK 2 uses only alternate tags, CIK 3 has invalid alternate-tag records,
    and CIK 4 has no submissions payload.
    """

    def make_sales_figure(year, val, **fields):
        return "SalesRevenueNet", figure("revenue", year, val, **fields)[1]

    two_year_report = REPORT.replace("2023</td>", "2023</td><td>2022</td>").replace(
        "5</table>", "5</td><td>9</table>"
    )
    ticker_ciks = [("A/WS", 1), ("B", 2), ("C", 3), ("D", 4), ("E", None), ("B", 1)]
    return write_archive(
        tmp_path_factory.mktemp("market"),
        company_tickers=[
            entry(i + 1, *ticker_cik) for i, ticker_cik in enumerate(ticker_ciks)
        ],
        submissions=[
            make_fetch(1, SUBMISSIONS_BODY),
            make_fetch(2, SUBMISSIONS_BODY),
            make_fetch(3, SUBMISSIONS_BODY),
            make_fetch(4, "", status=404),
        ],
        company_facts=[
            make_fetch(
                1,
                make_facts_body(
                    figure("revenue", 2022, 7),
                    make_sales_figure(2022, 9),
                    make_sales_figure(2023, 5),
                ),
            ),
            make_fetch(2, make_facts_body(make_sales_figure(2021, 1))),
            make_fetch(
                3,
                make_facts_body(
                    figure("cash", 2022, 7),
                    make_sales_figure(2022, 1),
                    make_sales_figure(2023, None),
                    make_sales_figure(2023, 1, end="x"),
                ),
            ),
            make_fetch(4, FACTS_BODY),
        ],
        filing_documents=[
            document(1, "1-2024", two_year_report),
            document(2, "1-2022", REPORT.replace("2023", "1999")),
            document(3, "1-2024", REPORT),
        ],
    )


def test_full_market_run_writes_all_outputs(spark, market, tmp_path):
    summary_df = batch.full_market_run(spark, market, output_dir=str(tmp_path))
    no_input_errors = (0, None, None, None, None)
    null_counts = (None,) * 8
    assert to_sorted_tuples(summary_df) == [
        (1, "A/WS", 1, "success", None, 2, 3, *no_input_errors, 0, 0, 1, 1, 0, 3, 1, 1),
        (2, "B", 2, "success", None, 1, 3, *no_input_errors, 0, 0, 1, 1, 0, 3, 0, 0),
        (
            3,
            "C",
            3,
            "failed",
            "bad_input",
            None,
            None,
            2,
            "company_facts",
            "SalesRevenueNet",
            1,
            "missing_field",
        )
        + null_counts,
        (
            4,
            "D",
            4,
            "failed",
            "missing_input",
            None,
            None,
            1,
            "submissions",
            None,
            None,
            "not_fetched",
            *null_counts,
        ),
        (
            5,
            "E",
            None,
            "failed",
            "unresolved",
            None,
            None,
            *no_input_errors,
            *null_counts,
        ),
        (6, "B", 2, "success", None, 1, 3, *no_input_errors, 0, 0, 1, 1, 0, 3, 0, 0),
    ]
    output = Store(spark, f"{tmp_path}/full_market_run").latest()
    assert [
        len(read_csv_rows(output.path(name))) for name in ("successes", "failures")
    ] == [3, 3]
    assert [
        len(read_csv_rows(output.path(f"{name}/company=A%2FWS_0000000001")))
        for name in EXPORT_COLUMNS
    ] == [3, 2, 1]
    assert [
        output.read(name).count()
        for name in ("quarantine", "findings", "missing_reports")
    ] == [3, 2, 6]
    for company, expected in [
        ("A%2FWS_0000000001", {"year_2022": 9, "year_2023": 5}),
        ("B_0000000002", {"year_1999": 5}),
    ]:
        (row,) = read_csv_rows(output.path(f"segment/company={company}"))
        assert {
            name: float(value)
            for name, value in row.items()
            if name.startswith("year_")
        } == expected
    assert (
        len(list(Path(output.path("segment")).iterdir())) == 2
        and not Path(output.path("geographic")).exists()
    )


def test_batch_ledger_supports_alternate_tags_and_csv_export(spark, market, tmp_path):
    ledger_df = batch.batch_ledger(
        spark, market, alternate_tags=True, company_csv=True, output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(ledger_df.filter("status = 'success'"), "entry_no") == [
        (1,),
        (2,),
        (6,),
    ]
    output = Store(spark, f"{tmp_path}/batch_ledger").latest()
    (fact,) = read_csv_rows(output.path("financial/company=B_0000000002"))
    assert fact["metric_name"] == "SalesRevenueNet"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        'a""b',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#a",
        "007",
        "控股",
        "null",
    ]
    df = spark.createDataFrame(
        [(text, number) for number, text in enumerate(texts)], "text string, number int"
    )
    write_csv(df, f"{tmp_path}/texts")
    assert to_sorted_tuples(
        read_csv(spark, f"{tmp_path}/texts", dict(df.dtypes))
    ) == to_sorted_tuples(df)


def test_company_report_writes_one_file_per_dataset(spark, folder, tmp_path):
    company_report(
        spark, folder, tickers=["A/WS"], years_back=3, output_dir=str(tmp_path)
    )
    report_dir = Path(Store(spark, f"{tmp_path}/company_report").latest().folder)
    assert sorted(
        str(path.relative_to(report_dir)) for path in report_dir.glob("*/*/*/*")
    ) == [
        f"{dataset}/years_back=3/company=A%2FWS_0000000001/part-00000.csv"
        for dataset in EXPORT_COLUMNS
    ]
