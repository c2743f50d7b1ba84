"""Tests for incremental archive refresh. The companies are synthetic, and some files are intentionally corrupt."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.layout import TableLayout
from filinglake.plans.loads import (
    archive_clustering,
    landed_files_load,
    landed_files_refresh,
)
from filinglake.plans.reports import company_report, ticker_filing_index
from filinglake.plans.streams import stream_revenue_extraction
from filinglake.sinks.archive import ArchiveWriter
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from tests.archives import (
    make_facts_body,
    filing,
    make_submissions_body,
    to_sorted_tuples,
    make_annual_figures,
)
from tests.test_layout import scan_metrics
from tests.test_loads import land


def registry(**cik_by_ticker):
    entries = (
        {"cik_str": cik, "ticker": ticker} for ticker, cik in cik_by_ticker.items()
    )
    return {"company_tickers.json": json.dumps(dict(enumerate(entries)))}


def payloads(cik, *years):
    filings = (filing("10-K", f"{year + 1}-03-01", f"{cik}-{year}") for year in years)
    figures = (
        figure for year in years for figure in make_annual_figures(year, assets=cik)
    )
    return {
        f"submissions/CIK{cik}.json": make_submissions_body(*filings),
        f"companyfacts/CIK{cik}.json": make_facts_body(*figures),
    }


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that writes landing files with their mtime set to ``day`` and refreshes the archive.

    The function returns the change type of each loaded path.
    """

    def run(files, day, archive_dir=f"{tmp_path}/archive", **options):
        landing_dir = land(tmp_path / "landing", files)
        for path in files:
            os.utime(Path(landing_dir, path), (day * 86_400,) * 2)
        loaded_df = landed_files_refresh(
            spark,
            landing_dir,
            archive_dir=archive_dir,
            output_dir=str(tmp_path),
            **options,
        )
        return dict(to_sorted_tuples(loaded_df, "path", "change"))

    return run


@pytest.fixture
def stored(spark, tmp_path):
    return Archive(spark, f"{tmp_path}/archive")


@pytest.fixture
def quarantine(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/landed_files_refresh")
    return lambda: dict(
        to_sorted_tuples(store.latest().read("quarantine"), "path", "reason")
    )


def test_incremental_refresh_produces_same_reports_as_full_load(
    spark, tmp_path, refresh, stored
):
    initial_files = payloads(1, 2021) | payloads(2, 2021)
    assert refresh(registry(A=1, B=2, OLD=2) | initial_files, day=1) == dict.fromkeys(
        initial_files, "added"
    )
    changed_files = payloads(2, 2021, 2022)
    new_files = payloads(3, 2023)
    changes = refresh(registry(A=1, B=2, C=3) | changed_files | new_files, day=2)
    assert changes == dict.fromkeys(changed_files, "replaced") | dict.fromkeys(
        new_files, "added"
    )
    assert to_sorted_tuples(stored.table("submissions"), "cik") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]

    landed_files_load(spark, f"{tmp_path}/landing", output_dir=str(tmp_path))
    for archive_dir in (
        stored.folder,
        Store(spark, f"{tmp_path}/landed_files_load").latest().folder,
    ):
        report_df = company_report(
            spark, archive_dir, tickers=["A", "B", "C", "OLD"], save=False
        )
        assert to_sorted_tuples(
            report_df, "ticker", "filings_count", "financial_records"
        ) == [
            ("A", 1, 1),
            ("B", 2, 2),
            ("C", 1, 1),
            ("OLD", None, None),
        ]


def test_files_with_unchanged_mtime_are_skipped(refresh, stored):
    refresh(registry(A=1) | payloads(1, 2021), day=1)
    paths_before = sorted(Path(stored.folder).rglob("*"))
    assert (
        refresh(dict.fromkeys(payloads(1), "overwritten under the old date"), day=1)
        == {}
    )
    assert sorted(Path(stored.folder).rglob("*")) == paths_before


def test_refresh_preserves_file_pruning_and_clustering_compacts_loads(
    spark, tmp_path, refresh, stored
):
    layout = TableLayout(task_bytes=1 << 20, page_bytes=1 << 16)
    for day, ciks in enumerate(
        [range(200), range(0, 200, 2), range(150, 200)], start=1
    ):
        refresh(
            {f"submissions/CIK{cik}.json": "{}" for cik in ciks}, day, layout=layout
        )
    file_count, row_count = scan_metrics(stored.table("submissions"))
    assert file_count >= 20 and row_count == 350
    assert scan_metrics(stored.only([42]).table("submissions"))[0] == 2

    archive_clustering(spark, stored.folder, output_dir=str(tmp_path))
    clustered_archive = Archive(
        spark, Store(spark, f"{tmp_path}/archive_clustering").latest().folder
    )
    assert scan_metrics(clustered_archive.only([42]).table("submissions"))[0] == 1
    changes = refresh(
        registry(A=42) | payloads(42, 2023), day=4, archive_dir=clustered_archive.folder
    )
    assert changes == {
        "submissions/CIK42.json": "replaced",
        "companyfacts/CIK42.json": "added",
    }
    assert to_sorted_tuples(
        ticker_filing_index(spark, clustered_archive.folder, tickers=["A"]),
        "accession_number",
    ) == [("42-2023",)]
    assert clustered_archive.table("submissions").count() == 351


def test_interrupted_refresh_resumes_without_duplicates(refresh, stored, monkeypatch):
    original_append = ArchiveWriter.append

    def fail_after_submissions(self, name, *args):
        if name != "submissions":
            raise ConnectionError
        return original_append(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ArchiveWriter, "append", fail_after_submissions)
        refresh(registry(A=1) | payloads(1, 2021), day=1)
    assert refresh({}, day=2) == {"companyfacts/CIK1.json": "added"}
    assert [
        stored.table(name).count()
        for name in ("submissions", "company_facts", "company_tickers")
    ] == [1, 1, 1]


def test_uncommitted_registry_version_is_ignored(spark, tmp_path, refresh):
    landed_files_load(
        spark, land(tmp_path / "landing", registry(A=1)), output_dir=str(tmp_path)
    )
    loaded_archive = Archive(
        spark, Store(spark, f"{tmp_path}/landed_files_load").latest().folder
    )
    Path(loaded_archive.path("company_tickers"), "version=000001", "_temporary").mkdir(
        parents=True
    )
    assert to_sorted_tuples(loaded_archive.table("company_tickers"), "ticker") == [
        ("A",)
    ]
    refresh(registry(B=2), day=2, archive_dir=loaded_archive.folder)
    assert to_sorted_tuples(loaded_archive.table("company_tickers")) == [
        (0, 2, "B", None)
    ]


def test_invalid_stale_and_missing_files_do_not_replace_existing_data(
    refresh, stored, quarantine, monkeypatch
):
    refresh(registry(A=1) | payloads(1, 2021), day=5)
    bad_files = {
        "company_tickers.json": '{"0":',
        "submissions/CIK1.json": "{}",
        "submissions/CIK2.json": "",
    }
    assert refresh(bad_files | {"submissions/notes.txt": "x"}, day=4) == {
        "submissions/CIK1.json": "stale"
    }
    assert quarantine() == {
        "company_tickers.json": "unreadable",
        "submissions/CIK2.json": "unreadable",
        "submissions/notes.txt": "misnamed",
    }
    assert to_sorted_tuples(
        ticker_filing_index(stored.spark, stored.folder, tickers=["A"]),
        "accession_number",
    ) == [("1-2021",)]

    with monkeypatch.context() as patch:
        patch.setattr(
            task_files,
            "read_texts",
            lambda files_df, _: files_df.withColumn("body", F.expr("string(NULL)")),
        )
        assert refresh({"companyfacts/CIK1.json": "{}"}, day=6) == {}
    assert (
        quarantine()["companyfacts/CIK1.json"] == "missing"
        and stored.table("company_facts").count() == 1
    )
    assert refresh({}, day=7) == {"companyfacts/CIK1.json": "replaced"}


def test_stream_picks_up_refreshed_documents(spark, tmp_path, refresh, stored):
    html_template = "<div><p>Segment information</p><table><tr><td></td><td>2023</td></tr><tr><td>Tools</td><td>{}</td></tr>"
    for day, amount in [(1, 10), (2, 20)]:
        refresh(
            {"documents/1/124/k.htm": html_template.format(amount) + "</table></div>"},
            day,
        )
        extracted_df = stream_revenue_extraction(
            spark, stored.folder, output_dir=str(tmp_path)
        )
        assert to_sorted_tuples(extracted_df, "name", "value") == [("Tools", amount)]
