"""Tests for file ingestion. The files are synthetic, and some are intentionally corrupted."""

import json

from filinglake.plans.batch import batch_totals
from filinglake.plans.incremental import FilingIndexStore
from filinglake.plans.loads import disclosures_reload, landed_files_load, registry_load
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from filinglake.sources.landing import Landing
from tests.archives import (
    day,
    make_facts_body,
    filing,
    make_submissions_body,
    to_sorted_tuples,
    make_annual_figures,
)

REGISTRY_BODY = json.dumps(
    {
        "9": {"cik_str": 1, "ticker": "B", "title": " Bé "},
        "0": {"cik_str": 12345678901},
        "5": {},
    },
    indent=1,
)


def land(landing_dir, files):
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content.encode())
    return str(landing_dir)


def test_loads_landing_directory_into_archive(spark, tmp_path):
    submissions_body = make_submissions_body(
        filing("10-K", "2024-03-01", "1-24"), filing("8-K", "2024-03-01", "2-24")
    )
    facts_body = make_facts_body(*make_annual_figures(2023, assets=1, cash=2, ocf=3))
    files = {
        "company_tickers.json": REGISTRY_BODY,
        "submissions/CIK0000000001.json": submissions_body,
        "submissions/CIK12345678901.json": '{"cik":\n5}',
        "submissions/notes.txt": "{}",
        "companyfacts/CIK0000000001.json": facts_body,
        "companyfacts/CIK0000000002.json": facts_body[:20],
        "companyfacts/CIK0000000003.json": "",
        "documents/1/124/a b%20+.htm.gz": "\U0001f600\r\né",
    }
    inventory_df = landed_files_load(
        spark, land(tmp_path / "land ing", files), output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(inventory_df) == [
        (
            "companyfacts/CIK0000000001.json",
            "companyfacts",
            1,
            len(facts_body),
            True,
            3,
        ),
        ("companyfacts/CIK0000000002.json", "companyfacts", 2, 20, False, None),
        ("documents/1/124/a b%20+.htm.gz", "documents", 1, 4, None, None),
        (
            "submissions/CIK0000000001.json",
            "submissions",
            1,
            len(submissions_body),
            True,
            2,
        ),
        ("submissions/CIK12345678901.json", "submissions", 12345678901, 10, True, 0),
    ]
    output = Store(spark, f"{tmp_path}/landed_files_load").latest()
    assert to_sorted_tuples(output.read("quarantine"), "cik", "reason") == [
        (None, "misnamed"),
        (2, "unreadable"),
        (3, "unreadable"),
    ]
    documents_df = Archive(spark, output.folder).table("filing_documents")
    assert to_sorted_tuples(
        documents_df, "accession_folder", "document_name", "html"
    ) == [("124", "a b%20+.htm.gz", "\U0001f600\r\né")]
    totals_df = batch_totals(spark, output.folder)
    assert to_sorted_tuples(
        totals_df, "entries", "successes", "financial_records", "filings_count"
    ) == [(3, 1, 3, 1)]


def test_loads_documents_with_any_filename_without_driver_side_listing(spark, tmp_path):
    filenames = [".c.htm", "[a]*?.htm", "_b.htm", "a=b#é.htm", "h._COPYING_", "x:y.htm"]
    landing_dir = land(
        tmp_path / "landing", {f"documents/1/_2/{name}": name for name in filenames}
    )
    assert to_sorted_tuples(
        landed_files_load(spark, landing_dir), "path", "characters"
    ) == [(f"documents/1/_2/{name}", len(name)) for name in filenames]
    documents_df = Landing.of(spark, landing_dir, ["documents"]).scan_filing_documents()
    assert not any(landing_dir in path for path in documents_df.inputFiles())


def test_merges_separate_loads_into_one_index(spark, tmp_path):
    index_store = FilingIndexStore(Store(spark, f"{tmp_path}/index"))
    for cik in (1, 2):
        files = {
            f"submissions/CIK{cik}.json": make_submissions_body(
                filing("10-K", "2024-03-01", "a")
            ),
            "company_tickers.json": "{",
        }
        landed_files_load(
            spark, land(tmp_path / str(cik), files), output_dir=str(tmp_path)
        )
        output = Store(spark, f"{tmp_path}/landed_files_load").latest()
        assert to_sorted_tuples(output.read("quarantine"), "path") == [
            ("company_tickers.json",)
        ]
        index_store.apply(Archive(spark, output.folder).table("submissions"))
    assert to_sorted_tuples(index_store.read(), "cik") == [(1,), (2,)]


def test_registry_load_preserves_entry_order_and_quarantines_malformed_files(
    spark, tmp_path
):
    files = {
        "registry/2023-12-31/1.json": REGISTRY_BODY,
        "registry/2023-12-31/2.json": REGISTRY_BODY[:-1],
        "registry/2022-12-31/3.json": "{}",
        "registry/2022-12-31/4.json": "",
    }
    companies_df = registry_load(
        spark, land(tmp_path / "landing", files), output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(companies_df) == [
        (1, 0, day("2023-12-31"), " Bé ", "B", "0000000001"),
        (1, 1, day("2023-12-31"), None, None, "12345678901"),
        (1, 2, day("2023-12-31"), None, None, None),
    ]
    assert to_sorted_tuples(
        Store(spark, f"{tmp_path}/registry_load").latest().read("quarantine"), "file_id"
    ) == [(2,), (4,)]


def test_unions_csv_exports_by_column_name(spark, tmp_path):
    files = {
        "old.csv": 'filing_url,kind,row_pos,name,year_2021,year_2022\nu,segment,1,"a,""b""\nc",1.5,\n',
        "new/part-0.csv": "year_2023,year_2021,name,row_pos,kind,filing_url\r\n3,-4,d,2,geographic,v\r\n",
    }
    assert to_sorted_tuples(disclosures_reload(spark, land(tmp_path, files))) == [
        ("u", "segment", 1, 2021, 'a,"b"\nc', 1.5),
        ("v", "geographic", 2, 2021, "d", -4),
        ("v", "geographic", 2, 2023, "d", 3),
    ]
