import json
from datetime import date

from filinglake.plans.batch import rejected_inputs
from filinglake.plans.filings import (
    amendment_links,
    filing_delays,
    filing_gaps,
    filing_index,
)
from filinglake.plans.registry import issuer_lineage, ticker_history, ticker_resolution
from filinglake.plans.reports import ticker_filing_index
from filinglake.sinks.store import Store
from tests.archives import (
    day,
    entry,
    make_fetch,
    filing,
    make_submissions_body,
    request,
    to_sorted_tuples,
)

SUBMISSIONS_BODY = make_submissions_body(
    filing("10-Q/A", "2020-01-04", "1-20-2"),
    filing("10-K", "2024-02-15", "1-24-2"),
    filing("8-K", "2024-01-10", "1-24-1"),
    filing("10-Q", "2020-01-03", "1-20-1"),
)


def test_index_keeps_recent_periodic_forms_newest_first(spark, archive):
    archive_dir = archive(submissions=[make_fetch(1, SUBMISSIONS_BODY)])
    assert filing_index(spark, archive_dir, ciks=[2]).isEmpty()
    assert to_sorted_tuples(
        filing_index(spark, archive_dir), "seq", "source_pos", "form"
    ) == [(1, 1, "10-K"), (2, 0, "10-Q/A")]
    assert to_sorted_tuples(
        filing_index(spark, archive_dir, as_of=date(2024, 6, 1), years_back=1), "form"
    ) == [("10-K",)]


def test_quarantines_invalid_input_and_keeps_valid_rows(spark, archive, tmp_path):
    # These payloads are intentionally malformed.
    malformed_body = make_submissions_body(
        filing("10-K", "2024-02-30", "a"),
        filing("10-K", "2024-02-01", None),
        filing("10-Q", "2024-5-1", ""),
    )
    submissions = [
        make_fetch(1, malformed_body),
        make_fetch(2, SUBMISSIONS_BODY, at="2024-01-01"),
        make_fetch(2, SUBMISSIONS_BODY[:-1]),
        make_fetch(3, SUBMISSIONS_BODY, status=503),
        make_fetch(4, "{}"),
    ]
    index_df = filing_index(
        spark, archive(submissions=submissions), output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(index_df, "cik", "source_pos") == [(1, 2)]
    quarantine_df = Store(spark, f"{tmp_path}/filing_index").latest().read("quarantine")
    assert to_sorted_tuples(quarantine_df, "cik", "pos", "reason") == [
        (1, 0, "bad_date"),
        (1, 1, "missing_field"),
        (2, None, "unreadable"),
        (3, None, "not_fetched"),
    ]


def test_rejects_bodies_that_are_not_a_single_valid_json_object(spark, archive):
    # These payloads are intentionally malformed.
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "5",
        "[{}]",
        '{}],"closed":true} junk',
        '{}],"other":[',
        '{}],"":[{}',
        "{}{}",
        "{},{}",
        "{} x",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1',
        '{"a": 1,}',
    ]
    valid_bodies = ["{}", ' {"a": "]}"}\n', '{"filings": null}']
    archive_dir = archive(
        submissions=[
            make_fetch(cik, body)
            for cik, body in enumerate(invalid_bodies + valid_bodies)
        ]
    )
    assert to_sorted_tuples(rejected_inputs(spark, archive_dir), "cik") == [
        (cik,) for cik in range(len(invalid_bodies))
    ]


def test_resolves_ticker_to_first_exact_registry_match(spark, archive):
    registry = [
        entry(5, "ACME", 2),
        entry(1, "ACME", 1),
        entry(2, "GONE", None),
        entry(3, "GONE", 3),
        entry(4, None, 4),
    ]
    archive_dir = archive(
        company_tickers=registry,
        report_requests=[request(ticker) for ticker in ("ACME", "acme", "GONE", None)],
    )
    assert to_sorted_tuples(
        ticker_resolution(spark, archive_dir),
        "ticker",
        "status",
        "padded_cik",
        "candidates",
    ) == [
        (None, "unknown", None, 0),
        ("ACME", "resolved", "0000000001", 2),
        ("GONE", "no_cik", None, 1),
        ("acme", "unknown", None, 0),
    ]


def test_reports_unknown_tickers_and_indexes_known_tickers(spark, archive, tmp_path):
    archive_dir = archive(
        company_tickers=[entry(1, "ACME", 1)],
        submissions=[make_fetch(1, SUBMISSIONS_BODY)],
    )
    index_df = ticker_filing_index(
        spark,
        archive_dir,
        tickers=["ACME", "NOPE", "NOPE"],
        years_back=10,
        output_dir=str(tmp_path),
    )
    assert to_sorted_tuples(index_df, "ticker", "seq") == [
        ("ACME", 1),
        ("ACME", 2),
        ("ACME", 3),
    ]
    assert to_sorted_tuples(
        Store(spark, f"{tmp_path}/ticker_filing_index").latest().read("unknown_tickers")
    ) == [("NOPE", "unknown", 2)]


def test_computes_amendment_links_filing_gaps_and_delays(spark, archive):
    body = make_submissions_body(
        filing("10-K/A", "2024-03-31", "same-day", "2023-12-31"),
        filing("10-K/A", "2024-05-01", "no-period"),
        filing("10-K", "2024-04-30", "later", "2023-12-31"),
        filing("10-K", "2024-03-31", "original", "2023-12-31"),
        filing("10-K", "2024-03-30", "earlier", "2023-12-31"),
        filing("10-K", "2023-11-01", "undated"),
    )
    archive_dir = archive(submissions=[make_fetch(1, body)])
    assert to_sorted_tuples(
        amendment_links(spark, archive_dir),
        "accession_number",
        "original_accession",
        "days_after",
    ) == [
        ("no-period", None, None),
        ("same-day", "original", 0),
    ]
    assert to_sorted_tuples(filing_gaps(spark, archive_dir)) == [
        (1, day("2024-04-30"), None, 246)
    ]
    assert to_sorted_tuples(filing_delays(spark, archive_dir)) == [
        ("10-K", 2023, 3, 2, 302 / 3, 91, 121)
    ]


def test_tracks_ticker_history_and_lineage_across_snapshots(spark, archive):
    ticker_ciks_by_year = {
        2020: [("A", 1), ("Z", 9)],
        2021: [("A", 2), ("B", 2)],
        2022: [("A", 1), ("B", 3)],
        2023: [("A", 1), (None, 4)],
    }
    files = [
        {
            "file_id": year,
            "snapshot_date": date(year, 12, 31),
            "body": json.dumps(
                {
                    key: {"ticker": ticker, "cik_str": cik}
                    for key, (ticker, cik) in enumerate(pairs)
                }
            ),
        }
        for year, pairs in ticker_ciks_by_year.items()
    ]
    archive_dir = archive(registry_files=files)
    history_df = ticker_history(spark, archive_dir).filter("padded_cik = '0000000001'")
    assert to_sorted_tuples(
        history_df, "year(valid_from)", "year(valid_to)", "snapshots"
    ) == [(2020, 2021, 1), (2022, None, 2)]
    assert to_sorted_tuples(
        issuer_lineage(spark, archive_dir),
        "int(padded_cik)",
        "int(lineage_id)",
        "companies",
        "tickers",
    ) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
        (9, 9, 1, 1),
    ]
