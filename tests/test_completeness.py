"""Test the source completeness audit on synthetic filings with hand-computed expected results."""

from filinglake.plans.audits import filing_source_audit
from tests.archives import (
    day,
    document,
    make_facts_body,
    make_fetch,
    figure,
    filing,
    make_submissions_body,
    record,
    to_sorted_tuples,
)


def test_filing_status_reports_first_failed_check(spark, archive):
    def make_feed_record(accession, filed="2024-02-15", **fields):
        return record("cash", 1, filed=filed, accn=accession, **fields)

    accessions = [
        "complete",
        "quarter",
        "no-document",
        "not-in-feed",
        "no-facts",
        "complete",
    ]
    filings = [
        filing("10-Q" if accn == "quarter" else "10-K", "2024-02-15", accn)
        for accn in accessions
    ]
    figures = [
        figure("cash", 2023, 1, accn=accn, form="10-Q") for accn in accessions[:4]
    ]
    duplicate_record = make_feed_record("complete", filed="2024-02-14")
    archive_dir = archive(
        submissions=[
            make_fetch(
                1,
                make_submissions_body(
                    *filings, filing("10-Q", "2024-05-01", "facts-stale")
                ),
                "2024-06-01T23:59",
            )
        ],
        company_facts=[
            make_fetch(1, make_facts_body(*figures), "2024-05-01T23:59"),
            make_fetch(1, "{}", "2024-09-01", status=500),
        ],
        fact_feed=[
            *(
                duplicate_record,
                duplicate_record,
                make_feed_record("no-document"),
                make_feed_record("quarter", form="10-Q"),
            ),
            *(
                make_feed_record("unlisted", "2024-05-31"),
                make_feed_record("list-stale", "2024-06-01"),
                make_feed_record("never-fetched", cik=2),
            ),
            *(
                make_feed_record("other-form", form="8-K"),
                make_feed_record("invalid", unit=None),
            ),
            record("cash", 1, end="2019-12-31", filed="2020-01-03", accn="too-old"),
        ],
        filing_documents=[
            document(1, "complete", "text"),
            document(1, "complete", "", name="other.htm"),
            document(1, "no-document", "text", at="2024-03-01"),
            document(1, "no-document", None, at="2024-04-01"),
        ],
    )
    audit_df = filing_source_audit(spark, archive_dir)
    assert dict(to_sorted_tuples(audit_df, "accession_number", "status")) == {
        "complete": "complete",
        "quarter": "complete",
        "no-document": "no_document",
        "not-in-feed": "not_in_feed",
        "no-facts": "no_facts",
        "facts-stale": "facts_stale",
        "unlisted": "unlisted",
        "list-stale": "list_stale",
        "never-fetched": "list_stale",
    }
    assert to_sorted_tuples(audit_df)[0] == (
        1,
        "complete",
        "10-K",
        day("2024-02-14"),
        2,
        1,
        1,
        True,
        "complete",
    )
