"""The streams follow a growing archive whose rows come out of order and twice, and crash on the way."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from filinglake import files
from filinglake.functions.dates import utc_date
from filinglake.operators.feed import classify_records
from filinglake.plans import streams
from filinglake.sinks.store import Store
from filinglake.sinks.tables import DailyLog
from filinglake.sources.archive import Archive
from filinglake.streaming.batch_merges import ingest_batch
from tests.archives import add_rows, document, record, to_sorted_tuples
from tests.expected import assert_same_rows, expected_in
from tests.odd_archive import make_edge_case_tables

TABLES = make_edge_case_tables(seed=1)
STREAMED_TABLES = ("fact_feed", "submissions", "filing_documents")


@pytest.fixture(scope="module")
def expected(odd_dir):
    return expected_in(odd_dir)


@pytest.fixture
def growing(archive):
    """An archive without streamed rows, and a function that delivers one of three overlapping parts of them."""
    folder = archive(
        **{name: rows for name, rows in TABLES.items() if name not in STREAMED_TABLES}
    )

    def deliver(part):
        for name in STREAMED_TABLES:
            shuffled = Random(0).sample(TABLES[name], len(TABLES[name]))
            add_rows(folder, name, shuffled[part::3] + shuffled[:20])

    return folder, deliver


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_fact_ingest,
        streams.stream_latest_annual_facts,
        streams.stream_balance_check,
        streams.stream_daily_arrivals,
        streams.stream_revenue_extraction,
        streams.stream_document_matching,
    ],
)
def test_stream_resumes_without_loss_or_duplicates(
    spark, growing, expected, tmp_path, monkeypatch, job
):
    folder, deliver = growing
    touch = files.touch

    def run():
        return job(spark, folder, output_dir=str(tmp_path))

    def publish_then_crash(*arguments):
        touch(*arguments)
        raise OSError("lost before the checkpoint was written")

    deliver(0)
    assert not run().isEmpty()
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "touch", publish_then_crash)
        run()
    deliver(2)
    assert_same_rows(run().toArrow(), expected.result(job.__name__))


def test_bad_records_are_stored_apart(spark, archive, tmp_path):
    feed = [
        record("cash", 1),
        record("cash", 2, tag="Other"),
        record("cash", 3, unit=None),
        record("cash", 4, end="2030-01-01"),
    ]
    streams.stream_fact_ingest(spark, archive(fact_feed=feed), output_dir=str(tmp_path))
    stored = Store(spark, f"{tmp_path}/stream_fact_ingest").latest()
    assert to_sorted_tuples(stored.read("loaded"), "val", "outcome") == [
        (1, "accepted"),
        (2, "unmapped"),
    ]
    assert to_sorted_tuples(stored.read("quarantined"), "val", "outcome") == [
        (3, "missing_field"),
        (4, "future_period"),
    ]


def test_a_batch_is_read_once_and_adds_only_unseen_records(spark, archive, tmp_path):
    first = record("cash", 1)
    second = record("cash", 2, unit=None)
    no_id = record("cash", 3, record_id=None)
    changed = second | {"unit": "USD"}
    folder = archive(fact_feed=[first, first, second, no_id])
    reads = spark.sparkContext.accumulator(0)

    def counted(value):
        reads.add(1)
        return value

    def ingest(feed):
        classified = classify_records(feed, Archive(spark, folder).dictionary)
        batch = classified.withColumn(
            "received_day", F.udf(counted, "date")(utc_date("received_at"))
        )
        logs = [
            DailyLog(store, name, batch.schema, "received_day")
            for name in ("loaded", "quarantined")
        ]
        ingest_batch(*logs, batch)
        return [to_sorted_tuples(log.read(), "val") for log in logs]

    store = Store(spark, str(tmp_path))
    assert ingest(Archive(spark, folder).table("fact_feed")) == [[(1,), (3,)], [(2,)]]
    assert reads.value == 4
    later = Archive(
        spark, archive(fact_feed=[first, changed, no_id, record("cash", 4)])
    ).table("fact_feed")
    assert ingest(later) == [[(1,), (3,), (3,), (4,)], [(2,)]]
    assert reads.value == 8
    assert ingest(later.limit(0)) == [[(1,), (3,), (3,), (4,)], [(2,)]]


def test_a_stream_copies_nothing_and_sizes_its_state_as_asked(spark, archive, tmp_path):
    folder = archive(fact_feed=[record("cash", 1)])
    for _ in range(2):
        streams.stream_latest_annual_facts(
            spark, folder, state_partitions=3, output_dir=str(tmp_path)
        )
    output = tmp_path / "stream_latest_annual_facts"
    assert [path.parent.parent.name for path in output.rglob("*.parquet")] == ["latest"]
    assert sorted(
        path.name for path in (output / "checkpoint/state/0").glob("[0-9]*")
    ) == ["0", "1", "2"]


def test_a_document_is_late_only_after_the_full_wait(spark, archive):
    arrivals = {
        "1-1": "2024-02-22",
        "1-2": "2024-02-22T00:00:00.000001",
        "1-3": "2020-01-01",
    }
    folder = archive(
        fact_feed=[record("cash", 1, accn=accn) for accn in [*arrivals, "1-4"]],
        filing_documents=[document(1, accn, "x", at) for accn, at in arrivals.items()]
        + [document(1, "1-4", "")],
    )
    statuses = to_sorted_tuples(
        streams.stream_document_matching(spark, folder), "accn", "status"
    )
    assert statuses == [
        ("1-1", "on_time"),
        ("1-2", "late"),
        ("1-3", "on_time"),
        ("1-4", "missing"),
    ]
