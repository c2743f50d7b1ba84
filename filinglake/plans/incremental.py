"""Persistent tables that are updated incrementally in batches.

A scheduler calls the store classes with each new batch. Batches may arrive out of order or be replayed, and
an interrupted batch leaves the table unchanged. The job functions run the stores over an entire archive.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.functions.dates import utc_date
from filinglake.operators import merges
from filinglake.operators.checks import build_company_years
from filinglake.operators.facts import screen_facts
from filinglake.operators.feed import filter_invalid_records, filter_standard_records
from filinglake.operators.filings import classify_filings
from filinglake.operators.findings import build_quality_report
from filinglake.operators.payload_changes import (
    diff_payloads,
    count_changes,
    pair_consecutive_fetches,
    find_repeated_fetches,
)
from filinglake.operators.screening import accepted
from filinglake.plans.extraction import Extraction
from filinglake.scaling.ranking import balanced_range_predicates
from filinglake.scratch import cached, materialize
from filinglake.sinks.store import Store, publish
from filinglake.sinks.tables import FEW_LATER_ROWS, KeyedTable, load
from filinglake.sources.archive import Archive
from filinglake.sources.dictionary import MetricDictionary
from filinglake.sources.fetches import parse_fetches, filter_successful_fetches
from filinglake.sources.payloads import (
    parse_all_facts,
    parse_metric_facts,
    parse_submissions,
)

# Approximate size of a payload record that contains only the fields required by the fact store.
MIN_RECORD_BYTES = 80


class FilingIndexStore:
    """Cumulative index of periodic reports, including those no longer in the recent filing lists."""

    def __init__(self, store: Store):
        self._table = KeyedTable(
            store,
            "filings",
            merges.FILING_STORE_SCHEMA,
            merges.FILING_KEY,
            merges.FILING_DISTRIBUTION_KEY,
            merges.FILING_PERIOD_EXPR,
        )
        self._applied = KeyedTable(
            store, "applied_fetches", "fetch_id bigint, cik bigint", ["fetch_id"]
        )

    def apply(self, submissions: DataFrame) -> None:
        """Upsert a batch of fetches. Applied fetch IDs are saved in the same commit, so replays are idempotent."""
        applied_fetches = self._applied.read(near=submissions)
        with cached(
            filter_successful_fetches(submissions)
            .select("fetch_id", "cik")
            .join(applied_fetches, "fetch_id", "left_anti")
        ) as new_fetches:
            if new_fetches.isEmpty():
                return
            filings = accepted(
                classify_filings(
                    parse_fetches(submissions, parse_submissions, new_fetches),
                    years_back=None,
                )
            )
            with cached(filings):
                merged = merges.merge_filings(
                    self._table.read(near=filings), filings, new_fetches
                )
                load({self._table: merged, self._applied: new_fetches})

    def read(self) -> DataFrame:
        """Return the filing index."""
        return self._table.read().drop("last_fetch_id")


class FactStore:
    """Reported facts from all taxonomies, bootstrapped from the payloads and then upserted from the feed."""

    def __init__(self, store: Store):
        self._table = KeyedTable(
            store,
            "facts",
            merges.FACT_STORE_SCHEMA,
            merges.FACT_KEY,
            merges.FACT_DISTRIBUTION_KEY,
            merges.FACT_PERIOD_EXPR,
        )
        self._in_bulk = replace(self._table, dealt=True)

    def start(self, archive: Archive) -> None:
        """Bootstrap the store from each company's current payload, unless it already has a commit."""
        if not self._table.store.commits():
            (total_bytes,) = (
                filter_successful_fetches(archive.table("company_facts"))
                .selectExpr("sum(octet_length(body))")
                .first()
            )
            payloads = Extraction(archive).payloads("company_facts", parse_all_facts)
            self._in_bulk.upsert(
                merges.build_base_facts(
                    payloads, (total_bytes or 0) // MIN_RECORD_BYTES
                )
            )

    def apply(self, feed: DataFrame) -> None:
        """Merge a feed batch and write its invalid records to ``quarantine`` in the same commit.

        A batch usually writes only the changed facts. A large batch that touches most facts in the affected partitions
        rewrites those partitions, since every later read would otherwise have to shuffle both versions to find the latest.
        """
        stored_facts, stored_count = self._table.read_counted(near=feed)
        feed_count = feed.count()
        rewrite_partitions = feed_count > max(
            FEW_LATER_ROWS, stored_count // 2
        ) and merges.merge_shuffles_most_facts(stored_facts, feed, stored_count)
        merged = merges.merge_facts(
            stored_facts, feed, stored_count + feed_count, rewrite_partitions
        )
        load(
            {self._in_bulk if rewrite_partitions else self._table: merged},
            whole=rewrite_partitions,
            quarantine=filter_invalid_records(feed),
        )

    def read(self) -> DataFrame:
        """Return the facts, each with the ``action`` applied by the feed."""
        return self._table.read().drop("base_val", "record_id")


class ValueHistoryStore:
    """Value history of each standard fact, with the date range in which each published value was current."""

    def __init__(self, store: Store, dictionary: MetricDictionary):
        self._table = KeyedTable(
            store,
            "history",
            merges.HISTORY_STORE_SCHEMA,
            merges.HISTORY_KEY,
            merges.HISTORY_DISTRIBUTION_KEY,
            merges.HISTORY_PERIOD_EXPR,
        )
        self._dictionary = dictionary

    def apply(self, feed: DataFrame) -> None:
        """Merge a feed batch. Late-arriving records correct the existing validity intervals."""
        records = filter_standard_records(feed, self._dictionary)
        self._table.upsert(
            merges.merge_history(self._table.read(near=records), records)
        )

    def read(self) -> DataFrame:
        """Return the validity interval of each value."""
        return merges.build_value_intervals(self._table.read())


class QualityReportStore:
    """Per-company quality reports, each built from the company's current facts payload."""

    def __init__(
        self,
        store: Store,
        dictionary: MetricDictionary,
        as_of: date = AS_OF,
        years_back: int = LOOKBACK_YEARS,
    ):
        self._table = KeyedTable(store, "reports", merges.REPORT_STORE_SCHEMA, ["cik"])
        self._parse = partial(parse_metric_facts, dictionary=dictionary.preferred())
        self._screen = partial(
            screen_facts,
            dictionary=dictionary.preferred(),
            as_of=as_of,
            years_back=years_back,
        )

    def apply(self, company_facts: DataFrame, run_no: int) -> None:
        """Recompute reports only for companies whose current fetch is superseded by this batch."""
        with cached(
            merges.find_stale_reports(
                self._table.read(near=company_facts), company_facts
            )
        ) as stale_reports:
            if stale_reports.isEmpty():
                return
            facts = accepted(
                self._screen(parse_fetches(company_facts, self._parse, stale_reports))
            )
            with cached(build_company_years(facts)) as company_years:
                self._table.upsert(
                    merges.build_report_store_rows(
                        stale_reports, build_quality_report(company_years), run_no
                    )
                )

    def read(self) -> DataFrame:
        """Return the findings, each with its source fetch ID and the run that wrote it."""
        return self._table.read().selectExpr(
            "cik", "inline(findings)", "fetch_id", "run_no"
        )


def filing_index_upsert(
    spark: SparkSession, data_dir: str, *, loads: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Build a cumulative filing index from all fetches in batches, retaining filings that are no longer listed.

    A final batch replays the full table to pick up fetches that landed during the run. Applied fetches are skipped.
    """
    submissions = Archive(spark, data_dir).table("submissions")
    index_store = FilingIndexStore(
        Store.for_job(spark, output_dir, "filing_index_upsert")
    )
    for batch_filter in balanced_range_predicates(submissions, "fetched_at", loads):
        index_store.apply(submissions.filter(batch_filter))
    index_store.apply(Archive(spark, data_dir).table("submissions"))
    return index_store.read()


def fact_store_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap a store of all reported facts from the company payloads, then merge the fact feed into it."""
    archive = Archive(spark, data_dir)
    fact_store = FactStore(Store.for_job(spark, output_dir, "fact_store_merge"))
    fact_store.start(archive)
    fact_store.apply(archive.table("fact_feed"))
    return fact_store.read()


def fact_value_history(
    spark: SparkSession, data_dir: str, *, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Maintain the value history of each standard fact, loading the feed in batches by ``received_at``."""
    archive = Archive(spark, data_dir)
    feed = archive.table("fact_feed")
    history_store = ValueHistoryStore(
        Store.for_job(spark, output_dir, "fact_value_history"), archive.dictionary
    )
    for batch_filter in balanced_range_predicates(feed, "received_at", loads):
        history_store.apply(feed.filter(batch_filter))
    return history_store.read()


def quality_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    refresh_from: date = date(2024, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Build the quality report from fetches before ``refresh_from``, then refresh it with the remaining fetches."""
    archive = Archive(spark, data_dir)
    fetches = archive.table("company_facts")
    report_store = QualityReportStore(
        Store.for_job(spark, output_dir, "quality_report_refresh"),
        archive.dictionary,
        as_of,
        years_back,
    )
    is_new = utc_date("fetched_at") >= refresh_from
    report_store.apply(fetches.filter(~is_new), run_no=1)
    report_store.apply(fetches.filter(is_new), run_no=2)
    return report_store.read()


def fact_payload_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count changes to each company's facts between consecutive parseable fetches.

    Writes ``counts``, and ``changes`` with the old and new values of added, removed and changed records.
    """
    fetches = Archive(spark, data_dir).table("company_facts")
    parsed_fetches = parse_fetches(
        fetches, parse_all_facts, find_repeated_fetches(fetches)
    ).filter("payload IS NOT NULL")
    with publish(spark, output_dir, "fact_payload_changes") as output, cached(
        parsed_fetches
    ):
        fetch_pairs = materialize(pair_consecutive_fetches(parsed_fetches))
        with cached(diff_payloads(parsed_fetches, fetch_pairs)) as diffs:
            output.write("changes", diffs.filter("change != 'unchanged'"))
            return output.write("counts", count_changes(fetch_pairs, diffs))
