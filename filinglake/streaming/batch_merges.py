"""Micro-batch handlers that use the target table as their state.

Deduplicating by record id in the streaming state store would require a second copy of the feed's keys
that could never expire. A redelivered record keeps its original receipt time, so it can only duplicate a
stored record from the same day, and each batch reads only the days it touches. Every handler is
idempotent, so batches can be replayed safely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.dates import utc_date
from filinglake.functions.identifiers import accession_folder
from filinglake.operators.feed import filter_valid_records
from filinglake.scaling.joins import prefilter, union_all
from filinglake.scratch import cached
from filinglake.sinks.tables import DailyLog, KeyedTable, load
from filinglake.sources.fetches import filter_successful_fetches

DAILY_KEY = ("received_day", "form")
DAILY_COUNTS_SCHEMA = "received_day date, form string, records bigint, filings bigint, late_records bigint"

MATCH_KEY = ("cik", "accession_folder", "accn")
MATCH_PARTITION_KEY = ("cik", "accession_folder")
MATCHES_SCHEMA = "cik bigint, accession_folder string, accn string, facts_at timestamp, document_at timestamp, status string"


def ingest_batch(
    loaded_log: DailyLog, quarantine_log: DailyLog, classified_records: DataFrame
) -> None:
    """Deduplicate a batch and append each new record to the loaded or quarantine log. Input files are read once."""
    is_loadable = F.col("outcome").isin("accepted", "unmapped")
    with cached(classified_records.distinct()) as records:
        days = loaded_log.days_of(records)
        existing_records = union_all(
            log.read_days(days) for log in (loaded_log, quarantine_log)
        )
        with cached(
            records.select("record_id").join(existing_records, "record_id", "left_semi")
        ) as duplicate_ids:
            new_records = (
                records
                if duplicate_ids.isEmpty()
                else records.join(duplicate_ids, "record_id", "left_anti")
            )
            load(
                {
                    loaded_log: new_records.filter(is_loadable),
                    quarantine_log: new_records.filter(~is_loadable),
                }
            )


def select_record_arrivals(feed: DataFrame, late_after_days: int) -> DataFrame:
    """Project the feed to the columns needed for the daily counts."""
    return feed.withColumn("received_day", utc_date("received_at")).selectExpr(
        "record_id",
        "received_day",
        "coalesce(form, 'unknown') AS form",
        "accn",
        f"datediff(received_day, filed) > {late_after_days} AS late",
    )


def update_daily_counts(table: KeyedTable, log: DailyLog, arrivals: DataFrame) -> None:
    """Log a batch from :func:`select_record_arrivals` and recompute exact counts for the affected days."""
    counts = (
        log.read(near=arrivals)
        .unionByName(arrivals)
        .distinct()
        .groupBy(*DAILY_KEY, "accn")
        .agg(F.expr("count(*) AS records"), F.expr("count_if(late) AS late_records"))
        .groupBy(*DAILY_KEY)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(accn) AS filings"),
            F.expr("sum(late_records) AS late_records"),
        )
    )
    load({table: counts, log: arrivals.distinct()})


def select_filing_arrivals(feed: DataFrame, documents: DataFrame) -> DataFrame:
    """Union the arrivals of annual filing facts and valid documents into one stream of keys and timestamps."""
    facts = filter_valid_records(feed).filter("form IN ('10-K', '10-K/A')")
    downloads = filter_successful_fetches(documents).filter("html != ''")
    return union_all(
        [
            facts.select(
                "cik",
                accession_folder("accn").alias("accession_folder"),
                "accn",
                F.expr("received_at AS facts_at"),
            ),
            downloads.selectExpr(
                "cik", "accession_folder", "fetched_at AS document_at"
            ),
        ]
    )


def match_arrivals(table: KeyedTable, arrivals: DataFrame, max_wait_hours: int) -> None:
    """Upsert the ``status`` of the filings affected by a batch from :func:`select_filing_arrivals`.

    A document that arrives before its facts is retained indefinitely in a row with a null ``accn``.
    """
    stored_matches = table.read(near=arrivals).withColumn(
        "stored", F.struct("facts_at", "document_at")
    )
    candidate_matches = prefilter(stored_matches, arrivals, "accession_folder")
    status_expr = f"""CASE WHEN accn IS NULL THEN NULL
                      WHEN document_at IS NULL THEN 'missing'
                      WHEN unix_micros(document_at) - unix_micros(facts_at) > {max_wait_hours} * 3600000000L THEN 'late'
                      ELSE 'on_time' END AS status"""
    table.upsert(
        union_all([arrivals, candidate_matches])
        .groupBy(*MATCH_KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("facts_at", "document_at", "stored"))
        )
        .withColumn(
            "document_at",
            F.expr("min(document_at) OVER (PARTITION BY cik, accession_folder)"),
        )
        .filter("NOT stored <=> struct(facts_at, document_at)")
        .selectExpr(*MATCH_KEY, "facts_at", "document_at", status_expr)
    )
