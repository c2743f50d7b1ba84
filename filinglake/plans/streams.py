"""Streaming jobs. Each processes all available input and then returns its stored result.

Schedule a job with a fixed ``output_dir`` so that each run resumes from its checkpoint and processes only the files
added to the archive's tables since the previous run. Source files are read in place. Stateful jobs accept
``state_partitions``; see :class:`StreamRun`.
"""

from pyspark.sql import DataFrame, SparkSession

from filinglake.defaults import BALANCE_TOLERANCE_PCT
from filinglake.functions.dates import utc_date
from filinglake.operators.feed import classify_records
from filinglake.operators.merges import ACCESSION_YEAR_TEMPLATE
from filinglake.scaling.joins import union_all
from filinglake.scratch import cached, materialize
from filinglake.sinks.store import Store
from filinglake.sinks.tables import DailyLog, KeyedTable
from filinglake.sources.archive import Archive
from filinglake.streaming import batch_merges, live_tables
from filinglake.streaming.runtime import StreamRun


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the fact feed exactly once: validate records, map them to metrics and quarantine invalid ones."""
    run = _create_stream_run(spark, data_dir, output_dir, "stream_fact_ingest")
    classified_df = classify_records(run.read("fact_feed"), run.archive.dictionary)
    classified_df = classified_df.withColumn("received_day", utc_date("received_at"))
    logs = [
        DailyLog(run.store, name, classified_df.schema, "received_day")
        for name in ("loaded", "quarantined")
    ]
    run.for_each_batch(
        classified_df, lambda batch_df: batch_merges.ingest_batch(*logs, batch_df)
    )
    return union_all(log.read() for log in logs).select(
        "record_id", "cik", "tag", "val", "outcome", "metric"
    )


def stream_latest_annual_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest filed annual value per company, year and metric."""
    run = _create_stream_run(
        spark, data_dir, output_dir, "stream_latest_annual_facts", state_partitions
    )
    latest_df = live_tables.get_latest_annual_facts(
        run.read("fact_feed"), run.archive.dictionary
    )
    distribution_cols = ["cik", "fiscal_year"]
    period_expr = "fiscal_year"
    table = KeyedTable(
        run.store,
        "latest",
        latest_df.schema,
        live_tables.ANNUAL_FACT_KEY,
        distribution_cols,
        period_expr,
    )
    run.for_each_batch(latest_df, table.upsert)
    return table.read()


def stream_balance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_pct: float = BALANCE_TOLERANCE_PCT,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each balance sheet as soon as its three totals have arrived, and revalidate after corrections."""
    run = _create_stream_run(
        spark, data_dir, output_dir, "stream_balance_check", state_partitions
    )
    results_df = live_tables.validate_balance_sheets(
        run.read("fact_feed"), run.archive.dictionary, tolerance_pct
    )
    distribution_cols = ["cik", "accn"]
    period_expr = ACCESSION_YEAR_TEMPLATE.format("accn")
    table = KeyedTable(
        run.store,
        "verdicts",
        results_df.schema,
        live_tables.BALANCE_SHEET_KEY,
        distribution_cols,
        period_expr,
    )
    run.for_each_batch(results_df, table.upsert)
    return table.read()


def stream_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_days: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor daily record and filing counts by form, including late arrivals."""
    run = _create_stream_run(spark, data_dir, output_dir, "stream_daily_arrivals")
    table = KeyedTable(
        run.store,
        "counts",
        batch_merges.DAILY_COUNTS_SCHEMA,
        batch_merges.DAILY_KEY,
        ["received_day"],
    )
    arrivals_df = batch_merges.select_record_arrivals(
        run.read("fact_feed"), late_after_days
    )
    log = DailyLog(run.store, "records", arrivals_df.schema, "received_day")
    run.for_each_batch(
        arrivals_df,
        lambda batch_df: batch_merges.update_daily_counts(table, log, batch_df),
    )
    return table.read()


def stream_new_filing_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per new periodic report from a company on the watchlist of requested tickers."""
    run = _create_stream_run(
        spark, data_dir, output_dir, "stream_new_filing_alerts", state_partitions
    )
    watchlist_df = live_tables.build_watchlist(
        run.archive.table("report_requests"), run.archive.table("company_tickers")
    )
    return run.append(
        live_tables.build_new_filing_alerts(
            run.read("submissions"), materialize(watchlist_df)
        ),
        "alerts",
    )


def stream_revenue_extraction(
    spark: SparkSession,
    data_dir: str,
    *,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract revenue from documents as they arrive, replacing earlier results when a document is refetched."""
    run = _create_stream_run(
        spark, data_dir, output_dir, "stream_revenue_extraction", state_partitions
    )
    period_expr = ACCESSION_YEAR_TEMPLATE.format("accession_folder")
    table = KeyedTable(
        run.store,
        "revenue",
        live_tables.REVENUE_LINES_SCHEMA,
        live_tables.TABLE_KEY,
        period=period_expr,
    )

    def upsert_revenue_lines(changed_tables_df: DataFrame) -> None:
        with cached(changed_tables_df):
            table.upsert(live_tables.collect_revenue_lines(changed_tables_df))

    run.for_each_batch(
        live_tables.get_latest_document_tables(run.read("filing_documents")),
        upsert_revenue_lines,
    )
    lines_df = table.read().selectExpr("*", "inline(lines)")
    return lines_df.select(
        *live_tables.TABLE_KEY, "row_pos", "year", "fetch_id", "name", "value"
    )


def stream_document_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    max_wait_hours: int = 168,
    output_dir: str | None = None,
) -> DataFrame:
    """Match annual filings in the feed to their downloaded documents, flagging late or missing documents."""
    run = _create_stream_run(spark, data_dir, output_dir, "stream_document_matching")
    distribution_cols = batch_merges.MATCH_PARTITION_KEY
    period_expr = ACCESSION_YEAR_TEMPLATE.format("accession_folder")
    table = KeyedTable(
        run.store,
        "matches",
        batch_merges.MATCHES_SCHEMA,
        batch_merges.MATCH_KEY,
        distribution_cols,
        period_expr,
    )
    arrivals_df = batch_merges.select_filing_arrivals(
        run.read("fact_feed"), run.read("filing_documents")
    )
    run.for_each_batch(
        arrivals_df,
        lambda batch_df: batch_merges.match_arrivals(table, batch_df, max_wait_hours),
    )
    return table.read().filter("accn IS NOT NULL").drop("accession_folder")


def _create_stream_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_name: str,
    state_partitions: int | None = None,
) -> StreamRun:
    return StreamRun(
        Archive(spark, data_dir),
        Store.for_job(spark, output_dir, job_name),
        state_partitions,
    )
