"""Batch jobs that process every company in the registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.ledger import (
    RECORD_COUNT_COLUMNS,
    count_records,
    assign_company_status,
    resolve_registry_entries,
    summarize_ledger,
    with_first_rejection,
    with_row_counts,
)
from filinglake.operators.screening import get_rejected_facts, get_rejected_filings
from filinglake.plans.companies import CompanyRun, save_disclosures
from filinglake.plans.extraction import Extraction
from filinglake.scaling.ranking import balanced_range_predicates
from filinglake.scratch import materialize
from filinglake.sinks.csv import audit_company_tables, export_company_tables, write_csv
from filinglake.sinks.store import Commit, Store, publish
from filinglake.sources.archive import Archive

ENTRY_COLUMNS = ("entry_no", "ticker", "padded_cik", "company_name")
LEDGER_SCHEMA = (
    "entry_no bigint, ticker string, status string, error string,"
    " financial_records bigint, filings_count bigint, run_no int"
)


def batch_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    alternate_tags: bool = False,
    company_csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Process every registry entry and record its status, including the error for each failure.

    Writes the ``filings``, ``financial`` and ``quality_report`` tables for successful companies, the
    ``successes`` and ``failures`` ledgers as CSV, and the rejected inputs that caused the failures as ``quarantine``.
    With ``company_csv``, the three tables are written as per-ticker CSV files instead of Parquet. ``alternate_tags``
    falls back to alternate tags for periods in which a company does not use a metric's preferred tag.
    """
    run = _build_full_registry_run(
        Archive(spark, data_dir), as_of, years_back, alternate_tags
    )
    with publish(spark, output_dir, "batch_ledger") as output:
        _save_run(run, output, company_csv)
    return run.ledger.drop("cik")


def full_market_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the full dataset in one run, with alternate tags and revenue disclosures, and summarise each entry.

    Writes the same outputs as ``batch_ledger`` with per-ticker CSV files. For successful companies it also writes
    ``segment`` and ``geographic`` CSV files, the revenue ``findings`` and ``missing_reports``. Each payload and
    document is parsed once. A failed entry reports its company's first rejected input; missing documents and
    failed checks do not mark a company as failed.
    """
    run = _build_full_registry_run(
        Archive(spark, data_dir), as_of, years_back, alternate_tags=True
    )
    with publish(spark, output_dir, "full_market_run") as output:
        _save_run(run, output, company_csv=True)
        disclosure_tables = save_disclosures(
            run.annual_reports, run.facts, run.successes, output
        )
    report = run.tables["quality_report"]
    tables_to_count = {
        f"{kind}s": report.filter(F.col("type") == kind)
        for kind in ("check", "warning", "error")
    } | disclosure_tables
    entries = run.ledger.select(
        "entry_no", "ticker", "cik", "status", "error", *RECORD_COUNT_COLUMNS
    )
    summary = with_row_counts(
        with_first_rejection(entries, run.rejected), tables_to_count
    )
    return summary.withColumns(
        {
            name: F.when(F.col("status") == "success", F.col(name))
            for name in tables_to_count
        }
    )


def batch_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    waves: int = 2,
    waves_per_run: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the batch in separately committed waves, restarting until no entries are pending.

    Pass the ``output_dir`` and lookback window of an interrupted batch to resume it. Returns
    the persisted ledger, with the ``run_no`` that recorded each entry.
    """
    archive = Archive(spark, data_dir)
    store = Store.for_job(spark, output_dir, f"batch_resume/{as_of}_{years_back}y")
    while resume_batch(archive, store, as_of, years_back, waves, waves_per_run):
        pass
    return store.appended("ledger", LEDGER_SCHEMA)


def resume_batch(
    archive: Archive,
    store: Store,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    waves: int = 1,
    stop_after: int | None = None,
) -> int:
    """Process the entries not yet recorded in ``store`` and return the number of waves processed.

    The full batch is split into ``waves`` CIK ranges, of which this run processes at most ``stop_after``.
    Each wave's output and ledger rows are committed atomically, so partial output is never treated as complete
    and committed output is never rewritten.
    """
    processed = store.appended("ledger", LEDGER_SCHEMA)
    pending = materialize(
        resolve_registry_entries(archive.table("company_tickers")).join(
            processed, "entry_no", "left_anti"
        )
    )
    if pending.isEmpty():
        return 0
    run_no = (processed.agg(F.max("run_no")).first()[0] or 0) + 1
    range_predicates = balanced_range_predicates(
        pending.select("cik").distinct(), "cik", max(waves - len(store.commits()), 1)
    )[:stop_after]
    for wave_index, predicate in enumerate(range_predicates):
        # Unresolved entries have a null CIK and match no range, so assign them to the run's first wave.
        entries = pending.filter(F.coalesce(predicate, F.lit(wave_index == 0)))
        run = CompanyRun(archive.narrowed(predicate), entries, as_of, years_back)
        with store.commit("wave") as output:
            _save_run(run, output)
            output.write("ledger", run.ledger.withColumn("run_no", F.lit(run_no)))
    return len(range_predicates)


def batch_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Count the batch's entries, successes and failures by cause in a single pass, without writing output."""
    entries = resolve_registry_entries(
        Archive(spark, data_dir).table("company_tickers")
    )
    counts = company_record_counts(spark, data_dir, as_of=as_of, years_back=years_back)
    return summarize_ledger(assign_company_status(entries, counts))


def company_record_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Count the facts, filings and rejected inputs of each company that has both submissions and facts payloads."""
    extraction = Extraction(Archive(spark, data_dir), as_of, years_back)
    return count_records(extraction.screened_filings(), extraction.screened_facts())


def company_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    alternate_tags: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each successful ticker's filings, facts and quality report as CSV, and read them back to verify.

    Files are written to ``DATASET/company=TICKER_CIK``. A rerun overwrites the entire previous export.
    """
    run = _build_full_registry_run(
        Archive(spark, data_dir), as_of, years_back, alternate_tags
    )
    with publish(spark, output_dir, "company_csv_export") as output:
        export_company_tables(run.tables, run.successes, output.folder)
    return audit_company_tables(run.successes, output.folder)


def rejected_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """List every company's failed downloads, malformed payloads and invalid records. Writes ``quarantine``."""
    archive = Archive(spark, data_dir)
    extraction = Extraction(archive, as_of, years_back)
    rejected_filings = get_rejected_filings(
        extraction.screened_filings(), archive.table("submissions")
    )
    rejected_facts = get_rejected_facts(
        extraction.screened_facts(), archive.table("company_facts")
    )
    with publish(spark, output_dir, "rejected_inputs") as output:
        return output.write("quarantine", rejected_filings.unionByName(rejected_facts))


def _build_full_registry_run(
    archive: Archive, as_of: date, years_back: int, alternate_tags: bool
) -> CompanyRun:
    entries = materialize(resolve_registry_entries(archive.table("company_tickers")))
    return CompanyRun(
        archive,
        entries,
        as_of,
        years_back,
        alternate_tags=alternate_tags,
        every_company=True,
    )


def _save_run(run: CompanyRun, output: Commit, company_csv: bool = False) -> None:
    """Write the successful companies' tables (a few large files by default), the quarantine table and both ledgers."""
    successes = run.ledger.filter("status = 'success'")
    if company_csv:
        export_company_tables(run.tables, run.successes, output.folder)
    else:
        for dataset, df in run.tables.items():
            output.write(dataset, df.join(successes, "cik", "left_semi"))
    output.write("quarantine", run.rejected)
    write_csv(
        successes.select(*ENTRY_COLUMNS, "status", *RECORD_COUNT_COLUMNS, "cik"),
        output.path("successes"),
    )
    write_csv(
        run.ledger.filter("status = 'failed'").select(*ENTRY_COLUMNS, "error"),
        output.path("failures"),
    )
