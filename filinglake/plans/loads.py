"""Jobs that ingest files into tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake import files
from filinglake.layout import TableLayout, repartition_by_cik_range
from filinglake.operators.backlog import count_pending_files
from filinglake.operators.disclosures import unpivot_revenue_years
from filinglake.operators.registry import (
    resolve_tickers,
    explode_registry,
    summarize_unresolved_tickers,
)
from filinglake.scaling.joins import union_all
from filinglake.scratch import cached, empty, materialize
from filinglake.sinks.archive import ArchiveWriter
from filinglake.sinks.csv import read_csv
from filinglake.sinks.store import Commit, Store, publish
from filinglake.sources.archive import ALL_SCHEMAS, Archive
from filinglake.sources.dictionary import MetricDictionary
from filinglake.sources.fetches import COMPANY_KEY, DOCUMENT_KEY, classify_fetch_changes
from filinglake.sources.landing import (
    CURRENT_REGISTRY,
    MANIFEST,
    Landing,
    filter_company_files,
    add_document_key_columns,
    read_manifest,
)
from filinglake.sources.payloads import REGISTRY_SCHEMA, parse_bodies
from filinglake.sources.storage_report import MINIMAL_REPORT_SCHEMA, list_reported_files

# Per JSON table: the minimal schema needed to count a file's entries, and the count expression.
ENTRY_COUNT_SPECS = {
    "submissions": (
        "struct<filings: struct<recent: struct<form: array<string>>>>",
        "array_size(payload.filings.recent.form)",
    ),
    "company_facts": (
        "struct<facts: struct<`us-gaap`: map<string, struct<units: map<string, array<struct<fy: int>>>>>>>",
        """array_size(flatten(array_compact(flatten(array_compact(
               transform(map_values(payload.facts.`us-gaap`), tag -> map_values(tag.units)))))))""",
    ),
}
# Tables that benefit from clustering by company, mapped to their row ID column and optional body column.
COMPANY_TABLES = {
    "submissions": ("fetch_id", "body"),
    "company_facts": ("fetch_id", "body"),
    "filing_documents": ("fetch_id", "html"),
    "report_exhibits": ("exhibit_id", "html"),
    "fact_feed": ("record_id", None),
}
ROW_OVERHEAD_BYTES = 128
# Target tables for landed files, mapped to the key of the company or document that each file represents.
FETCH_KEYS = {
    "submissions": COMPANY_KEY,
    "company_facts": COMPANY_KEY,
    "filing_documents": DOCUMENT_KEY,
}


def landed_files_load(
    spark: SparkSession,
    landing_dir: str,
    *,
    use_manifest: bool = True,
    registered_only: bool = False,
    storage_report: str | None = None,
    key_prefix: str = "",
    layout: TableLayout = TableLayout(),
    output_dir: str | None = None,
) -> DataFrame:
    """Load landed per-company JSON files and filing documents into raw tables and return the file inventory.

    If the landing directory has a ``manifest``, the files it names are loaded without a directory listing; see
    ``landing_audit``. ``registered_only`` avoids the listing without a manifest: payloads of the companies in the
    registry are looked up by file name in parallel across tasks, and other companies are excluded.

    ``storage_report`` is an alternative to both: the path of an object store's Parquet inventory report, in which
    ``key_prefix`` identifies the landing directory. Files that landed after the report are deferred to the next one.

    The output is an archive that the other jobs can read, partitioned by CIK range. It includes the standard metric
    dictionary and the current registry, if available. Unreadable, misnamed and missing files are listed in
    ``quarantine``. Empty files are loaded normally but excluded from the returned inventory.
    """
    landing, registry = _find_files(
        spark, landing_dir, use_manifest, registered_only, storage_report, key_prefix
    )
    with publish(spark, output_dir, "landed_files_load") as output:
        return _write_archive(replace(landing, layout=layout), registry, output)


def landed_files_refresh(
    spark: SparkSession,
    landing_dir: str,
    *,
    archive_dir: str | None = None,
    use_manifest: bool = True,
    registered_only: bool = False,
    storage_report: str | None = None,
    key_prefix: str = "",
    layout: TableLayout = TableLayout(),
    output_dir: str | None = None,
) -> DataFrame:
    """Append files that are new or modified since the last load to an archive, and return each file's change type.

    File discovery works as in ``landed_files_load``. Except for the registry, a file is read only if its path and
    modification time are not yet in the archive. Earlier fetches are retained even if their source files are deleted,
    and reports on a few tickers still read only the matching CIK ranges. A parseable registry replaces the stored one.

    The archive is ``archive_dir``, or ``archive`` in the job's output directory; the first run creates it. Each run
    publishes its ``inventory`` and ``quarantine``. Interrupted loads and unopened files are retried on the next run.
    """
    store = Store.for_job(spark, output_dir, "landed_files_refresh")
    writer = ArchiveWriter(
        Archive(spark, archive_dir or f"{store.folder}/archive"), layout
    )
    landing, registry = _find_files(
        spark, landing_dir, use_manifest, registered_only, storage_report, key_prefix
    )
    new_files = replace(landing, layout=layout).without(
        union_all(map(writer.stored, FETCH_KEYS))
    )

    inventories = []
    for table, scan in _scan_tables(new_files).items():
        appended = writer.append(table, scan.dropna(), new_files.ranges[table])
        key = FETCH_KEYS[table]
        changes = classify_fetch_changes(
            appended.select("path", "fetch_id", *key), writer.stored(table), key
        )
        inventories.append(
            _describe_files(table, appended).join(
                changes.select("path", "change"), "path"
            )
        )
    if (
        not writer.archive.has("company_tickers")
        or not registry.filter("payload IS NOT NULL").isEmpty()
    ):
        writer.replace("company_tickers", _to_company_tickers(registry))
    if writer.stored("metric_tags").isEmpty():
        writer.replace("metric_tags", MetricDictionary.of().to_table(spark))

    with store.commit() as output:
        inventory = output.write("inventory", union_all(inventories))
        missing_files = (
            new_files.company_paths()
            .join(inventory, "path", "left_anti")
            .withColumn("reason", F.lit("missing"))
        )
        output.write(
            "quarantine",
            union_all(
                [_build_quarantine(new_files, registry, inventory), missing_files]
            ),
        )
    return inventory.filter("characters > 0")


def requested_files_load(
    spark: SparkSession,
    landing_dir: str,
    *,
    tickers: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Load the landed files for the given tickers into a small archive and return the file inventory.

    Reads only the registry and those companies' files, without listing payload directories, so the cost is
    independent of other landed data. Writes the same outputs as ``landed_files_load``, plus ``unknown_tickers``.
    """
    requests = spark.createDataFrame([(ticker,) for ticker in tickers], "ticker string")
    return load_requested_files(requests, landing_dir, output_dir)


def load_requested_files(
    requests: DataFrame, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """``requested_files_load`` for a table of any number of requests, each with a ``ticker``."""
    spark = requests.sparkSession
    registry = _parse_registry(Landing.of(spark, landing_dir, [CURRENT_REGISTRY]))
    request_counts = (
        requests.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(F.count("*").alias("requests"))
    )
    resolved = materialize(
        resolve_tickers(request_counts, _to_company_tickers(registry))
    )
    with publish(spark, output_dir, "requested_files_load") as output:
        output.write("unknown_tickers", summarize_unresolved_tickers(resolved))
        return _write_archive(
            Landing.of_companies(resolved, landing_dir), registry, output
        )


def landing_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconcile a landing directory with its manifest to find files that a manifest-based load would miss.

    Each ``path`` is ``listed`` (in both), ``missing`` (manifest only) or ``unlisted`` (directory only).
    """
    landed_files = Landing.of(spark, landing_dir).listed
    has_manifest = files.exists(spark, f"{landing_dir}/{MANIFEST}")
    manifest_paths = (
        read_manifest(spark, landing_dir)
        if has_manifest
        else empty(spark, "path string")
    )
    status_expr = "CASE WHEN size IS NULL THEN 'missing' WHEN mentions IS NULL THEN 'unlisted' ELSE 'listed' END AS status"
    joined = landed_files.join(
        manifest_paths.groupBy("path").agg(F.count("*").alias("mentions")),
        "path",
        "full",
    )
    return joined.selectExpr(
        "path", "size", "coalesce(mentions, 0) AS mentions", status_expr
    )


def landing_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    storage_report: str | None = None,
    key_prefix: str = "",
    ciks: Sequence[int] | None = None,
) -> DataFrame:
    """Count each company's landed files that are not yet in the archive, to show whether its reports are current.

    Files come from ``storage_report``, as in ``landed_files_load``. It defaults to the archive table of the same name,
    or an empty report if there is none. Neither the landing directory nor any payload body is read.
    """
    archive = Archive(spark, data_dir).only(ciks)
    if storage_report or archive.has("storage_report"):
        report = spark.read.parquet(storage_report or archive.path("storage_report"))
    else:
        report = empty(spark, MINIMAL_REPORT_SCHEMA)
    return measure_backlog(archive, report, key_prefix)


def measure_backlog(
    archive: Archive, report: DataFrame, key_prefix: str = ""
) -> DataFrame:
    """Compute ``landing_backlog`` from a storage report DataFrame."""
    reported_files = materialize(
        list_reported_files(report, key_prefix).filter("size IS NOT NULL")
    )
    backlogs = []
    for table, key in FETCH_KEYS.items():
        landed_files = add_document_key_columns(
            filter_company_files(reported_files, table)
        )
        if archive.company_filter is not None:
            landed_files = landed_files.filter(archive.company_filter)
        pending_counts = count_pending_files(landed_files, archive.table(table), key)
        backlogs.append(pending_counts.select(F.lit(table).alias("table_name"), "*"))
    return union_all(backlogs)


def archive_clustering(
    spark: SparkSession,
    data_dir: str,
    *,
    layout: TableLayout = TableLayout(),
    output_dir: str | None = None,
) -> DataFrame:
    """Copy an archive with its large tables clustered by company, so reports on a few tickers scan less data.

    This is the only job that shuffles payload bodies, and it does so once. Returns ``row_count`` and ``body_bytes``
    per clustered table and company, read back from the copy.
    """
    archive = Archive(spark, data_dir)
    tables = {name: archive.table(name) for name in ALL_SCHEMAS if archive.has(name)}
    row_sizes = _compute_body_sizes(spark, tables).withColumn(
        "size", F.col("body_bytes") + ROW_OVERHEAD_BYTES
    )
    cik_ranges = layout.divide(row_sizes)
    clustered_tables = {}
    with publish(spark, output_dir, "archive_clustering") as output:
        for name, df in tables.items():
            if name in COMPANY_TABLES:
                repartitioned = repartition_by_cik_range(
                    df, cik_ranges[name], COMPANY_TABLES[name][0]
                )
                clustered_tables[name] = layout.write(
                    repartitioned, cik_ranges[name], output.path(f"{name}.parquet")
                )
            else:
                output.write(f"{name}.parquet", df)
    aggregations = (
        F.count("*").alias("row_count"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return (
        _compute_body_sizes(spark, clustered_tables)
        .groupBy("table_name", "cik")
        .agg(*aggregations)
    )


def registry_load(
    spark: SparkSession, landing_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the landed registry files into a table of companies with name, ticker and zero-padded CIK.

    Writes ``companies``, and ``quarantine`` for files that are misnamed or are not a single complete JSON object.
    """
    is_valid = (
        "payload IS NOT NULL AND file_id IS NOT NULL AND snapshot_date IS NOT NULL"
    )
    parsed = parse_bodies(
        Landing.of(spark, landing_dir, ["registry"]).scan_company_registry(),
        REGISTRY_SCHEMA,
    )
    with publish(spark, output_dir, "registry_load") as output, cached(parsed):
        output.write("quarantine", parsed.filter(f"NOT ({is_valid})").drop("payload"))
        entries = explode_registry(parsed.filter(is_valid))
        return output.write(
            "companies",
            entries.select(
                "file_id",
                "source_pos",
                "snapshot_date",
                "company_name",
                "ticker",
                "padded_cik",
            ),
        )


def disclosures_reload(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load wide revenue exports with differing year columns and unpivot them to long format.

    Each file or subdirectory in ``exports_dir`` is one CSV dataset. Year columns are inferred from the headers.
    """
    export_names = [
        name
        for name in files.list_directory(spark, exports_dir)
        if not name.startswith(("_", "."))
    ]
    empty_df = empty(
        spark, "filing_url string, kind string, row_pos string, name string"
    )
    wide_df = union_all(
        [empty_df, *(read_csv(spark, f"{exports_dir}/{name}") for name in export_names)]
    )
    return unpivot_revenue_years(wide_df).selectExpr(
        "filing_url", "kind", "int(row_pos) AS row_pos", "year", "name", "value"
    )


def _find_files(
    spark: SparkSession,
    landing_dir: str,
    use_manifest: bool,
    registered_only: bool,
    storage_report: str | None,
    key_prefix: str,
) -> tuple[Landing, DataFrame]:
    """Return the files to load and the parsed registry."""
    if storage_report and registered_only:
        raise ValueError(
            "Files are found either in a storage report or by the registry, not both."
        )
    if storage_report or registered_only:
        registry = _parse_registry(Landing.of(spark, landing_dir, [CURRENT_REGISTRY]))
        if storage_report:
            return (
                Landing.from_storage_report(
                    spark.read.parquet(storage_report), landing_dir, key_prefix
                ),
                registry,
            )
        return (
            Landing.of_companies(_to_company_tickers(registry), landing_dir),
            registry,
        )
    load_from_manifest = use_manifest and files.exists(
        spark, f"{landing_dir}/{MANIFEST}"
    )
    landing = (
        Landing.from_manifest(spark, landing_dir)
        if load_from_manifest
        else Landing.of(spark, landing_dir)
    )
    return landing, _parse_registry(landing)


def _parse_registry(landing: Landing) -> DataFrame:
    return materialize(parse_bodies(landing.scan_current_registry(), REGISTRY_SCHEMA))


def _write_archive(landing: Landing, registry: DataFrame, output: Commit) -> DataFrame:
    """Write the raw tables, ``inventory`` and ``quarantine``, and return the inventory of non-empty files."""
    output.write("company_tickers.parquet", _to_company_tickers(registry))
    output.write("metric_tags.parquet", MetricDictionary.of().to_table(output.spark))
    inventories = [
        _describe_files(
            table,
            landing.layout.write(
                scan, landing.ranges[table], output.path(f"{table}.parquet")
            ),
        )
        for table, scan in _scan_tables(landing).items()
    ]
    inventory = output.write("inventory", union_all(inventories))
    output.write("quarantine", _build_quarantine(landing, registry, inventory))
    return inventory.filter("characters > 0")


def _scan_tables(landing: Landing) -> dict[str, DataFrame]:
    return {
        "submissions": landing.scan_submissions(),
        "company_facts": landing.scan_company_facts(),
        "filing_documents": landing.scan_filing_documents(),
    }


def _build_quarantine(
    landing: Landing, registry: DataFrame, inventory: DataFrame
) -> DataFrame:
    quarantined = [
        inventory.filter("NOT readable OR characters IS NULL").selectExpr(
            "path", "cik", "'unreadable' AS reason"
        ),
        registry.filter("payload IS NULL").selectExpr("path", "'unreadable' AS reason"),
        landing.left_out(),
    ]
    return union_all(quarantined)


def _compute_body_sizes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return the body size in bytes for each row of the ``tables`` that are clustered by company."""
    size_dfs = [empty(spark, "table_name string, cik bigint, body_bytes bigint")]
    for name, (_, body_col) in COMPANY_TABLES.items():
        if name in tables:
            size_expr = f"coalesce(octet_length({body_col}), 0L)" if body_col else "0L"
            size_dfs.append(
                tables[name].selectExpr(
                    f"'{name}' AS table_name", "cik", f"{size_expr} AS body_bytes"
                )
            )
    return union_all(size_dfs)


def _to_company_tickers(registry: DataFrame) -> DataFrame:
    entries = explode_registry(registry)
    return entries.selectExpr(
        "bigint(source_pos) AS entry_no", "cik", "ticker", "company_name AS title"
    )


def _describe_files(table: str, loaded_df: DataFrame) -> DataFrame:
    base_columns = [
        "path",
        "substring_index(path, '/', 1) AS source",
        "cik",
        "characters",
    ]
    if table not in ENTRY_COUNT_SPECS:
        return loaded_df.withColumn(
            "characters", F.expr("bigint(length(html))")
        ).selectExpr(*base_columns)
    schema, count_expr = ENTRY_COUNT_SPECS[table]
    return parse_bodies(
        loaded_df.withColumn("characters", F.expr("bigint(length(body))")), schema
    ).selectExpr(
        *base_columns,
        "payload IS NOT NULL AS readable",
        f"IF(payload IS NULL, NULL, coalesce({count_expr}, 0L)) AS entries",
    )
