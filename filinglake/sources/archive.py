"""Access to the raw tables, which store all downloaded and delivered data unmodified."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake import files
from filinglake.layout import LOAD_PREFIX, is_range_partitioned, prune_partitions
from filinglake.scratch import empty
from filinglake.sources.dictionary import MetricDictionary

FETCH_SCHEMA = (
    "fetch_id bigint, cik bigint, fetched_at timestamp, http_status int, body string"
)

SCHEMAS = {
    "company_tickers": "entry_no bigint, cik bigint, ticker string, title string",
    "registry_files": "file_id bigint, snapshot_date date, body string",
    "report_requests": "request_id bigint, ticker string, years_back int, requested_at timestamp",
    "submissions": FETCH_SCHEMA,
    "company_facts": FETCH_SCHEMA,
    "fact_feed": (
        "record_id bigint, cik bigint, accn string, taxonomy string, tag string, unit string, val decimal(28,6),"
        " start_date date, end_date date, filed date, fy int, fp string, form string, frame string,"
        " received_at timestamp"
    ),
    "filing_documents": (
        "fetch_id bigint, cik bigint, accession_folder string, document_name string, fetched_at timestamp,"
        " http_status int, html string"
    ),
    "table_labels": "label_id bigint, fetch_id bigint, table_pos int, kind string",
    "metric_tags": "tag string, metric string, metric_pos int, priority int",
}
# Optional tables that enrich some results. A missing table is treated as empty.
OPTIONAL_SCHEMAS = {
    "filing_series": "entry_id bigint, cik bigint, accession_folder string, series_id bigint",
    "archived_reports": (
        "report_id bigint, cik bigint, series_id bigint, filing_date date,"
        " lines array<struct<kind: string, name: string, year: int, value: decimal(28,6)>>"
    ),
    "name_synonyms": "name_key string, meaning string",
    "report_exhibits": "exhibit_id bigint, cik bigint, accession_folder string, html string",
}
ALL_SCHEMAS = SCHEMAS | OPTIONAL_SCHEMAS

VERSION_PREFIX = "version="


@dataclass(frozen=True)
class Archive:
    """A directory in which each raw table is a Parquet file or dataset named ``NAME.parquet``.

    Range-partitioned tables (see ``filinglake.layout``) are pruned to the partitions that cover ``ciks``.
    For tables with ``version=N`` directories, only the latest completed version is read.
    """

    spark: SparkSession
    folder: str
    company_filter: Column | None = None
    ciks: Sequence[int] | None = None

    def narrowed(self, company_filter: Column) -> Self:
        """Return a copy that pushes a ``cik`` predicate down to the scan of every table with that column."""
        return replace(self, company_filter=company_filter)

    def only(self, ciks: Sequence[int | str] | None) -> Self:
        """Return a copy filtered to the given CIKs, zero-padded or not, or this archive if ``ciks`` is None."""
        if ciks is None:
            return self
        unique_ciks = sorted({int(cik) for cik in ciks})
        cik_literals = ", ".join(f"{cik}L" for cik in unique_ciks) or "NULL"
        return replace(
            self, company_filter=F.expr(f"cik IN ({cik_literals})"), ciks=unique_ciks
        )

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in the archive."""
        return files.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = ALL_SCHEMAS[name]
        paths = [self.path(name)]
        entries = files.list_directory(self.spark, paths[0])
        if (is_partitioned := is_range_partitioned(entries)) and self.ciks is not None:
            paths = list(self._ranges_held(paths[0], entries))
        elif any(entry.startswith(VERSION_PREFIX) for entry in entries):
            paths = self._last_version(paths[0], entries)
        if not paths:
            return empty(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=is_partitioned
        )
        return (
            df
            if self.company_filter is None or "cik" not in df.columns
            else df.filter(self.company_filter)
        )

    def optional_table(self, name: str) -> DataFrame:
        """Read a table listed in :data:`OPTIONAL_SCHEMAS`, or return an empty DataFrame if it is missing."""
        return (
            self.table(name)
            if self.has(name)
            else empty(self.spark, OPTIONAL_SCHEMAS[name])
        )

    @cached_property
    def dictionary(self) -> MetricDictionary:
        """The archive's metric dictionary."""
        return MetricDictionary.from_table(self.table("metric_tags"))

    def _ranges_held(self, directory: str, entries: Sequence[str]) -> Iterator[str]:
        for name in prune_partitions(entries, self.ciks):
            path = f"{directory}/{name}"
            if name.startswith(LOAD_PREFIX):
                yield from self._ranges_held(
                    path, files.list_directory(self.spark, path)
                )
            else:
                yield path

    def _last_version(self, directory: str, entries: Sequence[str]) -> list[str]:
        """List the files of the latest non-empty version, falling back to the original unversioned files."""
        version_dirs = [
            f"{directory}/{name}"
            for name in reversed(entries)
            if name.startswith(VERSION_PREFIX)
        ]
        for path in [*version_dirs, directory]:
            if data_files := [
                name
                for name in files.list_directory(self.spark, path)
                if name.endswith(".parquet")
            ]:
                return [f"{path}/{name}" for name in data_files]
        return []
