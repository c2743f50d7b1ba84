"""Read a landing folder, where a downloader writes one file per payload or document::

    company_tickers.json
    registry/2023-12-31/17.json                                 registry snapshots, by date and file id
    submissions/CIK0000001234.json
    companyfacts/CIK0000001234.json
    documents/1234/900000001221000024/report.htm
    manifest/worker-3.txt                                       optional: completed files, one path per line

Executors list the files and read each one in full as UTF-8, regardless of name or size. A file's CIK is parsed
from its path. The small file metadata rows are repartitioned by CIK range before any file is read, so the
bodies can be written in the order defined by ``filinglake.layout`` without being shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.functions.dates import parse_date
from filinglake.functions.identifiers import normalize_cik
from filinglake.layout import (
    PARTITION_COLUMN,
    CikRange,
    TableLayout,
    repartition_by_cik_range,
)
from filinglake.scaling.joins import union_all
from filinglake.scratch import materialize
from filinglake.sources.storage_report import list_reported_files

CURRENT_REGISTRY = "company_tickers.json"
MANIFEST = "manifest"

DOCUMENT_PATH = r"(?s)\Adocuments/(-?[0-9]+)/([^/]+)/(.+)\z"
REGISTRY_PATH = r"\Aregistry/([^/]+)/(-?[0-9]+)\.json\z"
# Maps each raw table to its landing subfolder and a path regex whose first group captures the CIK.
COMPANY_FILES = {
    "submissions": ("submissions", r"\Asubmissions/CIK(-?[0-9]+)\.json\z"),
    "company_facts": ("companyfacts", r"\Acompanyfacts/CIK(-?[0-9]+)\.json\z"),
    "filing_documents": ("documents", DOCUMENT_PATH),
}
LOADED_NAMES = (CURRENT_REGISTRY, *(folder for folder, _ in COMPANY_FILES.values()))


@dataclass(frozen=True)
class Landing:
    """A landing folder and a point-in-time listing of its files (``listed``). Missing files have a null size."""

    folder: str
    listed: DataFrame
    layout: TableLayout = TableLayout()

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, names: Sequence[str] = LOADED_NAMES
    ) -> Self:
        """Recursively list the top-level files and subfolders of ``folder`` given by ``names``."""
        paths = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(names))).alias("path")
        )
        return cls(
            folder, task_files.list_files(paths, folder).filter("size IS NOT NULL")
        )

    @classmethod
    def from_manifest(cls, spark: SparkSession, folder: str) -> Self:
        """Build the listing from the manifest, without listing any payload folder.

        Spark splits the manifest like any text file, so on any storage backend each task handles only its own split.
        """
        return cls(folder, task_files.list_files(read_manifest(spark, folder), folder))

    @classmethod
    def from_storage_report(
        cls, report: DataFrame, folder: str, key_prefix: str = ""
    ) -> Self:
        """Build the listing from a storage inventory report, where ``key_prefix`` corresponds to ``folder``.

        Only files without a size in the report are looked up in storage.
        """
        listing = materialize(
            list_reported_files(report, key_prefix).filter(_is_loadable_path())
        )
        unsized_files = listing.filter("size IS NULL")
        if not unsized_files.isEmpty():
            sized_files = listing.filter("size IS NOT NULL")
            resolved_files = task_files.list_files(unsized_files, folder).join(
                sized_files, "path", "left_anti"
            )
            listing = union_all([sized_files, materialize(resolved_files)])
        return cls(folder, listing)

    @classmethod
    def of_companies(cls, companies: DataFrame, folder: str) -> Self:
        """Look up each ``cik``'s payloads by file name, and list only those companies' document folders."""
        payload_paths = (
            F.format_string(f"{subfolder}/CIK%s.json", cik_variant)
            for subfolder in ("submissions", "companyfacts")
            for cik_variant in (normalize_cik("cik"), F.col("cik"))
        )
        candidate_paths = F.array(
            *payload_paths, F.format_string("documents/%s", "cik")
        )
        paths = companies.filter("cik IS NOT NULL").select(
            F.explode(candidate_paths).alias("path")
        )
        return cls(
            folder, task_files.list_files(paths, folder).filter("size IS NOT NULL")
        )

    def without(self, fetches: DataFrame) -> Self:
        """Exclude files that are unchanged since they were loaded into ``fetches``, without opening any file."""
        loaded = fetches.select("fetch_id")
        return replace(
            self,
            listed=materialize(
                self.listed.join(loaded, _fetch_id() == loaded.fetch_id, "left_anti")
            ),
        )

    @cached_property
    def ranges(self) -> dict[str, list[CikRange]]:
        """The CIK ranges used to partition each raw table's files for reading."""
        read_costs = (
            self._company_files(table).select(
                F.lit(table).alias("table_name"), "cik", task_files.estimate_read_cost()
            )
            for table in COMPANY_FILES
        )
        return self.layout.divide(union_all(read_costs))

    def scan_current_registry(self) -> DataFrame:
        """Read the ``path`` and ``body`` of the current registry, if present."""
        files = self._present.filter(F.col("path") == CURRENT_REGISTRY).repartition(1)
        return task_files.read_texts(files, self.folder).select("path", "body")

    def scan_company_registry(self) -> DataFrame:
        """Read past registry snapshots with the ``registry_files`` table schema. Misnamed files get null ids."""
        files = task_files.repartition_files_by_size(
            self._present.filter(F.col("path").startswith("registry/"))
        )
        return task_files.read_texts(files, self.folder).select(
            _extract_path_group(REGISTRY_PATH, 2).try_cast("bigint").alias("file_id"),
            parse_date(_extract_path_group(REGISTRY_PATH, 1)).alias("snapshot_date"),
            "body",
            "path",
        )

    def scan_submissions(self) -> DataFrame:
        """Read the filing lists with the ``submissions`` table schema."""
        return self._as_fetches("submissions")

    def scan_company_facts(self) -> DataFrame:
        """Read the reported facts with the ``company_facts`` table schema."""
        return self._as_fetches("company_facts")

    def scan_filing_documents(self) -> DataFrame:
        """Read the documents with the ``filing_documents`` table schema."""
        return add_document_key_columns(
            self._as_fetches("filing_documents")
        ).withColumnRenamed("body", "html")

    def company_paths(self) -> DataFrame:
        """Return the ``path`` of each file read by the payload and document scans."""
        return union_all(
            self._company_files(table).select("path") for table in COMPANY_FILES
        )

    def left_out(self) -> DataFrame:
        """Return the ``path`` and ``reason`` for each skipped file: it is missing, or its path has no valid CIK."""
        misnamed_conditions = (
            F.col("path").startswith(f"{folder}/") & _extract_cik(pattern).isNull()
            for folder, pattern in COMPANY_FILES.values()
        )
        reason = F.when(F.col("size").isNull(), "missing").when(
            F.greatest(*misnamed_conditions), "misnamed"
        )
        return self.listed.select("path", reason.alias("reason")).filter(
            "reason IS NOT NULL"
        )

    @property
    def _present(self) -> DataFrame:
        return self.listed.filter("size IS NOT NULL")

    def _company_files(self, table: str) -> DataFrame:
        return filter_company_files(self._present, table)

    def _as_fetches(self, table: str) -> DataFrame:
        partitioned_files = repartition_by_cik_range(
            self._company_files(table), self.ranges[table], "path"
        )
        return task_files.read_texts(partitioned_files, self.folder).select(
            _fetch_id().alias("fetch_id"),
            "cik",
            F.col("modified_at").alias("fetched_at"),
            F.lit(200).alias("http_status"),
            "body",
            "path",
            PARTITION_COLUMN,
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loadable ``path`` in the manifest, including duplicates."""
    lines = spark.read.text(f"{folder}/{MANIFEST}", recursiveFileLookup=True)
    paths = lines.select(F.regexp_replace("value", r"\A\./", "").alias("path"))
    return paths.filter(_is_loadable_path())


def filter_company_files(listing: DataFrame, table: str) -> DataFrame:
    """Filter ``listing`` to the files of one raw table, adding the ``cik`` parsed from each path."""
    return listing.withColumn("cik", _extract_cik(COMPANY_FILES[table][1])).filter(
        "cik IS NOT NULL"
    )


def add_document_key_columns(listing: DataFrame) -> DataFrame:
    """Add ``accession_folder`` and ``document_name``, parsed from each path. Both are empty for payload files."""
    key_columns = {
        "accession_folder": _extract_path_group(DOCUMENT_PATH, 2),
        "document_name": _extract_path_group(DOCUMENT_PATH, 3),
    }
    return listing.withColumns(key_columns)


def _is_loadable_path() -> Column:
    return F.substring_index("path", "/", 1).isin(*LOADED_NAMES)


def _fetch_id() -> Column:
    """Hash the path and modification time, so ids are stable across reloads and separate loads can be combined."""
    return F.xxhash64("path", "modified_at")


def _extract_cik(pattern: str) -> Column:
    return _extract_path_group(pattern, 1).try_cast("bigint")


def _extract_path_group(pattern: str, group: int) -> Column:
    return F.regexp_extract("path", pattern, group)
