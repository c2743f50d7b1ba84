"""Append-only output directories with atomic commits.

Every write goes to a new commit directory and becomes visible when its commit marker is created::

    OUTPUT/filing_index/000002-run-5f0c1a9e/filings/part-....parquet
    OUTPUT/filing_index/_commits/000002-run-5f0c1a9e

Readers only see commits that have a marker, so an interrupted job has no effect and all datasets in a commit
become visible together. A rerun supersedes earlier output without deleting it. A store supports only one
writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filinglake import files
from filinglake.scratch import empty, new_scratch_path

log = logging.getLogger(__name__)

NOTES_FILE = "_notes.json"


@dataclass(frozen=True)
class Commit:
    """The datasets written by one run or load. An open commit may update the store's metadata in ``notes``."""

    spark: SparkSession
    folder: str
    notes: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The directory name, made up of the sequence number, the label and a random suffix."""
        return self.folder.rpartition("/")[2]

    @property
    def number(self) -> int:
        """The commit's 1-based sequence number within its store."""
        return int(self.name.partition("-")[0])

    def path(self, dataset: str) -> str:
        """Return the path of a dataset in this commit."""
        return f"{self.folder}/{dataset}"

    def write(
        self, dataset: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet dataset and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.path(dataset))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(dataset))
            .select(*df.columns)
        )

    def read(self, dataset: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet dataset from this commit. An empty partitioned dataset requires a ``schema``."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(dataset))


@dataclass(frozen=True)
class Store:
    """A job's output directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> Self:
        """Return the job's store in ``output_dir``, or a new one in the shared scratch directory if that is unset."""
        return cls(
            spark,
            (
                f"{output_dir}/{job_name}"
                if output_dir
                else new_scratch_path(spark, job_name)
            ),
        )

    def commits(self) -> list[Commit]:
        """List the published commits, oldest first."""
        names = files.list_directory(self.spark, f"{self.folder}/_commits")
        return sorted(
            (Commit(self.spark, f"{self.folder}/{name}") for name in names),
            key=lambda commit: commit.number,
        )

    def latest(self) -> Commit:
        """Return the latest published commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return commits[-1]

    def notes(self) -> dict:
        """Read the JSON metadata that is carried forward from each commit to the next."""
        paths = [commit.path(NOTES_FILE) for commit in self.commits()[-1:]]
        if not paths or not files.exists(self.spark, paths[0]):
            return {}
        return json.loads(files.read_bytes(self.spark, paths[0]))

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Open a commit that is published if the ``with`` block exits without an exception."""
        name = f"{len(self.commits()) + 1:06d}-{label}-{uuid.uuid4().hex[:8]}"
        commit = Commit(self.spark, f"{self.folder}/{name}", self.notes())
        yield commit
        if commit.notes:
            files.write_bytes(
                self.spark, commit.path(NOTES_FILE), json.dumps(commit.notes).encode()
            )
        files.touch(self.spark, f"{self.folder}/_commits/{name}")
        log.info("Published %s/%s", self.folder, name)

    def appended(self, dataset: str, schema: str) -> DataFrame:
        """Read an append-only dataset across all commits. For many commits, see :mod:`filinglake.sinks.tables`."""
        return read_parquet_folders(
            self.spark, schema, [commit.path(dataset) for commit in self.commits()]
        )


def publish(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> AbstractContextManager[Commit]:
    """Open the commit for one run of a job."""
    return Store.for_job(spark, output_dir, job_name).commit()


def read_parquet_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
