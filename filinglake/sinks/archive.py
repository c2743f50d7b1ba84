"""Append-only writes to an archive that batch and streaming jobs may be reading concurrently.

Existing data is never modified or deleted. The fetch tables are logs, so they remain valid after a partial
load, and an interrupted load can be completed by rerunning it.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from filinglake import files
from filinglake.layout import LOAD_PREFIX, CikRange, TableLayout
from filinglake.scratch import empty
from filinglake.sources.archive import ALL_SCHEMAS, VERSION_PREFIX, Archive


@dataclass(frozen=True)
class ArchiveWriter:
    """The single writer for an ``archive``, which need not exist yet. Tables must be directories, not single files."""

    archive: Archive
    layout: TableLayout = TableLayout()

    def stored(self, table_name: str) -> DataFrame:
        """Return the table's current contents, or an empty DataFrame if it does not exist yet."""
        return (
            self.archive.table(table_name)
            if self.archive.has(table_name)
            else empty(self.archive.spark, ALL_SCHEMAS[table_name])
        )

    def append(
        self, table_name: str, partitioned_df: DataFrame, cik_ranges: Sequence[CikRange]
    ) -> DataFrame:
        """Append rows assigned to ``cik_ranges`` and read them back. Empty appends to an existing table are skipped."""
        if not cik_ranges and self.archive.has(table_name):
            return empty(self.archive.spark, partitioned_df.schema)
        return self.layout.write(
            partitioned_df,
            cik_ranges,
            f"{self.archive.path(table_name)}/{LOAD_PREFIX}{uuid.uuid4().hex}",
        )

    def replace(self, table_name: str, df: DataFrame) -> None:
        """Write a new version of a small table if its rows changed. A version is one file, so it appears atomically."""
        existing_df = self.stored(table_name)
        table_dir = self.archive.path(table_name)
        df = df.select(*existing_df.columns)
        if (
            not self.archive.has(table_name)
            or not df.exceptAll(existing_df).union(existing_df.exceptAll(df)).isEmpty()
        ):
            num_versions = sum(
                entry.startswith(VERSION_PREFIX)
                for entry in files.list_directory(self.archive.spark, table_dir)
            )
            df.repartition(1).write.parquet(
                f"{table_dir}/{VERSION_PREFIX}{num_versions + 1:06d}"
            )
