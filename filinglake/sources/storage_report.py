"""Build a folder listing from an object store's Parquet inventory report.

Spark splits the report like any other table, so no task has to list a whole folder. Unlike a manifest, the report
includes each file's size and modification time, which avoids storage requests for files that will not be read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from filinglake.functions.columns import sql_name

# Lowercase column names used in the inventory reports of common object stores. The last three groups are optional.
KEY = ("key", "name")
SIZE_COLUMNS = ("size", "content-length")
MODIFIED_COLUMNS = ("last_modified_date", "updated", "last-modified")
IS_LATEST_COLUMNS = ("is_latest", "iscurrentversion")
IS_DELETED_COLUMNS = ("is_delete_marker", "deleted")
IS_FOLDER_COLUMNS = ("hdi_isfolder",)

MINIMAL_REPORT_SCHEMA = "key string, size bigint, last_modified_date timestamp"
# Matches an empty, "." or ".." segment, or a NUL. These are valid in object keys but not in paths under the folder.
UNSAFE_PATH = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"


def list_reported_files(report: DataFrame, key_prefix: str = "") -> DataFrame:
    """Return one row per file under ``key_prefix``, with its relative ``path``, ``size`` and ``modified_at``.

    A key may appear in several rows because of versioning or multiple daily reports. Deduplication keeps the most
    recently modified row, breaking ties by the latest flag, then the delete marker, then the largest size. Deleted
    files and folder markers are excluded. ``size`` is null if the size or time is unknown or the path is unsafe.
    """
    folder = key_prefix.strip("/")
    prefix = f"{folder}/" if folder else ""
    key = F.col(_require_column(report, KEY))
    version = F.struct(
        _parse_timestamp(report, _require_column(report, MODIFIED_COLUMNS)).alias(
            "modified_at"
        ),
        _parse_flag(report, IS_LATEST_COLUMNS).alias("latest"),
        _parse_flag(report, IS_DELETED_COLUMNS).alias("deleted"),
        F.col(_require_column(report, SIZE_COLUMNS)).try_cast("bigint").alias("size"),
    )
    latest_versions = (
        report.filter(
            key.startswith(prefix)
            & ~key.endswith("/")
            & ~_parse_flag(report, IS_FOLDER_COLUMNS)
        )
        .groupBy(F.substr(key, F.lit(len(prefix) + 1)).alias("path"))
        .agg(F.max(version).alias("last"))
        .select("path", "last.*")
    )
    is_valid = (
        (F.col("size") >= 0)
        & F.col("modified_at").isNotNull()
        & ~F.col("path").rlike(UNSAFE_PATH)
    )
    return latest_versions.filter("NOT deleted").select(
        "path", F.when(is_valid, F.col("size")).alias("size"), "modified_at"
    )


def _find_column(report: DataFrame, candidates: Sequence[str]) -> str | None:
    return next(
        (
            sql_name(column)
            for name in candidates
            for column in report.columns
            if column.lower() == name
        ),
        None,
    )


def _require_column(report: DataFrame, candidates: Sequence[str]) -> str:
    if column := _find_column(report, candidates):
        return column
    raise ValueError(
        f"A storage report needs a column called {' or '.join(candidates)}."
    )


def _parse_flag(report: DataFrame, candidates: Sequence[str]) -> Column:
    column = _find_column(report, candidates)
    return (
        F.col(column).try_cast("boolean").eqNullSafe(True) if column else F.lit(False)
    )


def _parse_timestamp(report: DataFrame, column: str) -> Column:
    """Convert a column to a timestamp, treating integers as epoch milliseconds and ``TIMESTAMP_NTZ`` as UTC."""
    data_type = report.select(column).schema[0].dataType
    if isinstance(data_type, IntegralType):
        return F.timestamp_millis(column)
    if isinstance(data_type, TimestampNTZType):
        return F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp")
    return F.col(column).try_cast("timestamp")
