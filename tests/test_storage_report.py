"""Tests for file discovery from storage inventory reports. Test data is synthetic and partly malformed on purpose."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.cli import build_parser
from filinglake.plans.loads import (
    landed_files_load,
    landed_files_refresh,
    landing_backlog,
)
from filinglake.plans.reports import ticker_filing_index
from filinglake.session import session_settings
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from filinglake.sources.landing import CURRENT_REGISTRY, Landing
from filinglake.sources.storage_report import list_reported_files
from tests.archives import to_sorted_tuples
from tests.test_listing import EIGHT_TASK_SETTINGS, FILE_COUNT, rows_per_task
from tests.test_loads import land
from tests.test_refresh import payloads, registry

DAY_MS = 86_400_000


def write_report(path, entries):
    """Write a Parquet inventory report from (key, size, epoch day) entries, prefixing each key with ``landing/``."""
    rows = [
        {"key": f"landing/{key}", "size": size, "updated": day and day * DAY_MS}
        for key, size, day in entries
    ]
    pq.write_table(
        pa.Table.from_pylist(rows), path, row_group_size=100, compression="none"
    )
    return str(path)


def make_report_entries(files, day):
    return [(path, len(text.encode()), day) for path, text in files.items()]


@pytest.fixture
def paths_asked(monkeypatch):
    """Return a function that sets an allowlist of paths; a task fails if it looks up any other path in storage."""

    def allow_paths(*allowed_paths):
        def guarded_lookup(batches, uri):
            from filinglake.task_files import look_up_paths

            batches = list(batches)
            if not all(
                path in allowed_paths
                for batch in batches
                for path in batch["path"].to_pylist()
            ):
                raise RuntimeError("A forbidden path was looked up.")
            return look_up_paths(batches, uri)

        monkeypatch.setattr(task_files, "look_up_paths", guarded_lookup)

    return allow_paths


def test_lists_latest_version_of_each_key_under_prefix(spark):
    rows = [
        *[("é/rewritten", 9, 1, False, False), ("é/rewritten", 2, 2, True, False)] * 2,
        *[("é/deleted", 1, 1, False, False), ("é/deleted", None, 2, True, True)],
        *[("é/restored", None, 1, False, True), ("é/restored", 3, 1, True, False)],
        *[
            ("é/unmarked", 0, 1, None, None),
            ("é/timeless", 1, None, True, False),
            ("é/negative", -1, 1, True, False),
        ],
        *[
            (key, 1, 1, True, False)
            for key in (
                "é/a/../b",
                "é//a",
                "é/..a",
                "é/folder/",
                "élan/a",
                "other",
                None,
            )
        ],
    ]
    schema = "key string, size long, last_modified_date long, is_latest boolean, is_delete_marker boolean"
    listing_df = list_reported_files(
        spark.createDataFrame(rows, schema).withColumn("path", F.lit("clash")), "/é/"
    )
    assert dict(to_sorted_tuples(listing_df, "path", "size")) == {
        "rewritten": 2,
        "restored": 3,
        "unmarked": 0,
        "..a": 1,
        **dict.fromkeys(["timeless", "negative", "a/../b", "/a"]),
    }


@pytest.mark.parametrize(
    "columns",
    [
        "'a' AS key, 3 AS size, TIMESTAMP_NTZ'2024-03-10 02:30:00.5' AS last_modified_date",
        "'a' AS name, '3' AS size, '2024-03-10T02:30:00.500Z' AS updated",
        "stack(2, 'a', NULL, 'b', 'true') AS (Name, hdi_isfolder), 3 `Content-Length`, 1710037800500 `Last-Modified`",
    ],
)
def test_normalizes_supported_report_schemas(spark, columns):
    expected_millis = datetime(2024, 3, 10, 2, 30, 0, 500_000, UTC).timestamp() * 1000
    listing_df = list_reported_files(spark.sql(f"SELECT {columns}"))
    assert to_sorted_tuples(listing_df, "path", "size", "unix_millis(modified_at)") == [
        ("a", 3, expected_millis)
    ]


def test_rejects_missing_size_column_and_conflicting_options(spark):
    with pytest.raises(ValueError, match="size or content-length"):
        list_reported_files(spark.sql("SELECT 'a' AS key, 1 AS updated"))
    argv = [
        "landed_files_load",
        "in",
        "--storage-report",
        "report",
        "--registered-only",
    ]
    options = vars(build_parser().parse_args(argv))
    job, landing_dir, _ = map(options.pop, ("job", "folder", "result"))
    with pytest.raises(ValueError, match="not both"):
        job(spark, landing_dir, **options)


def test_listing_is_balanced_across_tasks_without_storage_lookups(
    spark, tmp_path, paths_asked
):
    files = {
        f"{name}/CIK{cik:010d}.json": "{}"
        for name in ("submissions", "companyfacts")
        for cik in range(FILE_COUNT)
    }
    landing_dir = land(tmp_path / "landing", files)
    report_df = spark.read.parquet(
        write_report(tmp_path / "report", make_report_entries(files, 1))
    )
    paths_asked()
    with session_settings(spark, EIGHT_TASK_SETTINGS):
        partition_counts = report_df.groupBy(F.spark_partition_id()).count().collect()
        landing = Landing.from_storage_report(report_df, landing_dir, "landing")
    assert (
        max(count for _, count in partition_counts)
        < FILE_COUNT / 3
        > max(rows_per_task(landing.listed))
    )
    for scan_df in (landing.scan_submissions(), landing.scan_company_facts()):
        assert to_sorted_tuples(scan_df, "cik", "body") == [
            (cik, "{}") for cik in range(FILE_COUNT)
        ]


def test_loads_edge_case_files_and_quarantines_invalid_entries(
    spark, tmp_path, paths_asked
):
    files = {
        "submissions/CIK1.json": "{}",
        "submissions/CIK2.json": "",
        "documents/1/_2/.a b:é.htm": "one",
    }
    null_size_path = "companyfacts/CIK3.json"
    traversal_path = "documents/1/../../../secret.txt"
    deleted_path = "companyfacts/CIK9.json"
    landing_dir = land(
        tmp_path / "landing",
        files
        | {null_size_path: "{}", "submissions/CIK5.json": "{}", "../secret.txt": "x"},
    )
    entries = [
        *make_report_entries(files, 1),
        (null_size_path, None, None),
        (traversal_path, 1, 1),
        (deleted_path, 2, 1),
        ("logs/a", None, None),
    ]
    report_path = write_report(tmp_path / "report", entries)
    paths_asked(CURRENT_REGISTRY, null_size_path, traversal_path)

    loaded_df = landed_files_load(
        spark,
        landing_dir,
        storage_report=report_path,
        key_prefix="landing",
        output_dir=str(tmp_path),
    )
    assert to_sorted_tuples(loaded_df, "cik", "characters") == [(1, 2), (1, 3), (3, 2)]
    latest_commit = Store(spark, f"{tmp_path}/landed_files_load").latest()
    assert to_sorted_tuples(
        Archive(spark, latest_commit.folder).table("submissions"), "cik", "body"
    ) == [(1, "{}"), (2, "")]
    assert dict(
        to_sorted_tuples(latest_commit.read("quarantine"), "path", "reason")
    ) == {
        deleted_path: "unreadable",
        traversal_path: "missing",
        "submissions/CIK2.json": "unreadable",
    }


def test_refresh_loads_exactly_the_backlog(spark, tmp_path, paths_asked):
    initial_files = payloads(1, 2021) | payloads(2, 2021)
    updated_files = payloads(2, 2021, 2022) | {"documents/3/7/k.htm": "né"}
    landing_dir = land(tmp_path / "landing", initial_files | registry(A=1, B=2))
    archive_dir = f"{tmp_path}/archive"
    for path in initial_files:
        os.utime(Path(landing_dir, path), (DAY_MS // 1000,) * 2)
    landed_files_refresh(spark, landing_dir, archive_dir=archive_dir)
    land(tmp_path / "landing", updated_files)
    report_path = write_report(
        tmp_path / "report",
        make_report_entries(initial_files, 1) + make_report_entries(updated_files, 2),
    )
    options = {"storage_report": report_path, "key_prefix": "landing"}
    paths_asked(CURRENT_REGISTRY)

    pending_since = date(1970, 1, 3)
    assert to_sorted_tuples(landing_backlog(spark, archive_dir, **options)) == [
        ("company_facts", 1, 1, 0, 0, 0, None),
        (
            "company_facts",
            2,
            1,
            0,
            1,
            len(updated_files["companyfacts/CIK2.json"]),
            pending_since,
        ),
        ("filing_documents", 3, 1, 1, 0, 3, pending_since),
        ("submissions", 1, 1, 0, 0, 0, None),
        (
            "submissions",
            2,
            1,
            0,
            1,
            len(updated_files["submissions/CIK2.json"]),
            pending_since,
        ),
    ]
    loaded_df = landed_files_refresh(
        spark, landing_dir, archive_dir=archive_dir, **options
    )
    assert to_sorted_tuples(loaded_df, "path") == [
        (path,) for path in sorted(updated_files)
    ]
    backlog_df = landing_backlog(spark, archive_dir, ciks=[2, 3], **options)
    assert to_sorted_tuples(backlog_df, "cik", "waiting_bytes") == [
        (2, 0),
        (2, 0),
        (3, 0),
    ]
    assert to_sorted_tuples(
        ticker_filing_index(spark, archive_dir, tickers=["A", "B"]), "ticker"
    ) == [("A",), ("B",), ("B",)]
