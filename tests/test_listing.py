"""Tests for distributed listing of landing directories too large for one task. The files are synthetic."""

import json
import tracemalloc

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.plans.loads import (
    landed_files_load,
    landing_audit,
    requested_files_load,
)
from filinglake.session import session_settings
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from filinglake.sources.landing import Landing, read_manifest
from tests.archives import to_sorted_tuples
from tests.test_loads import land

FILE_COUNT = 1200
EIGHT_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.maxPartitionBytes": "8k",
}


@pytest.fixture(scope="module")
def flat(tmp_path_factory):
    paths = [
        f"{name}/CIK{cik:010d}.json"
        for name in ("submissions", "companyfacts")
        for cik in range(FILE_COUNT)
    ]
    return land(
        tmp_path_factory.mktemp("flat"),
        dict.fromkeys(paths, "{}") | {"manifest/all.txt": "\n".join(paths)},
    )


@pytest.fixture
def folders_listed(monkeypatch):
    """Return a function that makes tasks fail if they list a directory outside the given path prefixes."""

    def restrict_listing(*prefixes):
        def guarded_list_folders(batches, uri):
            from filinglake.task_files import list_folders

            batches = list(batches)
            if not all(
                path.startswith(prefixes)
                for batch in batches
                for path in batch["path"].to_pylist()
            ):
                raise RuntimeError("A forbidden folder was listed.")
            return list_folders(batches, uri)

        monkeypatch.setattr(task_files, "list_folders", guarded_list_folders)

    return restrict_listing


def rows_per_task(stage_df):
    """Return the row count per task of a materialized stage, given that each task wrote one file."""
    return [
        count for _, count in stage_df.groupBy(F.input_file_name()).count().collect()
    ]


@pytest.fixture
def stages(monkeypatch):
    stage_dfs = []
    original_materialize = task_files.materialize
    monkeypatch.setattr(
        task_files,
        "materialize",
        lambda df: stage_dfs.append(original_materialize(df)) or stage_dfs[-1],
    )
    return stage_dfs


def test_distributes_manifest_entries_across_tasks(spark, flat, folders_listed, stages):
    folders_listed()
    with session_settings(spark, EIGHT_TASK_SETTINGS):
        partition_counts = (
            read_manifest(spark, flat).groupBy(F.spark_partition_id()).count().collect()
        )
        landing = Landing.from_manifest(spark, flat)
    (file_status_df,) = stages
    assert (
        max(count for _, count in partition_counts)
        < FILE_COUNT / 3
        > max(rows_per_task(file_status_df))
    )
    for scan_df in (landing.scan_submissions(), landing.scan_company_facts()):
        assert to_sorted_tuples(scan_df, "cik", "body") == [
            (cik, "{}") for cik in range(FILE_COUNT)
        ]


def test_distributes_flat_directory_lookups_across_tasks_without_manifest(
    spark, flat, stages
):
    with session_settings(spark, EIGHT_TASK_SETTINGS):
        listing_df = Landing.of(spark, flat, ["submissions"]).listed
    task_row_counts = [
        count
        for stage_df in stages
        for count in rows_per_task(stage_df.filter("size IS NOT NULL"))
    ]
    assert len(task_row_counts) == 8 and max(task_row_counts) < FILE_COUNT / 4
    assert to_sorted_tuples(
        listing_df, "count(*)", "sum(size)", "count(modified_at)"
    ) == [(FILE_COUNT, 2 * FILE_COUNT, FILE_COUNT)]


def test_streams_directory_listing_with_bounded_memory(flat, monkeypatch):
    def measure_peak_memory(entries_per_batch):
        monkeypatch.setattr(task_files, "ENTRIES_PER_BATCH", entries_per_batch)
        batches = task_files.list_folders(
            [pa.record_batch({"path": ["submissions"]})], f"file://{flat}"
        )
        tracemalloc.start()
        try:
            assert sum(map(len, batches)) == FILE_COUNT
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert min(
        measure_peak_memory(FILE_COUNT), measure_peak_memory(FILE_COUNT)
    ) > 10 * measure_peak_memory(16)


def test_non_local_filesystem_listing_includes_file_sizes(tmp_path, monkeypatch):
    class OtherStorage:
        @staticmethod
        def from_uri(_):
            return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "bucket"

    land(tmp_path, {"bucket/a/one": "1", "bucket/a/b/two": "22"})
    monkeypatch.setattr(fs, "FileSystem", OtherStorage)
    (entries,) = task_files.list_folders(
        [pa.record_batch({"path": ["a", "gone"]})], "other://bucket"
    )
    assert {
        (row["path"], row["size"], row["is_folder"]) for row in entries.to_pylist()
    } == {
        ("a/one", 1, False),
        ("a/b", None, True),
    }


def test_manifest_load_handles_unusual_names_and_empty_or_missing_files(
    spark, tmp_path
):
    files = {
        "submissions/CIK1.json": "{}",
        "submissions/CIK2.json": "",
        "submissions/_x:y.json": "{}",
        "documents/1/_2/.a b:é.htm": "one",
        "documents/3/4/k.htm": "two",
    }
    missing_paths = [
        "companyfacts/CIK9.json",
        "documents/1/../../../secret.txt",
        f"documents/1/{'x' * 300}",
    ]
    manifest_lines = [
        *files,
        *missing_paths,
        "./submissions/CIK1.json",
        "documents/3",
        "",
        "elsewhere/file",
    ]
    unlisted_files = {"submissions/CIK5.json": "{", "../secret.txt": "outside"}
    landing_dir = land(
        tmp_path / "landing",
        files | unlisted_files | {"manifest/2024/a.txt": "\r\n".join(manifest_lines)},
    )

    inventory_df = landed_files_load(spark, landing_dir, output_dir=str(tmp_path))
    assert to_sorted_tuples(inventory_df, "cik", "characters") == [
        (1, 2),
        (1, 3),
        (3, 3),
    ]
    output = Store(spark, f"{tmp_path}/landed_files_load").latest()
    assert to_sorted_tuples(
        Archive(spark, output.folder).table("submissions"), "cik", "body"
    ) == [(1, "{}"), (2, "")]
    assert to_sorted_tuples(output.read("quarantine"), "path", "reason") == [
        *((path, "missing") for path in missing_paths),
        ("submissions/CIK2.json", "unreadable"),
        ("submissions/_x:y.json", "misnamed"),
    ]
    audit_df = landing_audit(spark, landing_dir).filter("path LIKE '%CIK%'")
    assert to_sorted_tuples(audit_df) == [
        ("companyfacts/CIK9.json", None, 1, "missing"),
        ("submissions/CIK1.json", 2, 2, "listed"),
        ("submissions/CIK2.json", 0, 1, "listed"),
        ("submissions/CIK5.json", 1, 0, "unlisted"),
    ]


def test_loads_requested_tickers_without_listing_payload_directories(
    spark, tmp_path, folders_listed
):
    registry_body = json.dumps(
        {cik: {"cik_str": cik, "ticker": ticker} for cik, ticker in enumerate("ABC")}
    )
    requested_paths = [
        "companyfacts/CIK1.json",
        "documents/1/7/k.htm",
        "submissions/CIK0000000001.json",
    ]
    unrelated_paths = [
        "submissions/CIK0000000000.json",
        "documents/0/7/k.htm",
        "documents/11/7/k.htm",
    ]
    landing_dir = land(
        tmp_path / "landing",
        dict.fromkeys(requested_paths + unrelated_paths, "{}")
        | {"company_tickers.json": registry_body},
    )
    folders_listed("documents/1")
    inventory_df = requested_files_load(
        spark, landing_dir, tickers=["B", "B", "C", "Z"], output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(inventory_df, "path") == [
        (path,) for path in requested_paths
    ]
    output = Store(spark, f"{tmp_path}/requested_files_load").latest()
    assert (
        to_sorted_tuples(output.read("unknown_tickers"), "ticker") == [("Z",)]
        and output.read("quarantine").isEmpty()
    )


def test_registered_only_load_distributes_lookups_without_manifest(
    spark, tmp_path, folders_listed, stages
):
    registry_body = json.dumps(
        {
            cik: {"cik_str": cik // 2, "ticker": f"T{cik}"}
            for cik in range(2 * FILE_COUNT + 10)
        }
    )
    registered_paths = [
        f"{name}/CIK{cik:010d}.json"
        for name in ("companyfacts", "submissions")
        for cik in range(FILE_COUNT)
    ]
    files = dict.fromkeys(registered_paths, "{}") | {
        registered_paths[0]: "",
        registered_paths[1]: "{",
        "submissions/CIK0000999999.json": "{}",
    }
    landing_dir = land(
        tmp_path / "landing", files | {"company_tickers.json": registry_body}
    )
    folders_listed()
    with session_settings(spark, EIGHT_TASK_SETTINGS):
        inventory_df = landed_files_load(
            spark, landing_dir, registered_only=True, output_dir=str(tmp_path)
        )
    assert to_sorted_tuples(inventory_df, "path") == [
        (path,) for path in registered_paths[1:]
    ]
    assert max(rows_per_task(stages[-1].filter("size IS NOT NULL"))) < FILE_COUNT / 3
    quarantine_df = (
        Store(spark, f"{tmp_path}/landed_files_load").latest().read("quarantine")
    )
    assert to_sorted_tuples(quarantine_df, "path", "reason") == [
        (path, "unreadable") for path in registered_paths[:2]
    ]
