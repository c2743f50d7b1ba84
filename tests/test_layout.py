"""Tests for partition pruning and data skipping by company. The data is synthetic; some files are intentionally corrupted."""

import json
import re
import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from filinglake import layout
from filinglake.layout import TableLayout, prune_partitions
from filinglake.plans import reports
from filinglake.plans.filings import filing_index
from filinglake.plans.loads import archive_clustering, landed_files_load
from filinglake.plans.streams import stream_balance_check
from filinglake.scaling.bloom import bloom_semi_join
from filinglake.scaling.joins import BROADCAST_ROWS_SETTING
from filinglake.session import session_settings
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from filinglake.sources.fetches import get_latest_fetches, parse_fetches
from filinglake.sources.landing import Landing
from tests.archives import (
    add_rows,
    make_facts_body,
    make_fetch,
    filing,
    make_submissions_body,
    to_sorted_tuples,
    make_annual_figures,
)
from tests.test_loads import land

COMPANIES = range(1, 401)
SMALL_LAYOUT = TableLayout(
    task_bytes=4 << 20, row_group_bytes=8 << 10, page_bytes=128 << 10
)
NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    def pad_body(body, cik):
        return json.dumps(
            json.loads(body) | {"name": Random(cik).randbytes(1000).hex()}
        )

    files = {
        "company_tickers.json": json.dumps(
            {cik: {"cik_str": cik, "ticker": f"T{cik}"} for cik in COMPANIES}
        )
    }
    for cik in COMPANIES:
        files[f"submissions/CIK{cik:010d}.json"] = pad_body(
            make_submissions_body(filing("10-K", "2024-03-01", f"{cik}-24")), cik
        )
        files[f"companyfacts/CIK{cik:010d}.json"] = pad_body(
            make_facts_body(*make_annual_figures(2023, assets=cik, cash=1)), cik
        )
        files[f"documents/{cik if cik % 2 else 200}/{cik}24/k.htm"] = f"Report {cik}"
    return land(tmp_path_factory.mktemp("landing"), files)


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("loaded")
    landed_files_load(spark, landing, layout=SMALL_LAYOUT, output_dir=str(output_dir))
    return Store(spark, f"{output_dir}/landed_files_load").latest().folder


def scan_metrics(df):
    """Execute a plan with a single scan and return the number of files and rows that scan read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


@pytest.mark.parametrize("table", ["submissions", "company_facts"])
def test_single_company_lookup_reads_one_page_of_one_file(spark, loaded, table):
    files = list(Path(loaded, f"{table}.parquet").rglob("*.parquet"))
    assert (
        len(files) >= 6
        and sum(pq.read_metadata(file).num_row_groups for file in files) >= 40
    )
    assert scan_metrics(Archive(spark, loaded).table(table)) == (
        len(files),
        len(COMPANIES),
    )
    for cik in (1, 123, 400):
        files_read, rows_read = scan_metrics(
            Archive(spark, loaded).only([cik]).table(table)
        )
        assert files_read == 1 and 1 <= rows_read <= 2
    assert (
        scan_metrics(
            Archive(spark, loaded).narrowed(F.col("cik").between(50, 59)).table(table)
        )[1]
        <= 12
    )


def test_ticker_report_prunes_unrelated_partitions(spark, loaded, tmp_path):
    archive_copy = shutil.copytree(loaded, tmp_path / "archive")
    unrelated_files = [
        file
        for file in archive_copy.glob("*.parquet/ciks=*/*.parquet")
        if not prune_partitions([file.parent.name], [123])
    ]
    assert len(unrelated_files) >= 12
    for file in unrelated_files:
        file.write_bytes(b"destroyed on purpose")
    summary_df = reports.company_report(
        spark, str(archive_copy), tickers=["T123", "NOBODY"], save=False
    )
    assert to_sorted_tuples(
        summary_df, "ticker", "status", "filings_count", "financial_records"
    ) == [
        ("NOBODY", "unresolved", None, None),
        ("T123", "success", 1, 2),
    ]
    assert to_sorted_tuples(
        reports.ticker_filing_index(spark, str(archive_copy), tickers=["T123"]),
        "accession_number",
    ) == [("123-24",)]
    assert reports.ticker_filing_index(
        spark, str(archive_copy), tickers=["NOBODY"]
    ).isEmpty()


def test_load_avoids_shuffling_bodies_and_splits_skewed_company(
    spark, landing, loaded, capsys
):
    Landing.of(spark, landing, ["companyfacts"]).scan_company_facts().explain(
        "formatted"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("body#" in columns for columns in shuffle_inputs)
    skewed_files = list(
        Path(loaded, "filing_documents.parquet", "ciks=200_200").glob("*.parquet")
    )
    assert (
        len(skewed_files) == 3
        and sum(pq.read_metadata(file).num_rows for file in skewed_files) == 200
    )


def test_reads_files_appended_after_load(spark, loaded, tmp_path):
    archive_copy = shutil.copytree(loaded, tmp_path / "archive")
    add_rows(
        archive_copy, "submissions", [make_fetch(123, "{}"), make_fetch(999, "{}")]
    )
    assert to_sorted_tuples(
        Archive(spark, str(archive_copy)).only([123, 999]).table("submissions"), "cik"
    ) == [(123,), (123,), (999,)]
    assert (
        Archive(spark, str(archive_copy)).table("submissions").count()
        == len(COMPANIES) + 2
    )


def test_range_partitions_are_balanced_by_size_and_capped_in_count(spark, monkeypatch):
    sizes_df = spark.range(-500, 500).selectExpr(
        "'t' AS table_name", "id AS cik", "IF(id < -400, 900, 100) AS size"
    )
    ranges = TableLayout(task_bytes=9000, page_bytes=1).divide(sizes_df)["t"]
    assert [(cik_range.size, cik_range.tasks) for cik_range in ranges] == [
        (9000, 1)
    ] * 20
    assert [cik_range.first for cik_range in ranges] == [-500] + [
        cik_range.last + 1 for cik_range in ranges[:-1]
    ]
    monkeypatch.setattr(layout, "MAX_RANGES", 5)
    assert [
        cik_range.tasks
        for cik_range in TableLayout(task_bytes=9000, page_bytes=1).divide(sizes_df)[
            "t"
        ]
    ] == [4] * 5
    entry_names = ["_SUCCESS", "ciks=-9_-2", "ciks=-1_4", "ciks=7_7", "late.parquet"]
    assert prune_partitions(entry_names, [-2, 5, 7]) == [
        "ciks=-9_-2",
        "ciks=7_7",
        "late.parquet",
    ]


@pytest.mark.parametrize(
    ("max_blocks", "most_strangers"), [(1000, 0.005), (160, 0.05), (50, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_blocks, most_strangers
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    filtered_df = bloom_semi_join(df, keys_df, "id", max_blocks)
    ((true_positives, false_positives),) = to_sorted_tuples(
        filtered_df, "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    )
    assert true_positives == 10_000 and false_positives <= most_strangers * 90_000


def test_skips_parsing_superseded_bodies_above_broadcast_limit(spark, archive):
    fetches = [
        make_fetch(cik, f"{month}", f"2024-0{month}-01")
        for cik in range(2000)
        for month in range(1, 6)
    ]
    submissions_df = Archive(spark, archive(submissions=fetches)).table("submissions")
    observation = Observation()
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        latest_df = parse_fetches(
            submissions_df,
            lambda df: df.observe(observation, F.count("body")),
            get_latest_fetches(submissions_df),
        )
        assert to_sorted_tuples(latest_df, "cik", "body") == [
            (cik, "5") for cik in range(2000)
        ]
    assert 2000 <= observation.get["count(body)"] <= 2000 + 0.01 * 8000
