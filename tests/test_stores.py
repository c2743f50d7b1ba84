from pathlib import Path
from types import SimpleNamespace

import pytest

from filinglake import files
from filinglake.operators.feed import filter_valid_records
from filinglake.plans import incremental, streams
from filinglake.scratch import get_shared_root
from filinglake.session import session_settings
from filinglake.sinks import tables
from filinglake.sinks.store import Store
from filinglake.sinks.tables import DailyLog, KeyedTable, load
from filinglake.sources.archive import Archive
from tests.archives import (
    day,
    make_facts_body,
    make_fetch,
    figure,
    record,
    to_sorted_tuples,
    make_annual_figures,
)
from tests.expected import assert_same_rows, expected_in


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture(scope="module")
def expected(odd_dir):
    return expected_in(odd_dir)


def make_overlapping_loads(df, key_col):
    """Split a DataFrame into overlapping, out-of-order batches, one of which is repeated."""
    return [
        df.filter(condition)
        for condition in (
            f"{key_col} % 3 = 0",
            f"{key_col} % 2 = 0",
            f"{key_col} % 3 = 0",
            f"{key_col} % 2 = 1",
        )
    ]


def test_upserts_replace_by_key_before_and_after_compaction(spark, store):
    table = KeyedTable(store, "rows", "key int, value int", ["key"], max_layers=3)
    expected_state = {}
    for updates in [
        {1: 1, None: 1, 9: 1},
        {1: 2, 2: 2},
        {None: None, 2: 3},
        {},
        {1: 5},
        {9: 6},
    ]:
        table.upsert(spark.createDataFrame(list(updates.items()), table.schema))
        expected_state |= updates
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected_state.items(), key=str
        )
    assert sum("compaction" in commit.name for commit in store.commits()) == 1


def test_interrupted_commit_leaves_table_unchanged(spark, store):
    table = KeyedTable(store, "rows", "key int, value int", ["key"])
    with pytest.raises(FileNotFoundError):
        store.latest()
    table.upsert(spark.sql("SELECT 1 AS key, 1 AS value"))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        table.add_layer(commit, spark.sql("SELECT 1 AS key, 2 AS value"))
        raise KeyboardInterrupt
    assert to_sorted_tuples(table.read()) == [(1, 1)]
    table.upsert(spark.sql("SELECT 2 AS key, 3 AS value"))
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 3)]


def get_scanned_partitions(df):
    return {Path(file_path).parent.name for file_path in df.inputFiles()}


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, store):
    table = KeyedTable(
        store,
        "rows",
        "key bigint, value bigint",
        ["key"],
        bucket_rows=1000,
        max_layers=2,
    )
    table.upsert(spark.range(8000).selectExpr("id AS key", "0L AS value"))
    assert len(get_scanned_partitions(table.read())) == 16
    initial_commit_count = len(store.commits())

    for value in range(1, 4):
        update_df = spark.range(7, 8).selectExpr("id AS key", f"{value}L AS value")
        pruned_df = table.read(near=update_df)
        assert len(get_scanned_partitions(pruned_df)) == 1 and to_sorted_tuples(
            pruned_df.filter("key = 7")
        ) == [(7, value - 1)]
        table.upsert(update_df)
    new_commits = store.commits()[initial_commit_count:]
    assert any("compaction" in commit.name for commit in new_commits)
    assert [commit.read("rows").count() for commit in new_commits] == [1] * len(
        new_commits
    )
    assert to_sorted_tuples(table.read(), "count(*)", "sum(value)") == [(8000, 3)]


def test_merge_scans_only_affected_partitions_within_company(
    spark, store, archive, monkeypatch
):
    scanned_dfs = []
    original_merge = incremental.merges.merge_history
    monkeypatch.setattr(
        incremental, "KeyedTable", lambda *args: KeyedTable(*args, bucket_rows=10)
    )
    monkeypatch.setattr(
        incremental.merges,
        "merge_history",
        lambda *args: scanned_dfs.append(args[0]) or original_merge(*args),
    )
    initial_archive = Archive(
        spark,
        archive(
            fact_feed=[
                record("cash", 1, end=f"{year}-12-31") for year in range(1960, 2020)
            ]
        ),
    )
    update_archive = Archive(
        spark,
        archive(fact_feed=[record("cash", 2, end="1999-12-31", filed="2024-03-01")]),
    )
    history_store = incremental.ValueHistoryStore(store, initial_archive.dictionary)
    history_store.apply(initial_archive.table("fact_feed"))
    history_store.apply(update_archive.table("fact_feed"))
    assert (
        len(get_scanned_partitions(history_store.read())) > 8
        and len(get_scanned_partitions(scanned_dfs[1])) == 1
    )
    corrected_df = history_store.read().filter("year(end_date) = 1999")
    assert to_sorted_tuples(corrected_df, "val", "valid_to") == [
        (1, day("2024-03-01")),
        (2, None),
    ]


@pytest.mark.parametrize("name", ["FACT", "HISTORY"])
def test_lookup_for_last_week_of_feed_prunes_most_rows(spark, store, sample_dir, name):
    key_cols, spread, period = (
        getattr(incremental.merges, f"{name}_{suffix}")
        for suffix in ("KEY", "SPREAD", "PERIOD")
    )
    feed_df = filter_valid_records(Archive(spark, sample_dir).table("fact_feed"))
    keys_df = feed_df.select(*key_cols).distinct()
    table = KeyedTable(
        store, "rows", keys_df.schema, key_cols, spread, period, bucket_rows=1500
    )
    table.upsert(keys_df)

    max_filed_date = (
        feed_df.filter("filed < '2025-01-01'").selectExpr("max(filed)").first()[0]
    )
    last_week_df = (
        feed_df.filter(f"datediff(DATE'{max_filed_date}', filed) BETWEEN 0 AND 6")
        .select(*key_cols)
        .distinct()
    )
    pruned_df = table.read(near=last_week_df)
    assert 0 < last_week_df.count() == last_week_df.intersect(pruned_df).count()
    assert (
        pruned_df.count() < 0.25 * keys_df.count()
        and table.read().count() == keys_df.count()
    )


def test_stateful_stream_writes_one_file_per_small_partition(spark, odd_dir, tmp_path):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        streams.stream_balance_check(
            spark, odd_dir, state_partitions=4, output_dir=str(tmp_path)
        )
    assert (
        len(list(tmp_path.glob("stream_balance_check/*/verdicts/part=*/*.parquet")))
        == 1
    )


def test_large_partition_is_written_by_multiple_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    table = KeyedTable(store, "rows", "id bigint", ["id"])
    table.upsert(spark.range(750, numPartitions=16))
    assert 1 < len(table.read().inputFiles()) <= 8 and table.read().count() == 750


def test_storage_calls_stay_bounded_as_daily_log_grows(spark, store, monkeypatch):
    log = DailyLog(store, "rows", "day date, number int", "day", max_layers=3)
    call_counts = []
    original_locate = files._locate

    def counting_locate(*args):
        call_counts[-1] += 1
        return original_locate(*args)

    monkeypatch.setattr(files, "_locate", counting_locate)
    for batch_id in range(12):
        call_counts.append(0)
        batch_df = spark.sql(
            f"SELECT make_date(2024, {1 + batch_id // 6}, {1 + batch_id % 2}) AS day, {batch_id} AS number"
        )
        pruned_df = log.read(near=batch_df)
        assert (
            pruned_df.count() == batch_id % 6 // 2 and len(pruned_df.inputFiles()) <= 3
        )
        load({log: batch_df})
    assert max(call_counts[6:]) <= max(call_counts[:6])
    assert to_sorted_tuples(log.read(), "number") == [
        (batch_id,) for batch_id in range(12)
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session({}))


def test_fact_store_is_idempotent_and_order_independent(
    spark, store, odd_dir, expected
):
    archive = Archive(spark, odd_dir)
    fact_store = incremental.FactStore(store)
    fact_store.start(archive)
    for batch_df in make_overlapping_loads(archive.table("fact_feed"), "record_id"):
        fact_store.apply(batch_df)
    fact_store.start(archive)
    assert store.commits()[3].read("facts", "cik bigint").isEmpty()
    assert set(to_sorted_tuples(store.latest().read("quarantine"), "reason")) == {
        ("future_period",),
        ("missing_field",),
    }
    assert_same_rows(fact_store.read().toArrow(), expected.result("fact_store_merge"))


def test_value_history_is_idempotent_and_order_independent(
    spark, store, odd_dir, expected
):
    archive = Archive(spark, odd_dir)
    history_store = incremental.ValueHistoryStore(store, archive.dictionary)
    for batch_df in make_overlapping_loads(archive.table("fact_feed"), "record_id"):
        history_store.apply(batch_df)
    assert store.commits()[2].read("history", "cik bigint").isEmpty()
    assert_same_rows(
        history_store.read().toArrow(), expected.result("fact_value_history")
    )


def test_late_arriving_record_splits_validity_interval(spark, archive):
    feed = [
        record("cash", 1, filed="2024-02-01"),
        record("cash", 1, filed="2024-04-01"),
        record("cash", 2, filed="2024-03-01", received="2024-09-01"),
    ]
    history_df = incremental.fact_value_history(spark, archive(fact_feed=feed))
    assert to_sorted_tuples(history_df, "version", "val", "valid_from", "valid_to") == [
        (1, 1, day("2024-02-01"), day("2024-03-01")),
        (2, 2, day("2024-03-01"), day("2024-04-01")),
        (3, 1, day("2024-04-01"), None),
    ]


def test_refresh_revalidates_only_replaced_payloads(spark, store, archive):
    body = make_facts_body(
        *make_annual_figures(2023, assets=2, liabilities=1, equity=1)
    )
    initial_archive = Archive(
        spark,
        archive(
            company_facts=[make_fetch(cik, body, "2024-06-01") for cik in (1, 2, 3, 4)]
        ),
    )
    # The second body is intentionally truncated.
    new_fetches = [
        make_fetch(1, body),
        make_fetch(2, body[:-1]),
        make_fetch(3, body, status=500),
        make_fetch(4, "{}", "2024-01-01"),
    ]
    update_archive = Archive(spark, archive(company_facts=new_fetches))
    report_store = incremental.QualityReportStore(store, initial_archive.dictionary)
    for run_no, source_archive in enumerate(
        [initial_archive, update_archive, update_archive], start=1
    ):
        report_store.apply(source_archive.table("company_facts"), run_no)
    assert to_sorted_tuples(report_store.read().filter("seq = 1"), "cik", "run_no") == [
        (1, 2),
        (3, 1),
        (4, 1),
    ]
    assert to_sorted_tuples(store.latest().read("reports"), "cik", "run_no") == [
        (1, 2),
        (2, 2),
    ]


def test_payload_changes_include_old_and_new_values(spark, archive, tmp_path):
    old_body = make_facts_body(
        figure("cash", 2021, 1), figure("cash", 2022, 2), figure("assets", 2022, 7)
    )
    new_body = make_facts_body(
        figure("assets", 2022, 7.0),
        figure("cash", 2022, 2),
        figure("cash", 2022, 3),
        figure("cash", 2023, 4),
    )
    archive_dir = archive(
        company_facts=[
            make_fetch(1, new_body, "2024-03-01"),
            make_fetch(1, "", "2024-02-01"),
            make_fetch(1, old_body, "2024-01-01"),
        ]
    )
    counts_df = incremental.fact_payload_changes(
        spark, archive_dir, output_dir=str(tmp_path)
    )
    assert to_sorted_tuples(counts_df, "added", "removed", "changed", "unchanged") == [
        (1, 1, 1, 1)
    ]
    changes_df = (
        Store(spark, f"{tmp_path}/fact_payload_changes").latest().read("changes")
    )
    assert to_sorted_tuples(changes_df, "change", "old_val", "new_val") == [
        ("added", None, 4),
        ("changed", 2, 3),
        ("removed", 1, None),
    ]
