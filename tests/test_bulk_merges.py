"""Test that bulk fact loads are merged and written in one pass and produce the same result as small loads."""

import pytest

from filinglake.plans import incremental
from filinglake.sinks import tables
from filinglake.sinks.store import Store
from filinglake.sources.archive import Archive
from tests.archives import make_facts_body, make_fetch, figure, record, to_sorted_tuples
from tests.expected import assert_same_rows, expected_in


@pytest.fixture
def every_load_is_large(monkeypatch):
    monkeypatch.setattr(incremental, "FEW_LATER_ROWS", 0)
    monkeypatch.setattr(tables, "FEW_LATER_ROWS", 0)


def test_bulk_load_avoids_repartition_on_write_and_shuffle_on_read(
    spark, sample_dir, every_load_is_large, monkeypatch
):
    monkeypatch.setattr(
        tables,
        "_gathered_by_part",
        lambda df: pytest.fail("The rows were shuffled again."),
    )
    merged_df = incremental.fact_store_merge(spark, sample_dir)
    assert "Exchange" not in merged_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        merged_df.toArrow(), expected_in(sample_dir).result("fact_store_merge")
    )


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_bulk_and_small_loads_match_on_edge_cases(
    spark, archive, tmp_path, monkeypatch, bucket_rows
):
    def make_annual_record(year, val, **fields):
        return record(
            "cash",
            val,
            end=f"{year}-12-31",
            filed="2024-06-01",
            accn=f"a-{year}",
            **fields,
        )

    facts_fetch = make_fetch(
        1, make_facts_body(*(figure("cash", year, year) for year in range(2018, 2024)))
    )
    null_cik_fetch = make_fetch(None, make_facts_body(figure("cash", 2023, 5)))
    first_batch = [
        make_annual_record(2023, 1, record_id=20),
        make_annual_record(2022, 2022, record_id=21),
        make_annual_record(2021, 3, record_id=None),
    ]
    first_batch += [
        make_annual_record(2010, 4, record_id=None),
        make_annual_record(2011, 5, record_id=22),
        make_annual_record(2020, 6, unit=None),
    ]
    second_batch = [
        make_annual_record(2023, 7, record_id=10),
        make_annual_record(2022, 8, record_id=21),
        make_annual_record(2011, 9, record_id=30),
    ]
    second_batch += [
        make_annual_record(2021, 10, record_id=31, start="2021-01-01"),
        make_annual_record(2020, 11, cik=None),
    ]
    initial_archive = Archive(
        spark, archive(company_facts=[facts_fetch, facts_fetch, null_cik_fetch])
    )
    feed_dfs = [
        Archive(spark, archive(fact_feed=rows * 2)).table("fact_feed")
        for rows in (first_batch, second_batch)
    ]
    keyed_table_cls = incremental.KeyedTable
    monkeypatch.setattr(
        incremental,
        "KeyedTable",
        lambda *args: keyed_table_cls(*args, bucket_rows=bucket_rows),
    )

    def run_merge(store_name):
        store = Store(spark, str(tmp_path / store_name))
        fact_store = incremental.FactStore(store)
        fact_store.start(initial_archive)
        for feed_df in feed_dfs:
            fact_store.apply(feed_df)
        return to_sorted_tuples(fact_store._table.read()), max(
            map(len, store.notes()["facts"]["layers"].values())
        )

    small_load_rows, max_layers = run_merge("small")
    monkeypatch.setattr(incremental, "FEW_LATER_ROWS", 0)
    assert max_layers > 1 and run_merge("large") == (small_load_rows, 1)
    assert {row[9] for row in small_load_rows} == {
        "kept",
        "inserted",
        "confirmed",
        "updated",
    }


def test_bulk_load_of_new_filings_does_not_rewrite_existing_facts(
    spark, archive, tmp_path, every_load_is_large
):
    archive_dir = archive(
        company_facts=[make_fetch(1, make_facts_body(figure("cash", 2020, 1)))],
        fact_feed=[record("cash", 2), record("cash", 3)],
    )
    assert (
        incremental.fact_store_merge(
            spark, archive_dir, output_dir=str(tmp_path)
        ).count()
        == 2
    )
    assert to_sorted_tuples(
        Store(spark, f"{tmp_path}/fact_store_merge").latest().read("facts"), "val"
    ) == [(3,)]
