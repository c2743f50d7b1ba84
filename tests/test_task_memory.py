"""Tests that per-task memory usage stays bounded as tables grow."""

import pyarrow as pa
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.plans import incremental
from filinglake.scaling import sizing
from filinglake.sinks import tables
from filinglake.sources import markup
from tests.expected import assert_same_rows, expected_in

MEGABYTE = 1 << 20


def make_large_partition_df(spark, text_col):
    """Return a single-partition DataFrame with 40 MB of text, in a new session with no runtime config overrides."""
    return (
        spark.newSession()
        .range(400, numPartitions=1)
        .selectExpr("id", f"id || repeat('x', 100000) AS {text_col}")
    )


def with_batch_size_guard(func):
    def wrapper(batches, **kwargs):
        def iter_checked_batches():
            for batch in batches:
                if batch.nbytes > 5 * MEGABYTE:
                    raise MemoryError(f"A batch of {batch.nbytes} bytes.")
                yield batch

        return func(iter_checked_batches(), **kwargs)

    return wrapper


def test_documents_are_scanned_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(
        markup, "_scan_batches", with_batch_size_guard(markup._scan_batches)
    )
    assert (
        markup.scan_documents(make_large_partition_df(spark, "html"))
        .filter("error IS NULL")
        .count()
        == 400
    )


def test_files_are_written_and_read_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        task_files, "_write_files", with_batch_size_guard(task_files._write_files)
    )
    path_expr = "IF(id < 100, 'long', string(id)) AS path"
    chunks_df = make_large_partition_df(spark, "text").selectExpr(
        path_expr, "id AS place", "IF(id = 399, '', text) AS text"
    )
    task_files.write_text_files(chunks_df, str(tmp_path))

    chunks = [b"%d" % i + b"x" * 100_000 for i in range(399)] + [b""]
    expected = {"long": b"".join(chunks[:100])} | {
        str(i): chunks[i] for i in range(100, 400)
    }
    batches = list(
        task_files._read_files(
            [pa.record_batch({"path": list(expected)})], tmp_path.as_uri()
        )
    )
    assert [body for batch in batches for body in batch["body"].to_pylist()] == list(
        expected.values()
    )
    assert all(len(batch) == 1 or batch.nbytes < 5 * MEGABYTE for batch in batches)


def test_fact_store_partition_count_scales_with_row_count(
    spark, sample_dir, monkeypatch
):
    layer_dfs = []
    original_add_layer = tables.KeyedTable.add_layer
    monkeypatch.setattr(
        tables.KeyedTable,
        "add_layer",
        lambda *args: layer_dfs.append(args[-1]) or original_add_layer(*args),
    )
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", 5000)
    monkeypatch.setattr(tables, "FEW_LATER_ROWS", 1000)
    merged_df = incremental.fact_store_merge(spark, sample_dir)
    assert_same_rows(
        merged_df.toArrow(), expected_in(sample_dir).result("fact_store_merge")
    )
    base_df, changes_df = layer_dfs
    for df in (base_df, changes_df, merged_df):
        partition_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_counts) <= 5000 and sum(partition_counts) > 10_000
