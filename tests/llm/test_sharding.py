import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from filinglake.llm import sharding
from filinglake.llm.jobs import shard_assignment
from filinglake.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.corpora import (
    ODD_TEXTS,
    extra_columns_preserved,
    random_text,
    with_extra_columns,
)


def document_size_bytes(text):
    return len((text or "").encode()) + 1


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(sizes_by_row, num_shards):
    totals = Counter()
    for shard, size in sizes_by_row:
        totals[shard] += size
    mean = totals.total() / num_shards
    max_row_size = max(size for _, size in sizes_by_row)
    assert set(totals) <= set(range(num_shards))
    assert all(
        abs(totals[shard] - mean) <= max(0.016 * mean, max_row_size)
        for shard in range(num_shards)
    )


def test_splits_skewed_group_and_colocates_small_groups(frame):
    rng = random.Random(13)
    texts = [random_text(rng, rng.randrange(1, 20)) for _ in range(5000)]
    documents_df = frame(
        texts + texts[:500] + ["a text that is a third of all rows"] * 2750
    )
    rows = assign_shards(documents_df, ShardingConfig(4)).collect()
    assert_balanced([(row.shard, document_size_bytes(row.text)) for row in rows], 4)
    assert_contiguous_slots(rows)
    assert len({(row.text, row.shard) for row in rows if row.text[0] == "w"}) == len(
        set(texts)
    )
    assert sorted(
        assign_shards(documents_df.repartition(5), ShardingConfig(4)).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("shards", [1, 16])
def test_handles_edge_case_rows(frame, shards):
    texts = [*ODD_TEXTS, (None, None), (None, "word"), *[(3, "word")] * 5]
    texts += [(2**63 - 1, "y" * 9000), (-(2**63), "y" * 9000)]
    rows = assign_shards(
        with_extra_columns(frame(texts), "point", "range", "size", "shard"),
        ShardingConfig(shards),
    ).collect()
    assert len(rows) == len(texts) and extra_columns_preserved(
        rows, "point", "range", "size"
    )
    assert_balanced(
        [(row.shard, document_size_bytes(row.text)) for row in rows], shards
    )
    assert_contiguous_slots(rows)


def test_ranges_and_slots_match_reference_sort(frame, monkeypatch):
    captured = []
    choose_splitters = sharding._choose_splitters
    rng = random.Random(14)
    monkeypatch.setattr(
        sharding,
        "_choose_splitters",
        lambda *args: captured.append(choose_splitters(*args)) or captured[0],
    )
    sharded_df = assign_shards(
        frame([random_text(rng, rng.randrange(30)) for _ in range(4000)]),
        ShardingConfig(3),
    )
    rows = sorted(
        sharded_df.selectExpr(
            "xxhash64(0, text)", "doc_id", "text", "shard", "slot"
        ).collect()
    )
    ((splitters, ranges),) = captured

    rows_by_range = defaultdict(list)
    next_slot = Counter()
    for row in rows:
        rows_by_range[bisect_right(splitters, row[:2]) - 1].append(row)
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
    sizes = {
        range_id: sum(document_size_bytes(row.text) for row in range_rows)
        for range_id, range_rows in rows_by_range.items()
    }
    assert ranges == [
        (range_id, sizes[range_id], len(range_rows), len(range_rows) > 1)
        for range_id, range_rows in rows_by_range.items()
    ]
    max_range_bytes = (
        sharding.OVERSIZE_FACTOR * sum(sizes.values()) / (3 * sharding.RANGES_PER_SHARD)
    )
    for range_id, range_rows in rows_by_range.items():
        assert len({row.shard for row in range_rows}) == 1 and (
            sizes[range_id] <= max_range_bytes or len(range_rows) == 1
        )


def test_handles_empty_input(frame):
    assert assign_shards(frame([])).isEmpty()


def test_write_shards_preserves_all_rows(spark, frame, tmp_path):
    sharded_df = assign_shards(
        frame([f"text {n}" for n in range(200)]), ShardingConfig(3)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())


def test_job_balances_shards_without_python_udfs(spark, sample_dir, sample_documents):
    report_df = shard_assignment(spark, sample_dir)
    rows = report_df.collect()
    expected = [
        (
            row["doc_id"],
            document_size_bytes(row["text"]),
            zlib.crc32(row["text"].encode()),
        )
        for row in sample_documents
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_balanced([(row.shard, row.size) for row in rows], 16)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert_contiguous_slots(rows)
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
