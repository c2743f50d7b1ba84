"""Range partitioning of raw tables by CIK, so that read cost is proportional to the selected companies' data::

    submissions.parquet/ciks=1750_320193/part-....parquet
    submissions.parquet/load=5f0c1a9e/ciks=2488_19617/part-....parquet      a later load, with its own ranges

Each partition directory is named after its first and last CIK, which lets readers prune partitions. Within a
partition, rows are sorted by ``cik`` into small row groups and pages that can be skipped using Parquet statistics.
Ranges are sized in bytes. A company too large for one task gets its own partition, written by multiple tasks. Files
added next to the partition directories later are also part of the table and are never pruned.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import nested_literal
from filinglake.scaling.ranking import rank_values

PARTITION_COLUMN = "ciks"
PARTITION_DIR_PATTERN = re.compile(rf"{PARTITION_COLUMN}=(-?[0-9]+)_(-?[0-9]+)")
LOAD_PREFIX = "load="
# A table has at most twice this many ranges. Larger tables get multiple files per range.
MAX_RANGES = 8192
# Parquet's default row count limit per page.
MAX_PAGE_ROWS = 20_000


class CikRange(NamedTuple):
    """An inclusive CIK range with its row count, total size in bytes and number of write tasks."""

    first: int
    last: int
    rows: int
    size: int
    tasks: int


@dataclass(frozen=True)
class TableLayout:
    """Size limits in bytes for a write task (uncompressed) and for the row groups and pages that readers can skip."""

    task_bytes: int = 128 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 1 << 20

    def divide(self, sizes_df: DataFrame) -> dict[str, list[CikRange]]:
        """Compute sorted CIK ranges for each ``table_name`` from the ``cik`` and positive ``size`` of every row.

        A small table still gets about one range per core. A null CIK is treated as 0.
        """
        num_cores = sizes_df.sparkSession.sparkContext.defaultParallelism
        ranked_df = rank_values(
            sizes_df.fillna({"cik": 0}), ["table_name"], "cik", weight="size"
        )
        bytes_per_task = F.expr(
            f"least({self.task_bytes}, greatest({self.page_bytes}, ceil(total / {num_cores})))"
        )
        bytes_per_range = F.greatest(
            bytes_per_task, F.ceil(F.col("total") / MAX_RANGES)
        )
        ranges_df = ranked_df.groupBy(
            "table_name",
            F.floor(F.col("below") / bytes_per_range),
            F.col("ties") > bytes_per_range,
        ).agg(
            F.min("cik"),
            F.max("cik"),
            F.sum("count"),
            F.sum("ties"),
            F.max(bytes_per_task),
        )
        ranges_by_table = defaultdict(list)
        for table, _, _, first, last, row_count, size, task_bytes in sorted(
            ranges_df.collect()
        ):
            ranges_by_table[table].append(
                CikRange(first, last, row_count, size, max(1, round(size / task_bytes)))
            )
        return ranges_by_table

    def write(
        self, dealt: DataFrame, ranges: Sequence[CikRange], path: str
    ) -> DataFrame:
        """Write the output of :func:`repartition_by_cik_range` without another shuffle, and read it back."""
        avg_row_bytes = (
            sum(r.size for r in ranges) / sum(r.rows for r in ranges) if ranges else 1
        )
        rows_per_page = min(math.ceil(self.page_bytes / avg_row_bytes), MAX_PAGE_ROWS)
        # Limit rows per page because body columns can only be skipped at the granularity of the ``cik`` pages.
        options = {
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": rows_per_page,
            "parquet.page.size.row.check.min": min(rows_per_page, 100),
        }
        dealt.sortWithinPartitions(PARTITION_COLUMN, "cik").write.options(
            **options
        ).partitionBy(PARTITION_COLUMN).parquet(path)
        return dealt.sparkSession.read.schema(
            dealt.drop(PARTITION_COLUMN).schema
        ).parquet(path, recursiveFileLookup=True)


def repartition_by_cik_range(
    rows: DataFrame, ranges: Sequence[CikRange], hash_col: str
) -> DataFrame:
    """Add the partition column and repartition by CIK range, hashing ``hash_col`` across each range's tasks."""
    task_offsets = list(accumulate((r.tasks for r in ranges), initial=0))
    range_specs = [
        {"name": f"{r.first}_{r.last}", "first_task": first_task, "tasks": r.tasks}
        for r, first_task in zip(ranges, task_offsets)
    ]
    range_index = _binary_search_floor(
        [r.first for r in ranges], F.coalesce("cik", F.lit(0))
    )
    range_spec = F.col(PARTITION_COLUMN)
    partition_id = range_spec["first_task"] + F.pmod(
        F.xxhash64(hash_col), range_spec["tasks"]
    ).cast("int")
    range_lookup = nested_literal(
        range_specs, "array<struct<name: string, first_task: int, tasks: int>>"
    )
    with_range_df = rows.withColumn(PARTITION_COLUMN, F.get(range_lookup, range_index))
    return with_range_df.repartitionById(
        max(1, task_offsets[-1]), partition_id
    ).withColumn(PARTITION_COLUMN, range_spec["name"])


def is_range_partitioned(names: Sequence[str]) -> bool:
    """Return whether a table is range partitioned, given the ``names`` of its top-level entries."""
    return any(
        PARTITION_DIR_PATTERN.fullmatch(name) or name.startswith(LOAD_PREFIX)
        for name in names
    )


def prune_partitions(names: Sequence[str], ciks: Sequence[int]) -> list[str]:
    """Filter a table's top-level ``names`` to data paths that may contain any of ``ciks``, which must be sorted."""

    def may_contain_ciks(name: str) -> bool:
        if bounds := PARTITION_DIR_PATTERN.fullmatch(name):
            return bisect_left(ciks, int(bounds[1])) < bisect_left(
                ciks, int(bounds[2]) + 1
            )
        return not name.startswith(("_", "."))

    return list(filter(may_contain_ciks, names))


def _binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    values_array = nested_literal(sorted_values, "array<bigint>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(values_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
