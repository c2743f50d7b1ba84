"""Partition a corpus into shards of nearly equal byte size, using splitters from a size-weighted sample of its keys.

The key space is first split into many more ranges than shards. Exact range sizes are then computed, and oversized
ranges are resampled and split again. Large rows and groups are assigned to shards first, and each shard is then filled
with consecutive ranges. Rows are numbered per range, so no task sorts an entire shard. Executors run only native Spark
expressions.
"""

import json
import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import unique_column_name
from filinglake.scratch import materialize

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
RANGES_PER_SHARD = 128
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16
# Ranges larger than this multiple of the target size are split again.
OVERSIZE_FACTOR = 2

SortKey = tuple[int, int]


class RangeStats(NamedTuple):
    """Statistics for the range from splitter ``number`` to the next. ``divisible`` means it has multiple sort keys."""

    number: int
    size: int
    rows: int
    divisible: bool


@dataclass(frozen=True)
class ShardingConfig:
    """The number of ``shards`` and the ``seed`` that determines the shuffled order of the corpus."""

    shards: int = 16
    seed: int = 0

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("There must be at least one shard.")


def text_size_bytes(text: Column) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus a separator. Null text counts only the separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add 0-based ``shard`` and ``slot`` columns, where ``slot`` is the gapless row index within the shard.

    Rows are ordered by a hash of ``group`` (the text by default), then by id. Identical texts are therefore adjacent
    and share a shard unless no shard has capacity for them. ``size`` must be positive and defaults to
    :func:`text_size_bytes`. Shard sizes deviate from the mean by at most 1.6%, or by the largest row if that is more.

    Null texts form one group, and null ids sort first within their group. Rows with the same group and id are treated
    as one large row and get consecutive slots in arbitrary order. If there are fewer rows than shards, some shards are
    empty. Long texts are never split, and empty input returns an empty DataFrame.
    """
    group_hash = F.xxhash64(
        F.lit(config.seed), documents["text"] if group is None else group
    )
    sort_key = F.struct(
        group_hash.alias("key"),
        F.coalesce(documents["doc_id"].cast("long"), F.lit(LOWEST)).alias("id"),
    )
    size = text_size_bytes(documents["text"]) if size is None else size
    points = materialize(documents.select(sort_key.alias("point"), size.alias("size")))
    splitters, ranges = _choose_splitters(points, config.shards)
    shard_by_range = _assign_ranges_to_shards(ranges, splitters, config.shards)
    shard_ids = [0] * len(splitters)
    offsets = [0] * len(splitters)
    row_counts = [0] * config.shards
    for stats in ranges:
        shard = shard_ids[stats.number] = shard_by_range[stats]
        offsets[stats.number], row_counts[shard] = (
            row_counts[shard],
            row_counts[shard] + stats.rows,
        )

    sort_key_col = unique_column_name(documents, "point")
    range_col = unique_column_name(documents, "range")
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col)) - 1
    )
    return (
        documents.withColumn(sort_key_col, sort_key)
        .withColumn(range_col, _find_range_index(F.col(sort_key_col), splitters))
        .withColumns(
            {
                "shard": _table(shard_ids, "int")[F.col(range_col)],
                "slot": _table(offsets, "long")[F.col(range_col)] + index_in_range,
            }
        )
        .drop(sort_key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard with files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _choose_splitters(
    points: DataFrame, shards: int
) -> tuple[list[SortKey], list[RangeStats]]:
    """Start with one range and split repeatedly until every oversized range contains a single sort key."""
    splitters = [(LOWEST, LOWEST)]
    ranges = _compute_range_stats(points, splitters)
    if not ranges:
        return splitters, ranges
    num_ranges = max(
        shards * RANGES_PER_SHARD, min(ranges[0].rows // ROWS_PER_RANGE, MAX_RANGES)
    )
    target_size = ranges[0].size / num_ranges
    attempt = 0
    while oversized := {
        stats.number
        for stats in ranges
        if stats.divisible and stats.size > OVERSIZE_FACTOR * target_size
    }:
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(points, splitters, oversized, target_size, attempt),
            }
        )
        ranges, attempt = _compute_range_stats(points, splitters), attempt + 1
    return splitters, ranges


def _compute_range_stats(
    points: DataFrame, splitters: list[SortKey]
) -> list[RangeStats]:
    divisible = (F.min("point.key") < F.max("point.key")) | (
        F.min("point.id") < F.max("point.id")
    )
    stats_df = points.groupBy(_find_range_index(F.col("point"), splitters)).agg(
        F.sum("size"), F.count("*"), divisible
    )
    return sorted(RangeStats(*row) for row in stats_df.collect())


def _sample_splitters(
    points: DataFrame,
    splitters: list[SortKey],
    oversized: set[int],
    target_size: float,
    attempt: int,
) -> list[SortKey]:
    """Sample each oversized range and return splitters where its cumulative weight crosses a multiple of ``target_size``.

    Rows are sampled with probability proportional to size and weighted by the bytes that each sample represents.
    """
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    random_value = F.xxhash64("point", F.lit(attempt)).bitwiseAND((1 << 52) - 1) / (
        1 << 52
    )
    is_oversized = _table(
        [index in oversized for index in range(len(splitters))], "boolean"
    )
    sample_df = (
        points.filter(random_value * bytes_per_sample < F.col("size"))
        .withColumns(
            {
                "range": _find_range_index(F.col("point"), splitters),
                "weight": F.greatest("size", F.lit(bytes_per_sample)),
            }
        )
        .filter(is_oversized[F.col("range")])
    )
    range_window = Window.partitionBy("range").orderBy("point")
    cumulative_weight = F.sum("weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_weight = F.sum("weight").over(Window.partitionBy("range", "point.key"))
    quantiles_df = sample_df.select(
        "point.*",
        "weight",
        cumulative_weight.alias("passed"),
        group_weight.alias("group_weight"),
    ).filter(
        F.floor(F.col("passed") / target_size)
        > F.floor((F.col("passed") - F.col("weight")) / target_size)
    )

    # Align each splitter to the start of its group. Large groups, and large rows within them, get dedicated ranges.
    new_splitters = []
    for key, doc_id, weight, _, total_group_weight in quantiles_df.collect():
        new_splitters.append((key, LOWEST))
        if total_group_weight > target_size:
            new_splitters.append((min(key + 1, HIGHEST), LOWEST))
        if total_group_weight > OVERSIZE_FACTOR * target_size:
            new_splitters.append((key, doc_id))
        if weight > OVERSIZE_FACTOR * target_size:
            new_splitters.append((key, min(doc_id + 1, HIGHEST)))
    return new_splitters


def _assign_ranges_to_shards(
    ranges: list[RangeStats], splitters: list[SortKey], shards: int
) -> dict[RangeStats, int]:
    """Map each range to a shard, co-locating the ranges of a group when they fit.

    A large row or group at a shard boundary would skew shard sizes, so these are assigned first, each to the
    least-loaded shard. The other ranges fill the remaining capacity in key order.
    """
    mean_size = _total_size(ranges) / shards
    size_threshold = OVERSIZE_FACTOR * mean_size / RANGES_PER_SHARD
    groups = [
        list(group)
        for _, group in groupby(ranges, lambda stats: splitters[stats.number][0])
    ]
    shard_by_range, loads = {}, [0] * shards
    for unit in sorted(
        [*groups, *([stats] for stats in ranges)], key=_total_size, reverse=True
    ):
        if _total_size(unit) <= size_threshold:
            break
        least_loaded = loads.index(min(loads))
        if unit[0] not in shard_by_range and (
            len(unit) == 1 or loads[least_loaded] + _total_size(unit) <= mean_size
        ):
            shard_by_range |= dict.fromkeys(unit, least_loaded)
            loads[least_loaded] += _total_size(unit)

    units = [
        unit
        for group in groups
        for unit in (
            [group]
            if _total_size(group) <= size_threshold
            else ([stats] for stats in group)
        )
    ]
    unassigned = [unit for unit in units if unit[0] not in shard_by_range]
    cumulative_capacity = list(accumulate(max(mean_size - load, 0) for load in loads))
    assigned_size = 0
    total_size = sum(map(_total_size, unassigned))
    for unit in unassigned:
        shard_by_range |= dict.fromkeys(
            unit,
            bisect_left(
                cumulative_capacity,
                (assigned_size + _total_size(unit) / 2)
                / total_size
                * cumulative_capacity[-1],
            ),
        )
        assigned_size += _total_size(unit)
    return shard_by_range


def _total_size(ranges: list[RangeStats]) -> int:
    return sum(stats.size for stats in ranges)


def _find_range_index(sort_key: Column, splitters: list[SortKey]) -> Column:
    """Return the index of the last splitter less than or equal to ``sort_key``, using binary search."""
    splitter_array = _table(
        [{"key": key, "id": doc_id} for key, doc_id in splitters],
        "struct<key: long, id: long>",
    )
    steps = [1 << bit for bit in range(math.ceil(math.log2(len(splitters))), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda index, step: F.when(
            F.get(splitter_array, index + step) <= sort_key, index + step
        ).otherwise(index),
    )


def _table(values: list, element_type: str) -> Column:
    """Build a constant array column from a single JSON literal, which keeps the query plan small for any length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
