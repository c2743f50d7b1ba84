"""Incremental tables whose load cost scales with the affected data rather than the table size.

Tables are partitioned, and each load adds one layer of files to every partition it has rows for::

    OUTPUT/fact_store_merge/000007-load-5f0c1a9e/facts/part=12/part-....parquet

The store's metadata lists each partition's layers, so finding them takes a fixed number of filesystem calls.
When a partition has too many layers, the newest are compacted, along with older ones that are not much larger.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filinglake.functions.columns import nested_literal, unique_column_name
from filinglake.scaling.sizing import repartition_by_key
from filinglake.scratch import cached
from filinglake.sinks.store import Commit, Store, read_parquet_folders

ROWS_PER_TASK = 1_000_000
PARTS_PER_PERIOD = 1_000_000
# Up to this many rows, Spark can broadcast the delta layers, which avoids shuffling the base layer.
FEW_LATER_ROWS = 100_000

# Maps each partition ID (as a string) to its layers, oldest first, as (commit name, row count) pairs.
LayersByPartition = dict[str, list[tuple[str, int]]]
# The dates of a log, as (date, partition ID) pairs.
DailyRowCounts = Sequence[tuple[date, int]]


@dataclass(frozen=True, eq=False)
class LayeredTable(ABC):
    """A dataset in a store that is written incrementally by :func:`load`."""

    store: Store
    dataset: str
    schema: StructType | str
    max_layers: int = field(default=8, kw_only=True)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally pruned to the partitions that ``near`` maps to."""
        return self.read_counted(near)[0]

    def read_counted(self, near: DataFrame | None = None) -> tuple[DataFrame, int]:
        """Read those partitions and return their row count from metadata, including superseded rows, without a scan."""
        layout = self._layout(self.store.notes())
        layers = layout["layers"]
        if near is not None and len(layers) > 1:
            affected_parts = {
                str(part)
                for (part,) in near.select(self._part(layout)).distinct().collect()
            }
            layers = {
                part: part_layers
                for part, part_layers in layers.items()
                if part in affected_parts
            }
        return self._combine(layers), _count_rows(layers)

    def add_layer(self, commit: Commit, rows: DataFrame) -> None:
        """Write ``rows`` as a new layer in an open commit."""
        layout = self._layout(commit.notes)
        layer_df = rows.withColumns(
            {"layer": F.lit(commit.number), "part": self._part(layout)}
        )
        with (
            _gathered_by_part(layer_df)
            if self._needs_gathering(layout)
            else nullcontext(layer_df)
        ) as output_df:
            written_df = commit.write(
                self.dataset,
                output_df.sortWithinPartitions("part", *self._order()),
                ["part"],
            )
        for part, count in written_df.groupBy("part").count().collect():
            layout["layers"].setdefault(str(part), []).append((commit.name, count))

    def supersede_layers(self, commit: Commit) -> None:
        """Drop older layers from the metadata of every partition written by the open commit."""
        for part_layers in self._layout(commit.notes)["layers"].values():
            if part_layers and part_layers[-1][0] == commit.name:
                del part_layers[:-1]

    def compact(self) -> None:
        """Merge the newest layers of each partition that exceeds ``max_layers``."""
        layers = self._layout(self.store.notes())["layers"]
        if to_compact := {
            part: _select_layers_to_compact(part_layers)
            for part, part_layers in layers.items()
            if len(part_layers) > self.max_layers
        }:
            self._rewrite(to_compact)

    def _rewrite(self, layers: LayersByPartition, **layout_updates: int) -> None:
        with self.store.commit("compaction") as commit:
            layout = self._layout(commit.notes)
            for part, merged_layers in layers.items():
                del layout["layers"][part][-len(merged_layers) :]
            layout.update(layout_updates)
            self.add_layer(
                commit,
                self._combine(layers).coalesce(
                    1 + _count_rows(layers) // ROWS_PER_TASK
                ),
            )

    def _layout(self, metadata: dict) -> dict:
        return metadata.setdefault(self.dataset, {"buckets": 1, "layers": {}})

    def _needs_gathering(self, layout: dict) -> bool:
        return True

    def _scan(
        self, layers: LayersByPartition, layer_slice: slice = slice(None)
    ) -> DataFrame:
        paths = [
            f"{self.store.folder}/{commit_name}/{self.dataset}/part={part}"
            for part, part_layers in layers.items()
            for commit_name, _ in part_layers[layer_slice]
        ]
        schema_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        return read_parquet_folders(self.store.spark, f"{schema_ddl}, layer int", paths)

    @abstractmethod
    def _part(self, layout: dict) -> Column:
        """Return the expression that computes a row's partition ID."""

    @abstractmethod
    def _order(self) -> Iterable[str]:
        """Return the columns to sort files by, so that Parquet statistics enable data skipping."""

    @abstractmethod
    def _combine(self, layers: LayersByPartition) -> DataFrame:
        """Merge the given layers into a single DataFrame of current rows."""


@dataclass(frozen=True, eq=False)
class KeyedTable(LayeredTable):
    """A table with upsert semantics on ``key``. Key comparison is null-safe.

    Partitions are hash buckets of ``spread``, a list of expressions over the key that defaults to the full key. The
    table is rebucketed whenever it exceeds twice ``bucket_rows`` per bucket, at an amortized cost of about one write.

    Loads are batched by time, so they touch every hash bucket. If the key determines a ``period``, a low-cardinality
    integer, a table that outgrows its first bucket is partitioned by period and then bucketed within each period.

    ``dealt`` indicates that the input is already split into suitably sized tasks. While the table has a single
    partition, those tasks write the files directly, without another shuffle.
    """

    key: Sequence[str]
    spread: Sequence[str] = ()
    period: str | None = None
    bucket_rows: int = 2_000_000
    dealt: bool = False

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows`` in a new commit."""
        load({self: rows})

    def compact(self) -> None:
        """Rebucket the table if its buckets are too large; otherwise compact partitions with too many layers."""
        layout = self._layout(self.store.notes())
        rows_by_period = Counter()
        for part, part_layers in layout["layers"].items():
            rows_by_period[int(part) // PARTS_PER_PERIOD] += max(
                (count for _, count in part_layers), default=0
            )
        max_period_rows = max(rows_by_period.values(), default=0)
        if max_period_rows <= 2 * layout["buckets"] * self.bucket_rows:
            super().compact()
        elif self.period and "by_period" not in layout:
            self._rewrite(layout["layers"], by_period=True)
            self.compact()
        else:
            self._rewrite(
                layout["layers"],
                buckets=min(2 * max_period_rows // self.bucket_rows, PARTS_PER_PERIOD),
            )

    def _needs_gathering(self, layout: dict) -> bool:
        return not self.dealt or layout["buckets"] > 1 or "by_period" in layout

    def _part(self, layout: dict) -> Column:
        bucket = F.pmod(
            F.xxhash64(*map(F.expr, self.spread or self.key)), F.lit(layout["buckets"])
        )
        return (
            bucket + F.expr(f"coalesce({self.period}, 0L) * {PARTS_PER_PERIOD}")
            if "by_period" in layout
            else bucket
        )

    def _order(self) -> Iterable[str]:
        return self.key

    def _combine(self, layers: LayersByPartition) -> DataFrame:
        base_df = self._scan(layers, slice(1)).drop("layer")
        max_depth = max(map(len, layers.values()), default=0)
        if max_depth <= 1:
            return base_df
        if _count_rows(layers, slice(1, None)) > FEW_LATER_ROWS:
            repartitioned_df = repartition_by_key(
                self._scan(layers), self.key, _count_rows(layers)
            )
            rank_col = unique_column_name(base_df, "age")
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("layer"))
            return (
                repartitioned_df.withColumn(rank_col, F.row_number().over(newest_first))
                .filter(F.col(rank_col) == 1)
                .drop(rank_col, "layer")
            )
        delta_df = self._scan(layers, slice(1, None))
        join_condition = F.expr(
            " AND ".join(f"base.{name} <=> later.{name}" for name in self.key)
        )
        unchanged_df = base_df.alias("base").join(
            delta_df.alias("later"), join_condition, "left_anti"
        )
        if max_depth > 2:
            latest_values = F.max_by(
                F.struct(*base_df.drop(*self.key).columns), "layer"
            ).alias("newest")
            delta_df = (
                delta_df.groupBy(*self.key)
                .agg(latest_values)
                .select(*self.key, "newest.*")
            )
        return unchanged_df.unionByName(delta_df.drop("layer"))


@dataclass(frozen=True, eq=False)
class DailyLog(LayeredTable):
    """An append-only table, partitioned by the month of the date column ``day`` and sorted by that column."""

    day: str

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the log, optionally only for the dates in ``near``, using partition pruning and page skipping."""
        return super().read() if near is None else self.read_days(self.days_of(near))

    def days_of(self, rows: DataFrame) -> DailyRowCounts:
        """Collect the distinct dates in ``rows``. This requires a scan, so the result can be reused across logs."""
        return rows.select(self.day, self._part({})).distinct().collect()

    def read_days(self, days: DailyRowCounts) -> DataFrame:
        """Read the rows for the dates returned by :meth:`days_of`."""
        layers = self._layout(self.store.notes())["layers"]
        date_literals = ", ".join(f"DATE'{day}'" for day, _ in days) or "NULL"
        selected_layers = {str(month): layers.get(str(month), []) for _, month in days}
        return self._combine(selected_layers).filter(f"{self.day} IN ({date_literals})")

    def _part(self, layout: dict) -> Column:
        return 100 * F.year(self.day) + F.month(self.day)

    def _order(self) -> Iterable[str]:
        return [self.day]

    def _combine(self, layers: LayersByPartition) -> DataFrame:
        return self._scan(layers).drop("layer")


def load(
    changes: Mapping[LayeredTable, DataFrame],
    *,
    whole: bool = False,
    **datasets: DataFrame,
) -> None:
    """Write ``changes`` to tables of one store and any extra ``datasets`` in a single commit, then compact the tables.

    If ``whole`` is set, the rows overwrite the partitions they belong to, replacing all existing layers.
    """
    with next(iter(changes)).store.commit("load") as commit:
        for table, rows in changes.items():
            table.add_layer(commit, rows)
            if whole:
                table.supersede_layers(commit)
        for dataset, rows in datasets.items():
            commit.write(dataset, rows)
    for table in changes:
        table.compact()


@contextmanager
def _gathered_by_part(rows: DataFrame) -> Iterator[DataFrame]:
    """Repartition by ``part`` so that a load writes few files, splitting large partitions across several tasks."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        yield rows.hint("rebalance", "part")
        return
    # Stateful streaming runs without AQE and ignores the rebalance hint, so size the partitions explicitly.
    with cached(rows):
        tasks_by_part = {
            part: 1 + count // ROWS_PER_TASK
            for part, count in rows.groupBy("part").count().collect()
        }
        num_salts = nested_literal(tasks_by_part, "map<string, bigint>")[
            F.col("part").cast("string")
        ]
        yield rows.repartition(
            max(1, sum(tasks_by_part.values())),
            "part",
            F.pmod(F.xxhash64(*rows.columns), num_salts),
        )


def _count_rows(layers: LayersByPartition, layer_slice: slice = slice(None)) -> int:
    return sum(
        count
        for part_layers in layers.values()
        for _, count in part_layers[layer_slice]
    )


def _select_layers_to_compact(layers: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Select the newer half of the layers, adding older ones while each is at most twice the size of the selection."""
    start = min(len(layers) // 2, len(layers) - 2)
    while start and layers[start - 1][1] <= 2 * sum(
        count for _, count in layers[start:]
    ):
        start -= 1
    return layers[start:]
