"""Nearest-centroid search using a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998). Each dimension is quantized into a few cells, and a vector is approximated by its
cell indices. Lookup tables map those indices to lower and upper bounds on the distance to each centroid. Centroids
whose intervals overlap the lowest one are candidates, and the full vector is only needed if there are several.

The approximation also stores the vector's exact squared norm. That term is shared by all of its distances and would
otherwise account for most of their uncertainty. Approximations and vectors are stored in the same table, so looking
up a vector needs no join, and the search only sends approximations to the Python workers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import nested_literal
from filinglake.llm.batches import make_arrow_udf
from filinglake.llm.ragged import to_list_array
from filinglake.scratch import materialize

# Distance bounds sum up to four terms of this magnitude and must fit in int64.
MAX_SQUARED_DIAMETER = 1 << 61
INTERVAL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Grid:
    """Quantization grid. Cell ``c`` of dimension ``d`` is ``[edges[d, c], edges[d, c + 1])`` relative to ``origin``."""

    bits: int
    origin: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame, bits: int) -> Self:
        """Fit cell edges to the per-dimension statistics of the integer arrays in the ``vector`` column.

        For normally distributed values, the quantiles of a normal with twice the variance minimize mean cell width.
        """
        if not 1 <= bits <= 8:
            raise ValueError("A cell number has 1 to 8 bits.")
        values_df = vectors_df.select(
            F.posexplode("vector").alias("dimension", "value")
        )
        stats = (
            values_df.groupBy("dimension")
            .agg(*(f("value") for f in (F.min, F.max, F.avg, F.stddev_pop)))
            .collect()
        )
        _validate_extents(
            max_value - min_value for _, min_value, max_value, _, _ in stats
        )

        quantiles = np.array(
            [
                NormalDist(sigma=2**0.5).inv_cdf(cell / 2**bits)
                for cell in range(1, 2**bits)
            ]
        )
        # Values are integers, so cells narrower than 1 would be wasted.
        min_offsets = np.abs(np.arange(1, 2**bits) - 2 ** (bits - 1))
        origin, edges = [], []
        for _, min_value, max_value, mean, stddev in sorted(stats):
            origin.append(min(max(round(mean), min_value), max_value))
            first_edge = min_value - origin[-1]
            last_edge = max_value - origin[-1] + 1
            inner_edges = np.sign(quantiles) * np.maximum(
                np.abs(quantiles) * stddev, min_offsets
            )
            edges.append(
                [
                    first_edge,
                    *np.clip(np.ceil(inner_edges), first_edge, last_edge),
                    last_edge,
                ]
            )
        return cls(bits, np.array(origin, np.int64), np.array(edges, np.int64))

    def require_near(self, centroids: np.ndarray) -> None:
        """Raise ``ValueError`` if centroids are so far outside the grid that a squared distance could overflow."""
        points = np.vstack(
            [
                centroids,
                self.origin + self.edges[:, 0],
                self.origin + self.edges[:, -1] - 1,
            ]
        )
        _validate_extents(max(values) - min(values) for values in points.T.tolist())

    def approximate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bit-packed cell indices and its squared distance from the origin."""
        offsets = vectors - self.origin
        cells = [
            np.searchsorted(edges[1:], values, side="right")
            for edges, values in zip(self.edges, offsets.T)
        ]
        shifted = (
            np.column_stack(cells).astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        )
        return np.packbits(shifted.reshape(len(vectors), -1) & 1, axis=1), np.square(
            offsets
        ).sum(axis=1)

    def distance_intervals(
        self, codes: np.ndarray, sq_norms: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return lower and upper bounds on the squared distance from each approximated vector to each centroid."""
        unpacked = np.unpackbits(
            codes, axis=1, count=self.bits * len(self.origin)
        ).reshape(len(codes), self.bits, -1)
        cells = sum(unpacked[:, bit] << bit for bit in range(self.bits))
        intervals = (
            np.zeros((len(codes), 2, len(centroids)), np.int64)
            + sq_norms[:, None, None]
        )
        for lookup_table, dim_cells in zip(self._lookup_tables(centroids), cells.T):
            intervals += lookup_table.take(dim_cells, axis=0)
        return intervals.swapaxes(0, 1)

    def _lookup_tables(self, centroids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-dimension min and max of ``(x - c)^2 - x^2`` by cell and centroid. Both occur at cell endpoints."""
        for edges, coords in zip(self.edges, (centroids - self.origin).T):
            endpoint_values = [
                coords * (coords - 2 * endpoint[:, None])
                for endpoint in (edges[:-1], edges[1:] - 1)
            ]
            yield np.stack(
                [np.minimum(*endpoint_values), np.maximum(*endpoint_values)], axis=1
            )


@dataclass(frozen=True)
class VaFile:
    """VA-file index whose materialized ``rows`` hold ``vec_id``, ``vector`` and its ``approximation`` in ``grid``."""

    grid: Grid
    rows: DataFrame

    @classmethod
    def build(cls, vectors_df: DataFrame, bits: int) -> Self:
        """Quantize equal-length integer vectors to ``bits`` per dimension and materialize them in shared storage."""
        grid = Grid.fit(vectors_df, bits)

        def quantize_batch(batch: pa.ListArray) -> pa.StructArray:
            codes, sq_norms = grid.approximate(
                batch.flatten().to_numpy().reshape(len(batch), -1)
            )
            return pa.StructArray.from_arrays(
                [pa.array(list(map(bytes, codes))), sq_norms], ["cells", "length"]
            )

        approximation = make_arrow_udf(
            vectors_df.sparkSession, quantize_batch, "cells binary, length long"
        )("vector")
        return cls(
            grid,
            materialize(
                vectors_df.select(
                    "vec_id", "vector", approximation.alias("approximation")
                )
            ),
        )

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Return each ``vec_id`` and ``vector`` with its nearest ``cluster`` and candidate count (``contenders``).

        Ties go to the lowest centroid index. The exact squared ``distance`` is only computed if it is selected.
        """
        candidates = F.col("contenders")
        centroids_lit = to_array_literal(centroids)

        def squared_distance(cluster: Column) -> Column:
            squared_diffs = F.zip_with(
                "vector", centroids_lit[cluster], lambda x, c: (x - c) * (x - c)
            )
            return F.aggregate(
                squared_diffs, F.lit(0).cast("long"), lambda acc, x: acc + x
            )

        nearest = F.array_min(
            F.transform(
                candidates, lambda i: F.struct(squared_distance(i), i.alias("cluster"))
            )
        )
        cluster = F.when(F.size(candidates) == 1, candidates[0]).otherwise(
            nearest["cluster"]
        )
        return (
            self.rows.withColumn("contenders", self._contenders(centroids))
            .select(
                "vec_id",
                "vector",
                F.size(candidates).alias("contenders"),
                cluster.alias("cluster"),
            )
            .withColumn("distance", squared_distance(F.col("cluster")))
        )

    def _contenders(self, centroids: np.ndarray) -> Column:
        grid = self.grid

        def find_candidates(batch: pa.StructArray) -> pa.ListArray:
            cells, sq_norms = batch.flatten()
            codes = np.frombuffer(
                b"".join(cells.to_numpy(zero_copy_only=False)), np.uint8
            ).reshape(len(batch), -1)
            lower_bounds, upper_bounds = grid.distance_intervals(
                codes, sq_norms.to_numpy(), centroids
            )
            row_indices, centroid_indices = np.nonzero(
                lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
            )
            return to_list_array(
                centroid_indices.astype(np.int32), row_indices, len(batch)
            )

        batch_size = max(INTERVAL_BATCH_SIZE // len(centroids), 2**grid.bits)
        return make_arrow_udf(
            self.rows.sparkSession, find_candidates, "array<int>", batch_size
        )("approximation")


def to_array_literal(values: np.ndarray) -> Column:
    """Convert an n-dimensional integer array to a single literal in the query plan."""
    return nested_literal(
        values.tolist(), "array<" * values.ndim + "long" + ">" * values.ndim
    )


def _validate_extents(extents: Iterable[int]) -> None:
    if sum(extent**2 for extent in extents) >= MAX_SQUARED_DIAMETER:
        raise ValueError(
            "The vectors are too far apart for their squared distances to fit in 64 bits."
        )
