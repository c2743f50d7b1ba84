"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

Each year's profiles are partitioned into cells of bounded size by splitting oversized cells at quantiles
of their widest dimension. A profile is first searched within its own cell. This gives an upper bound on
the distance to its neighbours, so it is then replicated only to the other cells within that radius.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize
from filinglake.session import get_fixed_partition_count

CELL_SIZE = 2_048
SITES_PER_BLOCK = 128
MAX_SLABS = 6
# Divisible by every slab count up to MAX_SLABS, so a cell can always be split at evenly spaced quantiles.
QUANTILE_STEPS = 60


def find_nearest_peers(
    profiles: DataFrame, dimensions: int, num_peers: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the nearest other companies in the same year for each ``cik``, ``fiscal_year`` and ``profile``.

    ``profiles`` is read twice, so it should be materialized. Ties are broken by the lowest ``peer_cik``. Among
    identical profiles, only the lowest ``num_peers + 1`` ids can therefore be peers, so only those are searched.
    """
    k = num_peers + 1
    duplicates_window = Window.partitionBy("fiscal_year", "profile").orderBy("cik")
    points = (
        profiles.withColumn("copy", F.row_number().over(duplicates_window))
        .filter(F.col("copy") <= k)
        .withColumn("cell", F.expr("string(fiscal_year)"))
    )
    points, splits_by_level = _split_into_cells(
        materialize(points), dimensions, max(cell_size, 2 * k)
    )
    queries = points.filter("copy = 1").select("fiscal_year", "profile", "cell")
    neighbours = _search_cells(queries, points, k)
    if splits_by_level:
        neighbours = _search_neighbouring_cells(
            materialize(neighbours), points, splits_by_level, k
        )
    peers_expr = f"posexplode(slice(filter(nearest, peer -> peer.cik != cik), 1, {num_peers})) AS (place, peer)"
    return (
        join_aggregate(profiles, neighbours, ["fiscal_year", "profile"])
        .selectExpr("cik", "fiscal_year", peers_expr)
        .selectExpr(
            "cik",
            "fiscal_year",
            "place + 1 AS peer_rank",
            "peer.cik AS peer_cik",
            "peer.distance",
        )
    )


def _split_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the ``axis`` and ``cuts`` of the cells split at each level."""
    widths_expr = ", ".join(
        f"max(profile[{axis}]) - min(profile[{axis}])" for axis in range(dimensions)
    )
    probabilities = [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS)]
    cuts_expr = f"transform(sequence(1, slabs - 1), slab -> quantiles[int(slab * {QUANTILE_STEPS} / slabs)]) AS cuts"
    splits_by_level = []
    while True:
        oversized_cells = (
            points.groupBy("cell")
            .agg(F.count("*").alias("size"), F.expr(f"array({widths_expr}) AS widths"))
            .filter(F.col("size") > cell_size)
            .selectExpr(
                "cell",
                "int(array_position(widths, array_max(widths))) - 1 AS axis",
                f"int(least(ceil(1.1 * size / {cell_size}), {MAX_SLABS})) AS slabs",
            )
        )
        if oversized_cells.isEmpty():
            return points, splits_by_level
        splits = materialize(
            join_aggregate(points, oversized_cells, "cell")
            .groupBy("cell", "axis", "slabs")
            .agg(
                F.percentile_approx(F.expr("profile[axis]"), probabilities).alias(
                    "quantiles"
                )
            )
            .selectExpr("cell", "axis", cuts_expr)
        )
        splits_by_level.append(splits)
        # Hash points that lie exactly on a cut across the adjacent slabs, so ties cannot keep a cell oversized.
        slab_expr = f"first_slab + pmod(xxhash64(cik, {len(splits_by_level)}), last_slab - first_slab + 1)"
        points = materialize(_assign_child_cells(points, splits, "0", slab_expr))


def _assign_child_cells(
    df: DataFrame, splits: DataFrame, radius_expr: str, slab_expr: str
) -> DataFrame:
    """Assign rows to child cells, using ``slab_expr`` to select among the slabs within ``radius_expr`` of a profile."""
    return (
        df.join(splits, "cell", "left")
        .selectExpr(
            *df.columns,
            f"array_size(filter(cuts, cut -> profile[axis] - cut > {radius_expr})) AS first_slab",
            f"array_size(filter(cuts, cut -> cut - profile[axis] <= {radius_expr})) AS last_slab",
        )
        .selectExpr(*df.columns, f"{slab_expr} AS slab")
        .withColumn("cell", F.concat_ws("/", "cell", "slab"))
        .drop("slab")
    )


def _search_neighbouring_cells(
    local_matches: DataFrame,
    points: DataFrame,
    splits_by_level: list[DataFrame],
    k: int,
) -> DataFrame:
    radius_expr = f"coalesce(get(nearest, {k - 1}).distance * (1 + 1e-12), double('infinity')) AS reach"
    queries = local_matches.selectExpr(
        "fiscal_year",
        "profile",
        "cell AS home",
        radius_expr,
        "string(fiscal_year) AS cell",
    )
    for splits in splits_by_level:
        queries = _assign_child_cells(
            queries, splits, "reach", "explode_outer(sequence(first_slab, last_slab))"
        )
    cross_cell_matches = _search_cells(
        queries.filter("cell != home").select("fiscal_year", "profile", "cell"),
        points,
        k,
    )
    return (
        local_matches.unionByName(cross_cell_matches)
        .selectExpr("fiscal_year", "profile", "explode(nearest) AS peer")
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY fiscal_year, profile ORDER BY peer)"
            ),
        )
        .filter(F.col("place") <= k)
        .groupBy("fiscal_year", "profile")
        .agg(F.expr("sort_array(collect_list(peer)) AS nearest"))
    )


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Add a ``nearest`` column with up to ``k`` closest points in each query's cell, sorted by distance."""

    def search_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("cik")
        ciks = points["cik"].to_numpy()
        num_neighbours = min(k, len(points))
        distances = np.empty((len(queries), num_neighbours))
        indices = np.empty((len(queries), num_neighbours), np.int64)
        if distances.size:
            query_coords, point_coords = (
                pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
                for vectors in (queries["profile"], points["point"])
            )
            for start in range(0, len(queries), SITES_PER_BLOCK):
                block = slice(start, start + SITES_PER_BLOCK)
                distances[block], indices[block] = find_k_nearest(
                    query_coords[block], point_coords, num_neighbours
                )
        offsets = np.arange(len(queries) + 1, dtype=np.int32) * num_neighbours
        result = queries.append_column(
            "distance", pa.ListArray.from_arrays(offsets, distances.ravel())
        )
        return result.append_column(
            "cik", pa.ListArray.from_arrays(offsets, ciks[indices.ravel()])
        )

    def find_k_nearest(
        query_coords: np.ndarray, point_coords: np.ndarray, num_neighbours: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(
            sum(
                np.subtract.outer(q, p) ** 2
                for q, p in zip(query_coords.T, point_coords.T)
            )
        )
        # Sort all points up to and including the k-th smallest distance, so ties are broken by the lowest index.
        rows, columns = np.nonzero(
            distances
            <= np.partition(distances, num_neighbours - 1)[:, [num_neighbours - 1]]
        )
        sorted_columns = columns[np.lexsort((distances[rows, columns], rows))]
        indices = sorted_columns[
            np.searchsorted(rows, np.arange(len(distances)))[:, None]
            + np.arange(num_neighbours)
        ]
        return np.take_along_axis(distances, indices, axis=1), indices

    schema = "fiscal_year int, profile array<double>, cell string, distance array<double>, cik array<bigint>"
    candidates = points.selectExpr("cell AS point_cell", "cik", "profile AS point")
    # The rows are small but expensive to search, so the partitions must not be coalesced by size.
    num_partitions = get_fixed_partition_count(queries.sparkSession)
    return (
        queries.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(
            candidates.repartition(num_partitions, "point_cell").groupBy("point_cell")
        )
        .applyInArrow(search_cell, schema)
        .selectExpr(
            "fiscal_year", "profile", "cell", "arrays_zip(distance, cik) AS nearest"
        )
    )
