"""Connected components, for grouping transitively linked ids.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). In practice the number of iterations is logarithmic
in the graph's diameter, and no step collects a node's full adjacency list.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize


def build_edges_by_shared_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build edges connecting all nodes with the same ``key_cols`` values, one per node rather than one per pair."""
    roots_df = df.groupBy(*key_cols).agg(F.min(node_col).alias("root"))
    return join_aggregate(df, roots_df, key_cols).select(
        F.col(node_col).alias("node"), "root"
    )


def connected_components(id_pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes, including all isolated nodes, are omitted from the result.
    """
    edges_df = (
        id_pairs_df.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    edges_df = materialize(_compress_paths_within_batches(edges_df))
    while not _has_converged(edges_df):
        edges_df = materialize(
            _compress_paths_within_batches(
                _small_star(materialize(_large_star(edges_df)))
            )
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return (
        join_aggregate(edges_df, min_neighbour_df, "root", "left")
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    new_edges_df = join_aggregate(edges_df, min_neighbour_df, "node").selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, points)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _compress_paths_within_batches(edges_df: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch, which preserves components and reduces the number of iterations."""

    def compress_batches(batches):
        for batch in batches:
            parents = {}
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                min_root, max_root = sorted(
                    find_root(parents, endpoint) for endpoint in edge
                )
                if min_root != max_root:
                    parents[max_root] = min_root
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(parents, node) for node in nodes]],
                schema=batch.schema,
            )

    def find_root(parents, node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    return edges_df.mapInArrow(compress_batches, edges_df.schema)
