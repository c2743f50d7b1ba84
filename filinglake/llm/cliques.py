"""Count similarity edges within a large family of near duplicates without pairwise comparisons.

Near duplicates cluster around a center: the tokens that most of them share. Token sets close enough to the same
center are guaranteed to match each other, so they form a clique in which each document has an edge to every other.
The choice of center only affects how many sets skip pairwise comparison, never the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.batches import ColumnBatch, map_batches
from filinglake.llm.shingles import sketch
from filinglake.llm.token_groups import TokenGroup
from filinglake.scaling.joins import join_aggregate
from filinglake.scratch import materialize


def find_cliques(
    groups_df: DataFrame, representatives_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the token sets in ``groups_df`` that belong to a clique. ``representatives_df`` has one group per family.

    Output columns: ``set_id``, ``doc_id``, ``clique``, ``root`` (the clique's smallest document id) and ``links``
    (the number of documents in the clique with a different token set).
    """
    with_centers_df = join_aggregate(
        groups_df.select("family", "members"),
        _select_clique_centers(groups_df, representatives_df),
        "family",
    )
    find_members = partial(_find_members_near_center, threshold_pct=threshold_pct)
    members_df = materialize(
        map_batches(
            with_centers_df,
            find_members,
            "clique long, set_id long, doc_id long, copies long",
        )
    )
    totals_df = members_df.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    return join_aggregate(members_df, totals_df, "clique").selectExpr(
        "set_id", "doc_id", "clique", "root", "total - copies AS links"
    )


def _select_clique_centers(
    groups_df: DataFrame, representatives_df: DataFrame
) -> DataFrame:
    """Select the ``centre`` and ``clique`` for each family.

    Duplicates of a text form one family per LSH band of its sketch. All of them use the largest family's center.
    """
    candidates_df = materialize(
        map_batches(
            representatives_df,
            _compute_candidate_centers,
            "clique long, centre array<long>, bands array<long>",
        )
    )
    selected_df = (
        candidates_df.select("clique", F.explode("bands").alias("family"))
        .join(groups_df.groupBy(F.col("family").alias("clique")).count(), "clique")
        .groupBy("family")
        .agg(F.max(F.struct("count", "clique"))["clique"].alias("clique"))
    )
    return materialize(selected_df.join(candidates_df.drop("bands"), "clique"))


def _compute_candidate_centers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for family, group in zip(
            batch["family"].to_pylist(), TokenGroup.each_in(batch["members"])
        ):
            center = group.centre()
            yield {
                "clique": [family],
                "centre": [center],
                "bands": [np.append(sketch(center), family)],
            }


def _find_members_near_center(
    batches: Iterable[pa.RecordBatch], threshold_pct: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        groups = TokenGroup.each_in(batch["members"])
        for clique, center, group in zip(
            batch["clique"].to_pylist(), batch["centre"], groups
        ):
            is_near_center = group.close_to(center.values.to_numpy(), threshold_pct)
            yield {
                "clique": np.full(is_near_center.sum(), clique),
                "set_id": group.set_ids[is_near_center],
                "doc_id": group.doc_ids[is_near_center],
                "copies": group.copies[is_near_center],
            }
