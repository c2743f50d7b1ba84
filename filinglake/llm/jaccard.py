"""Exact Jaccard similarity self-join of documents on their word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Identical shingle sets are deduplicated. Sets with too many exclusive tokens to match any other set are pruned.
2. The remaining sets are partitioned into groups of similar sets, and each group's token union is stored.
3. The token-group matrix shows which of a member's tokens occur in other groups, and the member's rarest tokens
   select the candidate groups.
4. A member's overlap with a candidate group's union is an upper bound on its similarity to every set in that group.
   It is compared with the group's members only if that bound reaches the threshold.

The sketches used for grouping affect only performance, never the result. Group size is bounded, so a large family of
near-duplicates is spread over many groups and tasks, and a comparison returns one row per member, not per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import sql_name
from filinglake.llm.batches import ColumnBatch, rows_to_columns, map_batches, map_groups
from filinglake.llm.cliques import find_cliques
from filinglake.llm.shingles import (
    count_exclusive_tokens,
    profile,
    compute_shingle_sets,
)
from filinglake.llm.token_groups import (
    TOKEN_GROUP_SCHEMA,
    Link,
    TokenGroup,
    links_between,
    links_within,
)
from filinglake.scaling.components import connected_components
from filinglake.scaling.joins import broadcast_if_small, join_aggregate
from filinglake.scratch import empty, materialize

LINK_COLUMNS = ("set_id", "doc_id", "root", "links")
LINKS_SCHEMA = ", ".join(f"{name} long" for name in LINK_COLUMNS)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the join. Sets of ``width``-word shingles are linked if their similarity is at least ``threshold_pct``.

    Groups are capped at roughly ``group_sets`` sets or ``group_tokens`` tokens; this affects only speed and memory.
    """

    width: int = 5
    threshold_pct: int = 75
    group_sets: int = 256
    group_tokens: int = 1 << 19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold_pct <= 100:
            raise ValueError(
                "A shingle has at least one word, and the threshold is above 0 and at most 100."
            )


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the number of other rows
    directly linked to it. Near-duplicates tightly clustered around one centre are counted without pairwise comparison;
    the rest are compared with their whole family. If ``count_links`` is false, comparisons between groups already
    known to be connected are skipped.

    Shingles come from :func:`compute_shingle_sets` and are compared by 64-bit hash. Rows whose text is null or has no
    words have no links. Rows with a null id have no links and a null component. Rows that share an id are in the same
    component. Long texts are not truncated, and empty input yields empty output.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiled = documents.select(
        "doc_id", _row_key(), profile(documents, similarity.width).alias("set")
    )
    rows = materialize(profiled.select("doc_id", "set_id", "set.*"))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = materialize(
        rows.filter(is_eligible)
        .groupBy("fingerprint", "code", "n_shingles", "sketch")
        .agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    links = _find_links(
        documents,
        _assign_families(_filter_candidate_sets(documents, sets, similarity)),
        similarity,
        count_links,
    )

    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    nodes = sets.join(degrees, "set_id", "left").selectExpr(
        "fingerprint", "doc_id AS node", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    edges = links.select("doc_id", "root").union(
        _build_duplicate_id_edges(rows.filter(is_eligible), sets)
    )
    nodes = nodes.join(connected_components(edges), "node", "left")
    rows = rows.withColumn("fingerprint", F.when(is_eligible, F.col("fingerprint")))
    return join_aggregate(rows, nodes, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "node", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each :func:`jaccard_join` component unchanged.

    If several rows share that id, one whose text sorts last is kept. All rows with a null id are kept.
    """
    id_stats = (
        jaccard_join(documents, similarity, count_links=False)
        .groupBy("doc_id")
        .agg(
            F.bool_and(F.col("doc_id") == F.col("component_id")).alias("leads"),
            F.count("*").alias("rows"),
        )
    )
    affected_ids = materialize(
        id_stats.filter("doc_id IS NOT NULL AND (NOT leads OR rows > 1)")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    unaffected_rows = filter_by_ids(affected_ids, "left_anti")
    duplicate_root_ids = affected_ids.filter("leads")
    if duplicate_root_ids.isEmpty():
        return unaffected_rows
    max_text_row = F.max_by(
        F.struct(*map(sql_name, documents.columns)), F.struct("text")
    ).alias("row")
    return unaffected_rows.union(
        filter_by_ids(duplicate_root_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )


def _row_key() -> Column:
    """Return a hash key for each row. The smallest key among a set's rows is used as the set's id."""
    return F.xxhash64("doc_id", "text").alias("set_id")


def _filter_candidate_sets(
    documents: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the sets that share enough tokens with the rest of the corpus to possibly reach the threshold."""
    total_tokens = sets.agg(F.sum("n_shingles")).first()[0] or 0
    sets_with_counts = sets.join(
        count_exclusive_tokens(documents, similarity.width, total_tokens),
        "code",
        "left",
    )
    shared_count = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    candidates = sets_with_counts.filter(
        100 * shared_count >= similarity.threshold_pct * F.col("n_shingles")
    )
    return materialize(
        candidates.select("set_id", "doc_id", "copies", "n_shingles", "sketch")
    )


def _assign_families(sets: DataFrame) -> DataFrame:
    """Use each set's most common sketch band as its ``family``, which buckets near-duplicates under a few keys."""
    bands = sets.withColumn("family", F.explode("sketch")).drop("sketch")
    return materialize(
        join_aggregate(bands, bands.groupBy("family").count(), "family")
        .groupBy("set_id", "doc_id", "copies", "n_shingles")
        .agg(F.max(F.struct("count", "family"))["family"].alias("family"))
        .withColumn("connected", F.lit(False))
    )


def _find_links(
    documents: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    known_links = empty(documents.sparkSession, LINKS_SCHEMA)
    large_families = materialize(
        _assign_groups(members, similarity).filter("parts > 1")
    )
    if not large_families.isEmpty():
        groups = _build_groups(documents, large_families, similarity)
        if count_links:
            cliques = materialize(
                find_cliques(
                    groups, _first_group_per_family(groups), similarity.threshold_pct
                )
            )
            known_links = cliques.select(*LINK_COLUMNS)
            members = _reassign_families(
                members.join(cliques.select("set_id", "clique"), "set_id", "left"),
                "clique",
            )
        else:
            known_links = _link_to_first_groups(groups, similarity)
            members = _reassign_families(
                members.join(_find_component_roots(known_links), "doc_id", "left"),
                "root",
            )

    groups = _build_groups(
        documents, materialize(_assign_groups(members, similarity)), similarity
    )
    intra_group_links = _compare_groups(
        groups.filter("label = group_id").select("members"), links_within, similarity
    )
    inter_group_links = _compare_groups(
        _candidate_pairs(groups, similarity), links_between, similarity
    )
    return materialize(known_links.union(intra_group_links).union(inter_group_links))


def _assign_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each family into size-bounded groups. Groups with the same ``label`` need not be compared with each other."""
    capacity_fraction = F.greatest(
        F.col("n_shingles") / similarity.group_tokens, F.lit(1 / similarity.group_sets)
    )
    group_counts = members.groupBy("family").agg(
        F.ceil(F.sum(capacity_fraction)).alias("parts")
    )
    return (
        join_aggregate(members, group_counts, "family")
        .withColumn("group_id", F.xxhash64("family", F.pmod("set_id", "parts")))
        .withColumn("label", F.expr("IF(connected, family, group_id)"))
    )


def _build_groups(
    documents: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    assignments = broadcast_if_small(
        members.select("set_id", "doc_id", "copies", "family", "group_id", "label")
    )
    texts = documents.select(_row_key(), F.col("text").cast("binary")).join(
        assignments, "set_id"
    )
    build_fn = partial(_build_group, width=similarity.width)
    return materialize(
        map_groups(
            texts,
            "group_id",
            build_fn,
            f"family long, group_id long, label long, members {TOKEN_GROUP_SCHEMA}",
        )
    )


def _build_group(batches: Iterable[pa.RecordBatch], width: int) -> ColumnBatch:
    columns = rows_to_columns(
        list(
            {
                row["set_id"]: row for batch in batches for row in batch.to_pylist()
            }.values()
        )
    )
    group = TokenGroup.of(
        columns["set_id"],
        columns["doc_id"],
        columns["copies"],
        compute_shingle_sets(columns["text"], width),
    )
    return {name: columns[name][:1] for name in ("family", "group_id", "label")} | {
        "members": [vars(group)]
    }


def _candidate_pairs(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the pairs of groups that share a probe token, pruned to the members and tokens that could form a link."""
    matrix = groups.select(
        "group_id", "label", F.explode("members.tokens").alias("token")
    )
    cross_label_tokens = (
        matrix.groupBy("token")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("label") < F.max("label")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    shared_tokens = F.collect_list(F.struct("token", "frequency")).alias("shared")
    overlapping_groups = groups.join(
        join_aggregate(matrix, cross_label_tokens, "token")
        .groupBy("group_id")
        .agg(shared_tokens),
        "group_id",
    )
    prune_fn = partial(_prune_group_tokens, threshold_pct=similarity.threshold_pct)
    pruned_groups = materialize(
        map_batches(
            overlapping_groups,
            prune_fn,
            f"label long, members {TOKEN_GROUP_SCHEMA}, probes array<long>",
        )
    )

    probes = pruned_groups.select(
        "label", F.explode("probes").alias("token")
    ).distinct()
    pairs = (
        probes.toDF("low", "token")
        .join(probes.toDF("high", "token"), "token")
        .filter("low < high")
    )
    return (
        pairs.select("low", "high")
        .distinct()
        .join(pruned_groups.selectExpr("label AS low", "members AS one"), "low")
        .join(pruned_groups.selectExpr("label AS high", "members AS other"), "high")
        .select("one", "other")
    )


def _prune_group_tokens(
    batches: Iterable[pa.RecordBatch], threshold_pct: int
) -> Iterator[ColumnBatch]:
    for batch in batches:
        rows, labels = [], batch["label"].to_pylist()
        for label, group, shared_tokens in zip(
            labels, TokenGroup.each_in(batch["members"]), batch["shared"]
        ):
            tokens, frequencies = (
                column.to_numpy() for column in shared_tokens.values.flatten()
            )
            frequency_by_token = np.zeros(len(group.tokens), np.int64)
            frequency_by_token[np.searchsorted(group.tokens, tokens)] = frequencies
            pruned_group = group.narrowed(frequency_by_token > 0, threshold_pct)
            if len(pruned_group.sizes):
                probes = pruned_group.probes(
                    frequency_by_token[frequency_by_token > 0], threshold_pct
                )
                rows.append(
                    {"label": label, "members": vars(pruned_group), "probes": probes}
                )
        if rows:
            yield rows_to_columns(rows)


def _compare_groups(
    groups: DataFrame,
    compare_fn: Callable[..., Iterable[Link]],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Call ``compare_fn`` on each row's groups, one per column, and return the resulting links."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            rows = zip(*map(TokenGroup.each_in, batch.columns))
            if links := [
                link
                for row in rows
                for link in compare_fn(*row, similarity.threshold_pct)
            ]:
                yield dict(zip(LINK_COLUMNS, zip(*links)))

    return map_batches(groups, compare_batches, LINKS_SCHEMA)


def _first_group_per_family(groups: DataFrame) -> DataFrame:
    """Return the group with the smallest ``group_id`` in each family."""
    first_ids = groups.groupBy("family").agg(F.min("group_id").alias("group_id"))
    return materialize(groups.join(first_ids.select("group_id"), "group_id"))


def _link_to_first_groups(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link most near-duplicates cheaply: within each group, against its family's first group, and between first groups."""
    first_groups = _first_group_per_family(groups)
    groups_with_first = join_aggregate(
        groups,
        first_groups.selectExpr("family", "group_id AS first_id", "members AS first"),
        "family",
    )
    pairs = (
        groups_with_first.filter("group_id != first_id")
        .select("members", "first")
        .union(_candidate_pairs(first_groups, similarity))
    )
    intra_group_links = _compare_groups(
        groups.select("members"), links_within, similarity
    )
    return materialize(
        intra_group_links.union(_compare_groups(pairs, links_between, similarity))
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map every linked document to its ``root``, the smallest id in its connected component."""
    non_root_nodes = connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    return non_root_nodes.union(non_root_nodes.select("root", "root").distinct())


def _reassign_families(members: DataFrame, key_col: str) -> DataFrame:
    """Move sets with the same non-null value of ``key_col`` into their own family, and mark them as connected."""
    is_connected = F.col(key_col).isNotNull()
    family = F.when(is_connected, F.xxhash64(key_col)).otherwise(F.col("family"))
    return members.withColumns({"family": family, "connected": is_connected})


def _build_duplicate_id_edges(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Build edges from each duplicated ``doc_id`` to the smallest ``doc_id`` of every set its rows belong to."""
    duplicate_ids = materialize(rows.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return empty(rows.sparkSession, "doc_id long, root long")
    set_roots = sets.selectExpr("fingerprint", "doc_id AS root")
    return (
        rows.join(duplicate_ids, "doc_id")
        .join(set_roots, "fingerprint")
        .select("doc_id", "root")
    )
