"""Link the names that consecutive reports use for the same segment or region, using strict, verifiable rules.

A *breakdown* is one kind of table for one company, or for one series of a trust. Names are compared only between two
consecutive reports of a breakdown, and only if they are missing from one of the two. No step collects a whole breakdown
into one partition, so one with many reports is spread over many tasks. See ``name_matching`` for the fuzzy counterpart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import TOTAL
from filinglake.functions.names import name_key
from filinglake.scaling.components import connected_components
from filinglake.scaling.joins import broadcast_if_small, join_aggregate
from filinglake.scaling.ranking import rank_values
from filinglake.scratch import materialize

REPORT = ("report", "cik", "series_id", "filing_date")
ITEM_COLUMNS = ("kind", "name", "year", "value")
# With no overlapping years, names match if they are within this edit distance and their latest values within this ratio.
MAX_EDITS, MAX_GROWTH = 2, 2


def aggregate_report_figures(disclosures: DataFrame, archived: DataFrame) -> DataFrame:
    """Sum ``value`` by ``report``, ``kind``, ``name_key`` and ``year``, excluding totals and incomplete items.

    A report is identified by its filing URL, or by its id if it comes from ``archived``.
    """
    recent_lines = disclosures.withColumnRenamed("filing_url", "report")
    archived_lines = archived.selectExpr(
        "string(report_id) AS report",
        "cik",
        "series_id",
        "filing_date",
        "inline(lines)",
    )
    return (
        recent_lines.select(*REPORT, *ITEM_COLUMNS)
        .unionByName(archived_lines)
        .dropna(subset=ITEM_COLUMNS)
        .withColumn("name_key", name_key("name"))
        .filter("name_key != '' AND NOT startswith(name_key, 'total')")
        .groupBy(
            "report", "kind", "name_key", "year", "cik", "series_id", "filing_date"
        )
        .agg(F.sum("value").cast(TOTAL).alias("value"))
    )


def assign_canonical_keys(figures: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add ``canonical_key`` to the output of :func:`aggregate_report_figures`.

    The canonical key of a group of linked keys is the one from the latest report; ties go to the smallest key.

    Keys that are equal or share a ``meaning`` in the glossary are always linked. Between consecutive reports, two keys
    with no such counterpart in the other report match if their values are equal in all overlapping years and not all
    zero. With no overlapping years, they match if they are spelled almost identically and their latest values are
    positive and similar in magnitude. A match becomes a link only if it is one-to-one between the two reports.
    """
    meanings = glossary.groupBy("name_key").agg(F.min("meaning").alias("meaning"))
    # Equal keys and synonyms share a concept id. Keys never contain "=", so they cannot collide with meanings.
    concept_figures = materialize(
        figures.join(broadcast_if_small(meanings), "name_key", "left")
        .withColumn("breakdown", F.to_json(F.struct("cik", "series_id", "kind")))
        .withColumn(
            "concept", F.expr("breakdown || coalesce('=' || meaning, name_key)")
        )
        .withColumn("filed", F.struct("filing_date", "report"))
    )
    report_ranks = rank_values(
        concept_figures.select("breakdown", "filed").distinct(), ["breakdown"], "filed"
    )
    values_by_year = F.expr(
        "map_from_entries(collect_list(struct(year, value))) AS by_year"
    )
    mentions = materialize(
        concept_figures.groupBy("breakdown", "filed", "concept", "name_key")
        .agg(values_by_year, F.expr("max_by(value, year) AS size"))
        .join(
            report_ranks.selectExpr("breakdown", "filed", "below AS report_no"),
            ["breakdown", "filed"],
        )
    )
    components = connected_components(_find_rename_pairs(mentions)).withColumnRenamed(
        "node", "concept"
    )
    concepts = (
        mentions.groupBy("concept")
        .agg(F.expr("min(struct(-report_no, name_key)) AS newest"))
        .join(components, "concept", "left")
        .withColumn("root", F.coalesce("root", "concept"))
    )
    canonical = join_aggregate(
        concepts,
        concepts.groupBy("root").agg(F.expr("min(newest).name_key AS canonical_key")),
        "root",
    )
    return join_aggregate(concept_figures, canonical, "concept").select(
        *figures.columns, "canonical_key"
    )


def build_continuous_series(linked_figures: DataFrame) -> DataFrame:
    """Return the ``revenue`` per canonical key and year, taken from the latest ``report`` that covers that year."""
    group_keys = ("cik", "series_id", "kind", "canonical_key", "year")
    revenue_by_report = linked_figures.groupBy(
        *group_keys, "filing_date", "report"
    ).agg(F.sum("value").alias("revenue"))
    latest = revenue_by_report.groupBy(*group_keys).agg(
        F.max(F.struct("filing_date", "report", "revenue")).alias("latest")
    )
    return latest.select(
        *group_keys, "latest.revenue", "latest.report", "latest.filing_date"
    )


def _find_rename_pairs(mentions: DataFrame) -> DataFrame:
    """Return the concept pairs that match one-to-one within a ``turn``, the transition from one report to the next."""
    transition_keys = ["breakdown", "turn"]
    concept_window = Window.partitionBy(*transition_keys, "concept")
    unmatched = (
        mentions.withColumn("is_earlier", F.explode(F.lit([True, False])))
        .withColumn("turn", F.expr("report_no + int(is_earlier)"))
        .repartition(*transition_keys)
        .withColumn(
            "alone",
            F.min("is_earlier").over(concept_window)
            == F.max("is_earlier").over(concept_window),
        )
        .filter("alone")
        .select(
            *transition_keys,
            "is_earlier",
            F.struct("name_key", "concept", "by_year", "size").alias("line"),
        )
    )
    old_lines, new_lines = (
        unmatched.filter(F.col("is_earlier") == is_earlier).select(
            *transition_keys, F.col("line").alias(side)
        )
        for side, is_earlier in (("old", True), ("new", False))
    )
    shared_years = "array_intersect(map_keys(old.by_year), map_keys(new.by_year))"
    is_match = f"""IF(size({shared_years}) > 0,
        forall({shared_years}, y -> old.by_year[y] = new.by_year[y]) AND exists({shared_years}, y -> old.by_year[y] != 0),
        least(old.size, new.size) > 0 AND greatest(old.size, new.size) <= {MAX_GROWTH} * least(old.size, new.size)
            AND levenshtein(old.name_key, new.name_key, {MAX_EDITS}) >= 0)"""
    match_counts = (
        F.count("*").over(Window.partitionBy(*transition_keys, f"{side}.name_key"))
        for side in ("old", "new")
    )
    matched = (
        old_lines.join(new_lines, transition_keys)
        .filter(is_match)
        .withColumn("matches", F.greatest(*match_counts))
    )
    return matched.filter("matches = 1").selectExpr(
        "old.concept AS old", "new.concept AS new"
    )
