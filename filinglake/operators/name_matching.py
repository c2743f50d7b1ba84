"""Fuzzy-match segment and region names across reports, handling spelling variants, synonyms and renames.

A *breakdown* is one kind of table for one company, or for one series of a trust, tracked across consecutive reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import TOTAL
from filinglake.functions.identifiers import extract_accession_folder
from filinglake.functions.names import is_total_line, loose_name_key, name_key
from filinglake.scaling.components import connected_components
from filinglake.scaling.joins import broadcast_if_small, join_aggregate, union_all
from filinglake.scratch import materialize

# Canonical regions and their aliases, as loose name keys. Filers are US-based, so "domestic" means the United States.
REGION_SYNONYMS = {
    "unitedstates": ("us", "usa", "unitedstatesofamerica", "domestic"),
    "unitedkingdom": ("uk", "greatbritain"),
    "china": ("prc", "peoplesrepublicofchina", "mainlandchina"),
    "turkiye": ("turkey",),
    "emea": ("europemiddleeastafrica",),
    "asiapacific": ("apac",),
    "latinamerica": ("latam",),
    "restofworld": ("row", "othercountries", "allothercountries", "otherinternational"),
}

# Signals that a new name replaces a discontinued one, strongest first.
RENAME_SIGNALS = ("same_figure", "similar_spelling", "same_place")
# Two figures for the same year count as equal up to the first ratio, and as conflicting above the second.
SAME_FIGURE, OTHER_FIGURE = 1.002, 1.05
# With no overlapping years, two lines match only if their figures for the nearest years are within this ratio.
MAX_SIZE_RATIO = 1.5


def with_series_ids(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the ``series_id`` from the latest notice for each line's filing, or null if the company has no series."""
    latest_series = notices.groupBy("cik", "accession_folder").agg(
        F.max_by("series_id", "entry_id").alias("series_id")
    )
    folder = extract_accession_folder("filing_url")
    return lines.withColumn("accession_folder", folder).join(
        latest_series, ["cik", "accession_folder"], "left"
    )


def union_archived_lines(lines: DataFrame, archived_reports: DataFrame) -> DataFrame:
    """Append the lines of archived reports, with ``filing_url`` set to ``archived/<report_id>``.

    Archived reports have no stored scale, so they use that of the breakdown's earliest document, defaulting to 1.
    """
    join_keys = ["cik", "series", "kind"]
    series = F.expr("coalesce(string(series_id), '')")
    scales = lines.withColumn("series", series).groupBy(*join_keys)
    scales = scales.agg(
        F.expr("min_by(scale, struct(filing_date, filing_url)) AS scale")
    )
    archived_lines = archived_reports.selectExpr(
        "cik",
        "series_id",
        "filing_date",
        "'archived/' || report_id AS filing_url",
        "inline(array_distinct(lines))",
    ).dropna(subset=["kind", "name", "year", "value"])
    archived_lines = join_aggregate(
        archived_lines.withColumn("series", series), scales, join_keys, "left"
    ).withColumns(
        {
            "revenue": F.expr(f"CAST(value * coalesce(scale, 1) AS {TOTAL})"),
            "is_total": is_total_line("trim(name)"),
        }
    )
    return union_all([lines, archived_lines])


def match_names(lines: DataFrame, glossary: DataFrame) -> DataFrame:
    """Build one continuous revenue series per business segment or region.

    Names are equal if they differ only in case, punctuation or accents, have the same ``meaning`` in the glossary,
    or are synonyms for a region. In addition, a discontinued name is linked to one that first appears in the next
    report if that report repeats its figure for an earlier year, spells it almost identically, or, for a segment,
    lists it between the same neighbours. Names are never linked if their figures for a year conflict, after adjusting
    for a recast of the whole table, or, with no overlapping years, if their figures differ too much in magnitude.

    Returns one row per series and year, from the latest report with a figure: the trust's ``series_id`` if any,
    ``series_key``, the latest ``series_name``, the ``printed_name``, the ``revenue`` in dollars, and the match type
    in ``matched_by``.
    """
    mentions = materialize(_aggregate_name_mentions(lines, glossary))
    renames = materialize(_find_renames(materialize(_find_rename_candidates(mentions))))
    components = connected_components(
        renames.select("name_id", "new_id")
    ).withColumnRenamed("node", "name_id")
    matched_by = """CASE WHEN name_id != newest.name_id THEN sign
                         WHEN spelling != newest.spelling THEN 'synonym'
                         WHEN name != newest.name THEN 'respelling'
                         ELSE 'same_name' END AS matched_by"""
    latest_name = "max_by(struct(name_id, name_key, spelling, name), report_no) OVER (PARTITION BY chain) AS newest"
    return (
        mentions.join(components, "name_id", "left")
        .join(renames, "name_id", "left")
        .withColumn("chain", F.coalesce("root", "name_id"))
        .selectExpr("*", latest_name)
        .selectExpr("*", "explode(figures) AS (year, revenue)")
        .withColumn(
            "age",
            F.expr("rank() OVER (PARTITION BY chain, year ORDER BY report_no DESC)"),
        )
        .filter("age = 1")
        .selectExpr(
            "cik",
            "series_id",
            "kind",
            "newest.name_key AS series_key",
            "year",
            "newest.name AS series_name",
            "name AS printed_name",
            matched_by,
            "revenue",
            "filing_url",
        )
    )


def _aggregate_name_mentions(lines: DataFrame, glossary: DataFrame) -> DataFrame:
    """Aggregate to one row per report and name, with its ``figures`` by year, ``place`` in the table and ``report_no``."""
    meanings = glossary.groupBy(F.col("name_key").alias("glossary_key")).agg(
        F.min("meaning").alias("meaning")
    )
    synonyms = [
        F.lit(name)
        for region, aliases in REGION_SYNONYMS.items()
        for alias in aliases
        for name in (alias, region)
    ]
    canonical_region = F.when(
        F.expr("kind = 'geographic'"),
        F.try_element_at(F.create_map(*synonyms), "name_key"),
    )
    mention_keys = ["cik", "series_id", "kind", "filing_date", "filing_url", "name_key"]
    table_window = "PARTITION BY breakdown, filing_url"
    neighbours = ", ".join(
        f"{func}(name_key, 1, '') OVER ({table_window} ORDER BY row_pos)"
        for func in ("lag", "lead")
    )
    position_key = f"concat_ws('/', count(*) OVER ({table_window}), {neighbours})"
    return (
        lines.filter("NOT is_total AND name NOT RLIKE '(?i)elimination'")
        .withColumns(
            {"spelling": loose_name_key("name"), "glossary_key": name_key("name")}
        )
        .join(broadcast_if_small(meanings), "glossary_key", "left")
        .withColumn("name_key", F.coalesce(loose_name_key("meaning"), "spelling"))
        .withColumn("name_key", F.coalesce(canonical_region, "name_key"))
        .groupBy(*mention_keys, "year")
        .agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.expr("min(struct(row_pos, name, spelling)) AS printed"),
        )
        .groupBy(*mention_keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(year, revenue))) AS figures"),
            F.expr("min(printed) AS printed"),
        )
        .selectExpr(
            *mention_keys,
            "concat_ws('/', cik, series_id, kind) AS breakdown",
            "printed.*",
            "figures",
        )
        .selectExpr(
            "*",
            "breakdown || '/' || name_key AS name_id",
            "dense_rank() OVER (PARTITION BY breakdown ORDER BY filing_date, filing_url) AS report_no",
            f"IF(count(row_pos) OVER ({table_window}) > 1, {position_key}, NULL) AS place",
        )
    )


def _find_rename_candidates(mentions: DataFrame) -> DataFrame:
    """Return each name's first and last mention, keyed by ``turn``, the transition from one report to the next.

    ``vanishes`` is true for the last mention. A report may recast all prior-year lines by a common factor, which is
    estimated from the names present in both reports. The ``amounts`` of a discontinued name hold its figures both as
    printed and multiplied by the median factor for that transition and year.
    """
    window = "OVER (PARTITION BY breakdown, name_id, year ORDER BY report_no)"
    factor = f"IF(lag(report_no) {window} = report_no - 1, try_divide(double(revenue), lag(revenue) {window}), NULL)"
    recast_factors = (
        mentions.selectExpr(
            "breakdown", "name_id", "report_no", "explode(figures) AS (year, revenue)"
        )
        .withColumn("factor", F.expr(factor))
        .filter("factor > 0")
        .groupBy("breakdown", F.col("report_no").alias("turn"), "year")
        .agg(F.median("factor").alias("factor"))
        .groupBy("breakdown", "turn")
        .agg(F.expr("map_from_entries(collect_list(struct(year, factor))) AS factors"))
    )
    name_window = "OVER (PARTITION BY name_id)"
    boundary_flags = f"""array(IF(report_no = max(report_no) {name_window}, true, NULL),
                     IF(report_no = min(report_no) {name_window}, false, NULL))"""
    return (
        mentions.withColumn("ends", F.expr(boundary_flags))
        .withColumn("vanishes", F.expr("explode(array_compact(ends))"))
        .withColumn("turn", F.expr("report_no + int(vanishes)"))
        .join(recast_factors, ["breakdown", "turn"], "left")
        .selectExpr(
            "breakdown",
            "turn",
            "vanishes",
            "name_id",
            "name_key",
            "IF(kind = 'segment', place, NULL) AS place",
            """sort_array(transform(map_entries(figures), f -> struct(
                   f.key AS year, double(f.value) AS printed,
                   double(f.value) * IF(vanishes, coalesce(factors[f.key], 1), 1) AS recast))) AS amounts""",
        )
    )


def _find_renames(candidates: DataFrame) -> DataFrame:
    """Return one-to-one links from a discontinued ``name_id`` to its successor ``new_id``, with the signal in ``sign``.

    Blocking avoids pairwise comparison: each name emits blocking keys, and a key is used only if exactly one
    discontinued name and one new name share it. Two spellings are similar if deleting a letter makes them equal,
    and two figures are similar if they fall in the same or adjacent log-scale buckets.
    """
    log_buckets = f"transform(array(a.printed, a.recast), amount -> floor(log({SAME_FIGURE}, abs(amount))))"
    # One array of blocking keys for each of RENAME_SIGNALS, in the same order.
    blocking_keys = f"""array(
        flatten(transform(filter(amounts, a -> a.printed != 0), a -> flatten(
            transform({log_buckets}, step -> array(xxhash64(a.year, step), xxhash64(a.year, step + 1)))))),
        transform(sequence(0, length(name_key)), i -> xxhash64(left(name_key, i) || substr(name_key, i + 2))),
        IF(place IS NULL, NULL, array(xxhash64(place))))"""

    def ratio_expr(left: str, right: str) -> str:
        """Build the SQL for the ratio of the larger magnitude to the smaller, or infinity if the signs differ."""
        ratio = f"greatest({left} / {right}, {right} / {left})"
        return f"CASE WHEN {left} = {right} THEN 1 WHEN {left} * {right} > 0 THEN {ratio} ELSE double('inf') END"

    yearly_ratios = f"""flatten(transform(old, o -> transform(filter(new, n -> n.year = o.year),
                   n -> least({ratio_expr("o.printed", "n.printed")}, {ratio_expr("o.recast", "n.printed")}))))"""
    within_tolerance = f"""CASE WHEN size(gaps) = 0 THEN {ratio_expr("element_at(old, -1).printed", "new[0].printed")} <= {MAX_SIZE_RATIO}
                    ELSE array_max(gaps) <= IF(sign = 'same_figure', {SAME_FIGURE}, {OTHER_FIGURE}) END"""
    matches = (
        candidates.selectExpr("*", f"posexplode({blocking_keys}) AS (weakness, clues)")
        .withColumn("clue", F.explode(F.array_distinct("clues")))
        .groupBy("breakdown", "turn", "weakness", "clue")
        .agg(
            F.expr("count_if(vanishes) = 1 AND count_if(NOT vanishes) = 1 AS unique"),
            F.expr("max(IF(vanishes, name_id, NULL)) AS name_id"),
            F.expr("max(IF(vanishes, NULL, name_id)) AS new_id"),
            F.expr("max(IF(vanishes, amounts, NULL)) AS old"),
            F.expr("max(IF(vanishes, NULL, amounts)) AS new"),
        )
        .filter("unique")
        .withColumns(
            {
                "sign": F.get(F.lit(list(RENAME_SIGNALS)), "weakness"),
                "gaps": F.expr(yearly_ratios),
            }
        )
        .filter(within_tolerance)
    )
    for id_col in ("name_id", "new_id"):
        rank_window = Window.partitionBy(id_col).orderBy(
            "weakness", F.array_max("gaps"), "name_id", "new_id"
        )
        matches = matches.withColumn("choice", F.row_number().over(rank_window)).filter(
            "choice = 1"
        )
    return matches.select("name_id", "new_id", "sign")
