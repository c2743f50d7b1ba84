"""The company registry: current and historical mappings from tickers to companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.identifiers import (
    COMPANY_FACTS_URL,
    SUBMISSIONS_URL,
    export_prefix,
    normalize_cik,
    build_payload_url,
)
from filinglake.scaling.components import (
    connected_components,
    build_edges_by_shared_key,
)
from filinglake.scaling.joins import join_aggregate


def explode_registry(files: DataFrame) -> DataFrame:
    """Explode parsed registry files to one row per entry, numbered in source order. Entries are not deduplicated."""
    passthrough_cols = [name for name in files.columns if name != "payload"]
    return (
        files.selectExpr(
            *passthrough_cols, "posexplode(map_values(payload)) AS (source_pos, entry)"
        )
        .selectExpr(
            *passthrough_cols,
            "source_pos",
            "entry.title AS company_name",
            "entry.ticker",
            "entry.cik_str AS cik",
        )
        .withColumn("padded_cik", normalize_cik("cik"))
    )


def resolve_tickers(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``cik``, ``company_name`` and ``status`` from the first registry entry with an exact ticker match.

    The status is ``resolved``, ``unknown`` if there is no match, or ``no_cik`` if the matched entry has no CIK.
    ``candidates`` counts the companies that list the ticker, which identifies ambiguous tickers.
    """
    ticker_lookup = (
        registry.filter("ticker IS NOT NULL")
        .groupBy("ticker", "cik")
        .agg(F.expr("min(struct(entry_no, cik, title)) AS entry"))
        .groupBy("ticker")
        .agg(F.expr("min(entry) AS entry"), F.expr("count(cik) AS candidates"))
    )
    return join_aggregate(requests, ticker_lookup, "ticker", "left").selectExpr(
        *requests.columns,
        "entry.cik",
        "entry.title AS company_name",
        "CASE WHEN entry IS NULL THEN 'unknown' WHEN entry.cik IS NULL THEN 'no_cik' ELSE 'resolved' END AS status",
        "coalesce(candidates, 0) AS candidates",
    )


def summarize_unresolved_tickers(resolutions: DataFrame) -> DataFrame:
    """Return the unresolved tickers with their ``status`` and total ``requests``."""
    return (
        resolutions.filter("status != 'resolved'")
        .groupBy("ticker", "status")
        .agg(F.sum("requests").alias("requests"))
    )


def build_company_manifest(
    registry: DataFrame, submissions_ciks: DataFrame, facts_ciks: DataFrame
) -> DataFrame:
    """Return each entry's payload URLs and export prefix, with flags for the payloads still to be downloaded.

    ``submissions_ciks`` and ``facts_ciks`` list the companies that already have a readable current payload.
    """
    payload_availability = (
        submissions_ciks.selectExpr("cik", "true AS is_submissions")
        .unionByName(facts_ciks.selectExpr("cik", "false AS is_submissions"))
        .groupBy("cik")
        .agg(
            F.expr("bool_or(is_submissions) AS has_submissions"),
            F.expr("bool_or(NOT is_submissions) AS has_facts"),
        )
    )
    return join_aggregate(
        registry.filter("cik IS NOT NULL"), payload_availability, "cik", "left"
    ).select(
        "entry_no",
        normalize_cik("cik").alias("padded_cik"),
        build_payload_url(SUBMISSIONS_URL, "cik").alias("submissions_url"),
        build_payload_url(COMPANY_FACTS_URL, "cik").alias("facts_url"),
        export_prefix("ticker", "cik").alias("export_prefix"),
        F.expr("has_submissions IS NOT TRUE AS submissions_due"),
        F.expr("has_facts IS NOT TRUE AS facts_due"),
    )


def build_ticker_periods(ticker_mappings: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots in which a company held a ticker into validity periods (gaps and islands).

    ``ticker_mappings`` has one row per ``ticker``, ``padded_cik`` and ``snapshot_date``. ``valid_to`` is the first
    snapshot without the pair. The snapshot list has at most one row per day, so it is broadcast.
    """
    snapshots = ticker_mappings.agg(
        F.expr("sort_array(collect_set(snapshot_date)) AS days")
    ).selectExpr(
        "inline(transform(days, (day, i) -> struct(day AS snapshot_date, i AS place, get(days, i + 1) AS next_date)))"
    )
    island_id = F.expr(
        "place - row_number() OVER (PARTITION BY ticker, padded_cik ORDER BY place)"
    )
    return (
        ticker_mappings.join(F.broadcast(snapshots), "snapshot_date")
        .withColumn("run", island_id)
        .groupBy("ticker", "padded_cik", "run")
        .agg(
            F.expr("min(snapshot_date) AS valid_from"),
            F.expr("max_by(next_date, place) AS valid_to"),
            F.expr("int(count(*)) AS snapshots"),
        )
        .drop("run")
    )


def group_lineages(ticker_mappings: DataFrame) -> DataFrame:
    """Group companies connected by shared tickers into lineages, given distinct ``padded_cik`` and ``ticker`` pairs."""
    components = connected_components(
        build_edges_by_shared_key(
            ticker_mappings.filter("ticker IS NOT NULL"), "padded_cik", ["ticker"]
        )
    )
    labelled = ticker_mappings.join(
        components.withColumnRenamed("node", "padded_cik"), "padded_cik", "left"
    ).selectExpr("padded_cik", "ticker", "coalesce(root, padded_cik) AS lineage_id")
    lineage_sizes = labelled.groupBy("lineage_id").agg(
        F.expr("count(DISTINCT padded_cik) AS companies"),
        F.expr("count(DISTINCT ticker) AS tickers"),
    )
    members = labelled.select("padded_cik", "lineage_id").distinct()
    return join_aggregate(members, lineage_sizes, "lineage_id").select(
        "padded_cik", "lineage_id", "companies", "tickers"
    )
