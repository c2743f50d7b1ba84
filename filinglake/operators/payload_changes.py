"""Change data capture between consecutive fetches of a company's facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.facts import explode_all_records
from filinglake.scaling.joins import join_aggregate
from filinglake.scaling.ranking import rank_values
from filinglake.sources.fetches import filter_successful_fetches

FETCH_PAIR_KEY = ("fetch_id", "cik", "previous_fetch_id")
RECORD_KEY = ("taxonomy", "tag", "unit", "accn", "start", "end")
CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def find_repeated_fetches(fetches: DataFrame) -> DataFrame:
    """Return the successful fetch ids of companies with more than one, since a single fetch cannot be diffed."""
    fetch_ids = filter_successful_fetches(fetches).select("cik", "fetch_id")
    return join_aggregate(
        fetch_ids,
        fetch_ids.groupBy("cik").count().filter("count > 1"),
        "cik",
        "left_semi",
    )


def pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch with its ``previous_fetch_id``, excluding each company's first fetch.

    Fetches can be heavily skewed towards one company, so they are ranked in buckets instead of a per-company window.
    """
    ranked = rank_values(
        fetches.selectExpr("cik", "struct(fetched_at, fetch_id) AS fetched"),
        ["cik"],
        "fetched",
    )
    previous = ranked.selectExpr(
        "cik", "below + 1 AS below", "fetched.fetch_id AS previous_fetch_id"
    )
    return ranked.join(previous, ["cik", "below"]).select(
        "fetched.fetch_id", "cik", "previous_fetch_id"
    )


def diff_payloads(payloads: DataFrame, fetch_pairs: DataFrame) -> DataFrame:
    """Return one row per fetch pair and record in either payload, with ``old_val``, ``new_val`` and the ``change`` type.

    Fields are compared without normalization. Duplicate keys within a payload are resolved by keeping the last record.
    """
    pair_sides = fetch_pairs.selectExpr(
        *FETCH_PAIR_KEY,
        "stack(2, fetch_id, true, previous_fetch_id, false) AS (source_id, is_new)",
    )
    change_expr = """CASE WHEN old_val IS NULL THEN 'added'
                     WHEN new_val IS NULL THEN 'removed'
                     WHEN old_val != new_val THEN 'changed'
                     ELSE 'unchanged' END"""
    return (
        explode_all_records(
            payloads.selectExpr("fetch_id AS source_id", "payload").join(
                pair_sides, "source_id"
            )
        )
        .dropna(subset=["accn", "end", "val"])
        .groupBy(*FETCH_PAIR_KEY, *RECORD_KEY)
        .agg(
            F.expr("max_by(val, IF(is_new, NULL, record_pos)) AS old_val"),
            F.expr("max_by(val, IF(is_new, record_pos, NULL)) AS new_val"),
        )
        .withColumn("change", F.expr(change_expr))
    )


def count_changes(fetch_pairs: DataFrame, diffs: DataFrame) -> DataFrame:
    """Count the records of each change type for every fetch pair."""
    counts = diffs.groupBy("fetch_id").agg(
        *(
            F.expr(f"count_if(change = '{change_type}') AS {change_type}")
            for change_type in CHANGE_TYPES
        )
    )
    return fetch_pairs.join(counts, "fetch_id", "left").fillna(0, CHANGE_TYPES)
