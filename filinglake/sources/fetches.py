"""Deduplicate repeated fetches and parse their response bodies without shuffling them.

Response bodies account for nearly all of the archive's size. Fetches are therefore selected using only the
metadata columns, and only the parsed rows that a job needs are ever shuffled for a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.scaling.joins import fits_broadcast, prefilter, bloom_prefilter
from filinglake.scratch import materialize

COMPANY_KEY = ("cik",)
DOCUMENT_KEY = ("cik", "accession_folder", "document_name")
CURRENT_FETCH_ID = "max_by(fetch_id, struct(fetched_at, fetch_id))"

Parser = Callable[[DataFrame], DataFrame]


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with HTTP status 200."""
    return fetches.filter("http_status = 200").drop("http_status")


def never_fetched(fetches: DataFrame) -> DataFrame:
    """Return the CIKs that were requested but never returned HTTP status 200."""
    status_by_cik = fetches.groupBy("cik").agg(
        F.expr("bool_or(http_status <=> 200) AS answered")
    )
    return status_by_cik.filter("NOT answered").select("cik")


def get_latest_fetches(
    fetches: DataFrame, key: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Return each ``key`` with the ``fetch_id`` of its latest successful fetch, even if the body is unparseable."""
    return (
        filter_successful_fetches(fetches)
        .groupBy(*key)
        .agg(F.expr(f"{CURRENT_FETCH_ID} AS fetch_id"))
    )


def classify_fetch_changes(
    new_fetches: DataFrame, fetches: DataFrame, key: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Add a ``change`` column to ``new_fetches``, which must be a subset of ``fetches``.

    It is ``added`` for a key's only successful fetch, ``replaced`` for the latest of several, and ``stale`` otherwise.
    """
    grouped_fetches = filter_successful_fetches(
        prefilter(fetches, new_fetches, "cik")
    ).groupBy(*key)
    fetch_stats = grouped_fetches.agg(
        F.expr(f"{CURRENT_FETCH_ID} AS current_id"), F.count("*").alias("fetches")
    )
    change_sql = "CASE WHEN fetch_id != current_id THEN 'stale' WHEN fetches > 1 THEN 'replaced' ELSE 'added' END"
    return new_fetches.join(fetch_stats, list(key)).select(
        *new_fetches.columns, F.expr(change_sql).alias("change")
    )


def parse_fetches(
    fetches: DataFrame,
    parser: Parser,
    selected: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``parser`` to the successful fetches, optionally limited to ``selected``, whose rows must be distinct.

    If the IDs fit in a broadcast, other bodies are filtered out before parsing. Otherwise a Bloom filter skips nearly
    all of them, and a join after parsing removes the false positives. Bodies are never shuffled, so ``parser`` should
    keep ``fetch_id`` and only the parts of the body it needs. The ``extra_cols`` of ``selected`` are added to the
    result, and a fetch listed with several values for them is still parsed only once.
    """
    successful_fetches = filter_successful_fetches(fetches)
    if selected is None:
        return parser(successful_fetches)
    fetch_ids = selected.select("fetch_id", *extra_cols)
    if not fits_broadcast(fetch_ids):
        fetch_ids = materialize(fetch_ids)
        # Use an inner join because the optimizer would push a semi-join down below the parser.
        return parser(bloom_prefilter(successful_fetches, fetch_ids, "fetch_id")).join(
            fetch_ids, "fetch_id"
        )
    parsed_df = parser(
        successful_fetches.join(F.broadcast(fetch_ids), "fetch_id", "left_semi")
    )
    return (
        parsed_df.join(F.broadcast(fetch_ids), "fetch_id") if extra_cols else parsed_df
    )
