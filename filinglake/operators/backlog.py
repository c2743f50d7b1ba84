"""Measure the backlog of landed files that have not been loaded into an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.dates import utc_date
from filinglake.scaling.joins import join_aggregate
from filinglake.sources.fetches import filter_successful_fetches


def count_pending_files(
    landed_df: DataFrame, fetches_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the number of landed ``files`` per ``cik``, and the count, size and earliest date of pending files.

    A file is new if no successful fetch matches on ``join_keys``, and changed if it was modified after the latest one.
    Only metadata columns are read from ``fetches_df``, and they are aggregated to one row per key before the join.
    """
    loaded_df = (
        filter_successful_fetches(fetches_df)
        .groupBy(*join_keys)
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    is_new = F.col("fetched_at").isNull()
    is_changed = F.col("modified_at") > F.col("fetched_at")
    return (
        join_aggregate(landed_df, loaded_df, join_keys, "left")
        .groupBy("cik")
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_new).alias("new_files"),
            F.count_if(is_changed).alias("changed_files"),
            F.sum(F.when(is_new | is_changed, F.col("size")).otherwise(0)).alias(
                "waiting_bytes"
            ),
            F.min(F.when(is_new | is_changed, utc_date("modified_at"))).alias(
                "waiting_since"
            ),
        )
    )
