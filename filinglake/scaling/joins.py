"""Join utilities that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.scaling.bloom import bloom_semi_join
from filinglake.session import get_fixed_partition_count

# Session config key for the maximum number of id or ticker rows that a job may broadcast.
BROADCAST_ROWS_SETTING = "spark.filinglake.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

NUM_SALT_BUCKETS = 64
# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000


def fits_broadcast(narrow_df: DataFrame) -> bool:
    """Return whether a DataFrame with a few short columns is within the broadcast row limit.

    The count is skipped when the estimated size in bytes is itself within the row limit.
    """
    max_rows = _broadcast_limit(narrow_df)
    size_bytes = narrow_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= max_rows or narrow_df.count() <= max_rows


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` allows it; larger DataFrames fall back to a shuffle join."""
    return F.broadcast(narrow_df) if fits_broadcast(narrow_df) else narrow_df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed key only when both sides come directly from a shuffle, and an
    aggregate on the join key does not. Rebalancing the aggregate, the smaller side, re-enables skew handling.
    """
    return df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def fan_out_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Join each row to all matching rows of ``lookup_df``, such as every ticker of its company.

    ``lookup_df`` is broadcast if it is small, both overall and per key. Otherwise its hot keys are salted
    by ``salt_by`` to distribute the fan-out across tasks. AQE would miss this skew because it only
    measures the join's input. AQE does not run in stateful streaming queries at all, so every key is
    salted when ``df`` is streaming.
    """
    lookup_df = lookup_df.dropna(subset=on)
    key_counts_df = lookup_df.groupBy(*on).count()
    total_rows, max_rows_per_key = (
        key_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if (
        total_rows <= _broadcast_limit(lookup_df)
        and max_rows_per_key <= NUM_SALT_BUCKETS
    ):
        return df.join(F.broadcast(lookup_df), list(on))
    hot_keys_df = key_counts_df.filter(
        F.col("count") > total_rows / MAX_HOT_KEYS
    ).select(*on, F.lit(NUM_SALT_BUCKETS).alias("salts"))

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_count_df = input_df.join(
            F.broadcast(hot_keys_df), list(on), "left"
        ).fillna({"salts": NUM_SALT_BUCKETS if df.isStreaming else 1})
        return with_salt_count_df.withColumn("salt", F.expr(salt_expr)).drop("salts")

    return (
        with_salt(df, f"int(pmod(xxhash64({salt_by}), salts))")
        .repartition(get_fixed_partition_count(df.sparkSession), *on, "salt")
        .join(with_salt(lookup_df, "explode(sequence(0, salts - 1))"), [*on, "salt"])
        .drop("salt")
    )


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``keys_df`` on a best-effort basis, without shuffling ``df``.

    This is only an optimization: the caller must handle any unmatched rows that remain.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    return (
        df.join(F.broadcast(distinct_keys_df), key, "left_semi")
        if fits_broadcast(distinct_keys_df)
        else bloom_prefilter(df, distinct_keys_df, key)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter with a Bloom filter when ``keys_df`` is too large to broadcast. Fits up to 128 keys per broadcast row."""
    return bloom_semi_join(df, keys_df, key, _broadcast_limit(df))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
