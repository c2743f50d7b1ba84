"""Exact ranks and quantiles for groups too large for one task, such as a whole market."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.scratch import materialize


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's distinct values with their ``ties``, the rows ``below`` them and the group's ``total``.

    Ties are aggregated before the shuffle and the distinct values are range-partitioned evenly, so neither
    a large group nor a frequent value causes skew. A value's rank is its rank within its partition plus
    the sizes of the preceding partitions. With a ``weight`` column, all three outputs are sums of weights, and the
    value's row count is added as ``count``.
    """
    agg_exprs = (
        [F.count("*").alias("count"), F.sum(weight).alias("ties")]
        if weight
        else [F.count("*").alias("ties")]
    )
    counts_df = df.groupBy(*group_cols, value_col).agg(*agg_exprs)
    partitioned_df = materialize(
        counts_df.repartitionByRange(*group_cols, value_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group_cols,
            "slice",
            (F.sum("size").over(group_window.orderBy("slice")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn("running", F.sum("ties").over(cumulative_window))
        .join(offsets_df, [*group_cols, "slice"])
        .selectExpr(*counts_df.columns, "before + running - ties AS below", "total")
    )


def value_at(value_col: str, position_expr: str) -> Column:
    """Return an aggregate over :func:`rank_values` output for the value at a zero-based position in the sorted group."""
    return F.expr(f"max(IF(below <= {position_expr}, {value_col}, NULL))")


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate over :func:`rank_values` output for the exact quantile, with linear interpolation."""
    position_expr = f"({fraction}D * (total - 1))"
    lower = value_at(value_col, f"floor({position_expr})")
    upper = value_at(value_col, f"ceil({position_expr})")
    return lower + (upper - lower) * F.expr(
        f"max({position_expr} - floor({position_expr}))"
    )


def balanced_range_predicates(df: DataFrame, key: str, num_ranges: int) -> list[Column]:
    """Return ascending range predicates on ``key`` that split ``df`` about evenly. Each value matches exactly one."""
    if num_ranges < 1:
        raise ValueError("There must be at least one part.")
    fractions = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        df.agg(F.percentile_approx(key, fractions)).first()[0] if fractions else None
    )
    if not boundaries:
        return [F.lit(i == 0) for i in range(num_ranges)]
    key_col = F.col(key)
    return [
        key_col <= boundaries[0],
        *(
            (key_col > lower) & (key_col <= upper)
            for lower, upper in pairwise(boundaries)
        ),
        key_col > boundaries[-1],
    ]
