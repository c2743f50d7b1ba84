"""Market-wide profiling of the feed using mergeable sketches, whose size is independent of the data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import AMOUNT_TYPE
from filinglake.operators.feed import (
    IS_USD_UNIT,
    filter_standard_records,
    filter_valid_records,
)
from filinglake.sources.dictionary import MetricDictionary

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Amounts below this limit have at most 15 significant digits, so they round-trip through a double.
EXACT_DOUBLE_LIMIT = 1_000_000_000


def estimate_tag_usage(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Estimate the number of distinct companies and filings using each tag, per filing year and for ``all`` years.

    The feed is scanned once: the overall counts are computed by merging the yearly sketches.
    """
    sketch_inputs = {"companies": "cik", "filings": "xxhash64(accn)"}
    return (
        filter_valid_records(feed)
        .groupBy("taxonomy", "tag", F.year("filed").alias("year"))
        .agg(
            *(
                F.hll_sketch_agg(F.expr(expr), SKETCH_BITS).alias(name)
                for name, expr in sketch_inputs.items()
            )
        )
        .withColumn("period", F.expr("explode(array(string(year), 'all'))"))
        .withColumn("mapped", F.expr("taxonomy = 'us-gaap'") & dictionary.has("tag"))
        .groupBy("taxonomy", "tag", "period", "mapped")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            )
        )
    )


def estimate_metric_quantiles(
    feed: DataFrame, dictionary: MetricDictionary, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each metric's USD values by fiscal year and period.

    The sketch operates on doubles. The rare amounts that exceed double precision are joined back to their
    exact values, so every estimate is a reported value rather than a rounded one.
    """
    group_cols = ["metric", "fiscal_year", "fiscal_period"]
    records = (
        filter_standard_records(feed, dictionary)
        .filter(f"fy IS NOT NULL AND fp IS NOT NULL AND {IS_USD_UNIT}")
        .selectExpr(
            "record_id", "metric", "fy AS fiscal_year", "fp AS fiscal_period", "val"
        )
    )
    approx_quantiles = F.percentile_approx(
        F.expr("double(val)"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    estimates = (
        records.distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            F.map_from_arrays(F.lit(list(percentiles)), approx_quantiles).alias(
                "estimates"
            ),
        )
        .selectExpr(
            *group_cols, "records", "explode(estimates) AS (percentile, nearest)"
        )
    )
    high_precision_amounts = (
        records.filter(
            f"abs(val) >= {EXACT_DOUBLE_LIMIT} AND NOT val <=> try_cast(double(val) AS {AMOUNT_TYPE})"
        )
        .groupBy(*group_cols, F.expr("double(val) AS nearest"))
        .agg(F.min("val").alias("exact"))
    )
    return estimates.join(
        high_precision_amounts, [*group_cols, "nearest"], "left"
    ).selectExpr(
        *group_cols,
        "percentile",
        "records",
        f"coalesce(exact, CAST(nearest AS {AMOUNT_TYPE})) AS estimate",
    )
