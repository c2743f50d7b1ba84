"""Detect restatements, scale errors and deviations from Benford's law."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.ratios import change_pct
from filinglake.operators.feed import (
    SPANS_YEAR,
    filter_standard_records,
    filter_valid_records,
)
from filinglake.scaling.joins import join_aggregate
from filinglake.scaling.ranking import rank_values, value_at
from filinglake.scratch import materialize
from filinglake.sources.dictionary import MetricDictionary

SERIES_KEY = ("cik", "taxonomy", "tag", "unit")


def find_restatements(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Find annual USD facts whose latest filed value differs from the original.

    Uses three aggregations (by filing, by value and by fact) instead of a window over each fact's
    filings, because the number of filings per company is unbounded.
    """
    fact_key = ["cik", "tag", "start_date", "end_date", "metric"]
    return (
        filter_standard_records(feed, dictionary)
        .filter(f"unit = 'USD' AND {SPANS_YEAR}")
        .groupBy(*fact_key, "accn")
        .agg(
            F.expr("max_by(val, record_id) AS val"),
            F.expr("max_by(filed, record_id) AS filed"),
            F.expr("max_by(endswith(form, '/A') IS TRUE, record_id) AS amends"),
        )
        .groupBy(*fact_key, "val")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("min(struct(filed, accn)) AS earliest"),
            F.expr("max(struct(filed, accn)) AS newest"),
            F.expr("bool_or(amends) AS amended"),
        )
        .groupBy(*fact_key)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("min_by(val, earliest) AS original_value"),
            F.expr("max_by(val, newest) AS latest_value"),
            F.expr("min(earliest.filed) AS original_filed"),
            F.expr("max(newest.filed) AS latest_filed"),
            change_pct(
                "max_by(val, newest) - min_by(val, earliest)", "min_by(val, earliest)"
            ).alias("change_pct"),
            F.expr("max_by(amended, newest) AS amended"),
        )
        .filter("original_value != latest_value")
    )


def find_scale_errors(feed: DataFrame, min_ratio: int, min_records: int) -> DataFrame:
    """Find records whose magnitude is at least ``min_ratio`` times the exact median magnitude of their series.

    A series whose max-to-min ratio is below ``min_ratio`` cannot contain such an outlier, so a cheap
    aggregation prunes most series and only the rest are ranked.
    """
    records = (
        filter_valid_records(feed).filter("val != 0").withColumn("size", F.abs("val"))
    )
    candidate_series = materialize(
        records.groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                f"count(*) >= {min_records} AND max(size) >= {min_ratio} * min(size) AS possible"
            )
        )
        .filter("possible")
    )
    candidate_records = materialize(
        records.join(candidate_series, list(SERIES_KEY), "left_semi")
        .select("record_id", *SERIES_KEY, "accn", "end_date", "val", "size")
        .distinct()
    )
    twice_median = value_at("size", "(total - 1) DIV 2") + value_at(
        "size", "total DIV 2"
    )
    medians = (
        rank_values(candidate_records, SERIES_KEY, "size")
        .filter(F.col("total") >= min_records)
        .groupBy(*SERIES_KEY)
        .agg(twice_median.alias("middle_two"))
    )
    return (
        join_aggregate(candidate_records, medians, SERIES_KEY)
        .filter(f"2 * size >= {min_ratio} * middle_two")
        .selectExpr(
            "record_id",
            "cik",
            "accn",
            "tag",
            "unit",
            "end_date",
            "val",
            "double(middle_two) / 2 AS typical",
            "2 * double(size) / double(middle_two) AS ratio",
        )
    )


def measure_benford_deviation(feed: DataFrame, min_amounts: int) -> DataFrame:
    """Measure how far the leading digits of each company's distinct USD amounts deviate from Benford's law."""
    histograms = (
        filter_valid_records(feed)
        .filter("taxonomy = 'us-gaap' AND unit = 'USD' AND abs(val) >= 10")
        .select("cik", "tag", "start_date", "end_date", "val")
        .distinct()
        .groupBy("cik", F.expr("int(left(string(abs(val)), 1)) AS digit"))
        .count()
        .groupBy("cik")
        .agg(
            F.expr("sum(count) AS amounts"),
            F.expr("map_from_entries(collect_list(struct(digit, count))) AS counts"),
        )
        .filter(F.col("amounts") >= min_amounts)
    )
    return (
        histograms.withColumn("digit", F.expr("explode(sequence(1, 9))"))
        .withColumn("expected", F.expr("log10(1 + 1 / digit)"))
        .withColumn("gap", F.expr("coalesce(counts[digit], 0) / amounts - expected"))
        .groupBy("cik", "amounts")
        .agg(
            F.expr("avg(abs(gap)) AS mean_abs_deviation"),
            F.expr("amounts * sum(gap * gap / expected) AS chi_square"),
        )
    )
