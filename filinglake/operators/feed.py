"""Filter and classify fact feed records. Every function also supports streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.sources.dictionary import MetricDictionary

REQUIRED_FIELDS = ("cik", "accn", "taxonomy", "tag", "unit", "val", "end_date", "filed")

HAS_ALL_FIELDS = " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS)
IS_VALID = f"({HAS_ALL_FIELDS} AND end_date <= filed)"
IS_USD_UNIT = (
    "unit IN ('USD', 'USD/shares') AND (unit = 'USD/shares') = (metric = 'eps')"
)

# Period lengths in days, wide enough for fiscal calendars of 52 or 53 weeks.
YEAR_DAYS_RANGE = (350, 380)
QUARTER_DAYS_RANGE = (80, 100)
SPANS_YEAR = "datediff(end_date, start_date) BETWEEN {} AND {}".format(*YEAR_DAYS_RANGE)
SPANS_QUARTER = "datediff(end_date, start_date) BETWEEN {} AND {}".format(
    *QUARTER_DAYS_RANGE
)
IS_BALANCE_OR_YEAR = f"(start_date IS NULL OR {SPANS_YEAR})"

# Sort key for deduplicating a fact's records, highest first: preferred tag, latest filing, then last record sent.
PRECEDENCE_COLUMNS = "-priority AS preference, filed, record_id"


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Keep records that have every required field and a period end on or before the filing date."""
    return feed.filter(IS_VALID)


def filter_invalid_records(feed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records with their rejection ``reason``."""
    reason = F.expr(f"IF({HAS_ALL_FIELDS}, 'future_period', 'missing_field')")
    return feed.filter(f"NOT {IS_VALID}").distinct().withColumn("reason", reason)


def filter_standard_records(
    feed: DataFrame, dictionary: MetricDictionary, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Keep valid ``us-gaap`` records whose tag is in the dictionary, adding ``metric`` and ``priority``."""
    dictionary = dictionary if metrics is None else dictionary.only(metrics)
    return (
        filter_valid_records(feed)
        .filter(F.expr("taxonomy = 'us-gaap'") & dictionary.has("tag"))
        .withColumns(
            {
                "metric": dictionary.metric_of("tag"),
                "priority": dictionary.priority_of("tag"),
            }
        )
    )


def classify_records(feed: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Add each record's validation ``outcome`` and, for ``accepted`` records, its ``metric``."""
    outcome_sql = f"""CASE WHEN NOT ({HAS_ALL_FIELDS}) THEN 'missing_field'
                       WHEN end_date > filed THEN 'future_period'
                       WHEN metric IS NULL THEN 'unmapped'
                       ELSE 'accepted' END"""
    metric = F.when(
        F.expr(f"{IS_VALID} AND taxonomy = 'us-gaap'"), dictionary.metric_of("tag")
    )
    return feed.withColumn("metric", metric).withColumn("outcome", F.expr(outcome_sql))


def build_lookback_window(partition_by: str, max_days: int, min_days: int) -> str:
    """Build a SQL window spec over rows that end ``min_days`` to ``max_days`` days before the current row."""
    frame = f"RANGE BETWEEN {max_days} PRECEDING AND {min_days} PRECEDING"
    return f"(PARTITION BY {partition_by} ORDER BY unix_date(end_date) {frame})"
