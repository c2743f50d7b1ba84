"""Jobs that extract the standard metrics from company facts payloads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.operators.facts import (
    compare_versions,
    filter_annual_facts,
    filter_unit,
    map_metrics,
    measure_coverage,
    order_facts,
    select_unit,
)
from filinglake.operators.filings import limit_rows_per_company
from filinglake.operators.screening import accepted, get_rejected_facts
from filinglake.plans.extraction import Extraction
from filinglake.scratch import cached
from filinglake.sinks.store import publish
from filinglake.sources.archive import Archive
from filinglake.sources.dictionary import MetricDictionary
from filinglake.sources.payloads import parse_metric_facts

RECORD_KEY = ("cik", "metric_name", "record_pos")
PERIOD = ("fiscal_year", "fiscal_period", "filed_date", "end_date")
FACT_COLUMNS = (
    *RECORD_KEY,
    "seq",
    "metric",
    "value",
    "unit",
    "fiscal_year",
    "fiscal_period",
    "form",
    "filed_date",
    "end_date",
    "frame",
    "accession_number",
)


def financial_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    ciks: Sequence[int] | None = None,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    dictionary: MetricDictionary | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten every company's facts payload into a single ordered, long-format table of the standard metrics.

    Uses the preferred tags of ``dictionary``, which defaults to the archive's. Writes ``facts``, and ``quarantine``
    for rejected payloads and records.
    ``ciks`` limits the job to the given companies.
    """
    archive = Archive(spark, data_dir).only(ciks)
    tags = (dictionary or archive.dictionary).preferred()
    screened = Extraction(archive, as_of, years_back).screened_facts(tags)
    with publish(spark, output_dir, "financial_facts") as output, cached(screened):
        output.write(
            "quarantine", get_rejected_facts(screened, archive.table("company_facts"))
        )
        return output.write(
            "facts", order_facts(accepted(screened)).select(*FACT_COLUMNS)
        )


def newest_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    rows: int = 20,
) -> DataFrame:
    """Return the first ``rows`` ordered facts per company, with the company's total fact count."""
    facts = order_facts(Extraction(Archive(spark, data_dir), as_of, years_back).facts())
    return limit_rows_per_company(
        facts.select(*FACT_COLUMNS), rows, "financial_records"
    )


def annual_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Return the annual report facts used by the quality checks, optionally limited to ``metrics``."""
    facts = Extraction(Archive(spark, data_dir), as_of, years_back).facts(metrics)
    return filter_annual_facts(facts).select(
        *RECORD_KEY,
        "metric",
        "value",
        "unit",
        "fiscal_year",
        "form",
        "filed_date",
        "end_date",
    )


def usd_only_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
    unit: str = "USD",
) -> DataFrame:
    """Return the ordered facts for a single unit; the default excludes per-share and foreign-currency amounts."""
    facts = filter_unit(
        Extraction(Archive(spark, data_dir), as_of, years_back).facts(), unit
    )
    return order_facts(facts).select(*RECORD_KEY, "seq", "metric", "value", *PERIOD)


def unit_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit selected for each company and metric, and the number of records skipped in other units."""
    archive = Archive(spark, data_dir)
    dictionary = archive.dictionary.preferred()
    total_records_expr = "aggregate(map_values(units), 0, (total, records) -> total + coalesce(array_size(records), 0)) AS listed"

    def parse_and_select_unit(fetches: DataFrame) -> DataFrame:
        selected = select_unit(
            map_metrics(parse_metric_facts(fetches, dictionary), dictionary).selectExpr(
                "*", total_records_expr
            )
        )
        return selected.filter("unit IS NOT NULL").withColumn(
            "records", F.size("records")
        )

    selected_units = Extraction(archive).payloads(
        "company_facts", parse_and_select_unit
    )
    return selected_units.selectExpr(
        "cik",
        "metric_name",
        "metric",
        "unit",
        "records",
        "listed - records AS passed_over",
    )


def annual_fact_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Compare the first listed and latest filed version of each annual value to show where they differ."""
    return compare_versions(
        Extraction(Archive(spark, data_dir), as_of, years_back).facts()
    )


def fallback_tag_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Extract the standard metrics, falling back to alternate tags for periods without the preferred tag."""
    facts = Extraction(
        Archive(spark, data_dir), as_of, years_back
    ).facts_with_alternates()
    return facts.select(*RECORD_KEY, "metric", "priority", "value", "unit", *PERIOD)


def metric_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    years_back: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Count, per year and metric, the companies covered by preferred tags and those added by alternate tags."""
    archive = Archive(spark, data_dir)
    facts = accepted(
        Extraction(archive, as_of, years_back).screened_facts(archive.dictionary)
    )
    return measure_coverage(facts, archive.dictionary.metrics)
