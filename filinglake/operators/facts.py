"""Flatten nested company facts payloads into a long-format table of standard metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.defaults import AS_OF, LOOKBACK_YEARS
from filinglake.functions.columns import sql_name, sql_text
from filinglake.functions.dates import parse_dates, within_lookback
from filinglake.operators.screening import IS_ACCEPTED, get_company_key
from filinglake.sources.dictionary import MetricDictionary

# A fact is reported several times: in its original report, as a comparative and in amendments.
# Each strategy selects the version that maximizes its sort key.
VERSION_ORDER = {
    "first": "-record_pos",
    "latest": "struct(filed_date, end_date, record_pos)",
}


def map_metrics(company_facts: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Return one row per parsed payload and dictionary tag, with the tag's ``units`` (null if not reported).

    An unreadable payload produces a single row with a null tag.
    """
    concepts_sql = ", ".join(
        f"struct({sql_text(tag)} AS metric_name, {sql_text(metric)} AS metric, {metric_pos} AS metric_pos,"
        f" {priority} AS priority, payload.facts.`us-gaap`.{sql_name(tag)}.units AS units)"
        for tag, metric, metric_pos, priority in dictionary.entries
    )
    return company_facts.selectExpr(
        "* EXCEPT (payload)",
        "payload IS NOT NULL AS readable",
        f"inline_outer(IF(payload IS NULL, NULL, array({concepts_sql})))",
    )


def select_unit(concepts: DataFrame) -> DataFrame:
    """Select one ``unit`` and its ``records`` per tag: USD if present (even if empty), otherwise the first listed."""
    first_unit_sql = (
        "get(map_keys(map_filter(units, (unit, records) -> records IS NOT NULL)), 0)"
    )
    return (
        concepts.withColumn(
            "unit", F.expr(f"IF(units['USD'] IS NULL, {first_unit_sql}, 'USD')")
        )
        .withColumn("records", F.expr("units[unit]"))
        .drop("units")
    )


def explode_facts(concepts: DataFrame) -> DataFrame:
    """Explode the selected unit's records into rows. A tag without records produces one row of nulls."""
    passthrough_cols = [name for name in concepts.columns if name != "records"]
    return (
        concepts.select(
            *passthrough_cols,
            F.posexplode_outer("records").alias("record_pos", "record"),
        )
        .select("*", parse_dates(filed_date="record.filed", end_date="record.end"))
        .selectExpr(
            *passthrough_cols,
            "record_pos",
            "record.val AS value",
            "record.fy AS fiscal_year",
            "record.fp AS fiscal_period",
            "record.form",
            "filed_date",
            "end_date",
            "record.frame",
            "record.accn AS accession_number",
        )
    )


def screen_facts(
    company_facts: DataFrame,
    dictionary: MetricDictionary,
    as_of: date = AS_OF,
    years_back: int | None = LOOKBACK_YEARS,
) -> DataFrame:
    """Flatten parsed payloads and label each record with a validation ``outcome``.

    A record is accepted if it has a value and valid dates and was filed within the lookback period,
    or at any time if ``years_back`` is None.
    """
    is_recent = (
        F.lit(True)
        if years_back is None
        else within_lookback("filed_date", as_of, years_back)
    )
    outcome = (
        F.when(F.expr("NOT readable"), "unreadable")
        .when(F.isnull("record_pos"), "ignored")
        .when(F.expr("filed_date IS NULL OR end_date IS NULL"), "bad_date")
        .when(~is_recent, "ignored")
        .when(F.isnull("value"), "missing_field")
        .otherwise("accepted")
    )
    records = explode_facts(select_unit(map_metrics(company_facts, dictionary)))
    return records.withColumn("outcome", outcome).drop("readable")


def order_facts(facts: DataFrame) -> DataFrame:
    """Add a per-company row number ``seq``: latest year first, then period (Q3 down to FY), then listed order."""
    window = Window.partitionBy(*get_company_key(facts)).orderBy(
        F.desc_nulls_last("fiscal_year"),
        F.desc_nulls_last("fiscal_period"),
        "metric_pos",
        "record_pos",
    )
    return facts.withColumn("seq", F.row_number().over(window))


def filter_unit(facts: DataFrame, unit: str) -> DataFrame:
    """Keep the facts reported in ``unit``. No unit conversion is applied."""
    return facts.filter(F.col("unit") == unit)


def filter_annual_facts(
    facts: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Keep annual facts with a non-null fiscal year, regardless of form, optionally limited to ``metrics``."""
    annual_facts = facts.filter("fiscal_period = 'FY' AND fiscal_year IS NOT NULL")
    return (
        annual_facts
        if metrics is None
        else annual_facts.filter(F.col("metric").isin(*metrics))
    )


def pick_version(value_sql: str, strategy: str, condition: str = "true") -> Column:
    """Build an aggregate taking ``value_sql`` from the ``first`` listed or ``latest`` filed fact matching ``condition``."""
    if strategy not in VERSION_ORDER:
        raise ValueError(
            f"pick must be one of {list(VERSION_ORDER)}, not {strategy!r}."
        )
    return F.expr(
        f"max_by({value_sql}, IF({condition}, {VERSION_ORDER[strategy]}, NULL))"
    )


def compare_versions(facts: DataFrame) -> DataFrame:
    """Compare the first listed and latest filed versions of each annual fact."""
    return (
        filter_annual_facts(facts)
        .groupBy("cik", "fiscal_year", "metric")
        .agg(
            F.count("*").alias("versions"),
            pick_version("struct(value, end_date)", "first").alias("listed"),
            pick_version("struct(value, end_date, filed_date, form)", "latest").alias(
                "latest"
            ),
        )
        .selectExpr(
            "cik",
            "fiscal_year",
            "metric",
            "versions",
            "listed.value AS first_listed_value",
            "listed.end_date AS first_end_date",
            "latest.value AS latest_value",
            "latest.end_date AS latest_end_date",
            "latest.filed_date AS latest_filed_date",
            "latest.form AS latest_form",
            "listed.value != latest.value AS differs",
        )
    )


def apply_tag_priority(screened_facts: DataFrame) -> DataFrame:
    """Mark accepted records as ignored unless they use the most preferred tag for their company, metric and period."""
    period_window = Window.partitionBy(
        *get_company_key(screened_facts), "metric", "fiscal_year", "fiscal_period"
    )
    priority = F.expr(f"IF({IS_ACCEPTED}, priority, NULL)")
    is_superseded = priority > F.min(priority).over(period_window)
    return screened_facts.withColumn(
        "outcome", F.when(is_superseded, "ignored").otherwise(F.col("outcome"))
    )


def measure_coverage(facts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute coverage per year and metric, counting companies that use the preferred tag or only an alternate."""
    return (
        filter_annual_facts(facts)
        .groupBy("cik", "fiscal_year")
        .agg(
            F.expr("collect_set(metric) AS reported"),
            F.expr("collect_set(metric) FILTER (WHERE priority = 0) AS preferred"),
        )
        .withColumn("alternate", F.array_except("reported", "preferred"))
        .withColumn("metric", F.explode(F.lit(list(metrics))))
        .groupBy("fiscal_year", "metric")
        .agg(
            F.expr("count(*) AS companies"),
            F.expr("count_if(array_contains(preferred, metric)) AS with_preferred"),
            F.expr("count_if(array_contains(alternate, metric)) AS with_alternate"),
        )
        .withColumn("coverage", F.expr("(with_preferred + with_alternate) / companies"))
    )


def explode_all_records(company_facts: DataFrame) -> DataFrame:
    """Explode fully parsed payloads into one row per record of every taxonomy, tag and unit, keeping raw fields."""
    passthrough_cols = [name for name in company_facts.columns if name != "payload"]
    return (
        company_facts.selectExpr(
            *passthrough_cols, "explode(payload.facts) AS (taxonomy, concepts)"
        )
        .selectExpr(
            *passthrough_cols, "taxonomy", "explode(concepts) AS (tag, concept)"
        )
        .selectExpr(
            *passthrough_cols,
            "taxonomy",
            "tag",
            "explode(concept.units) AS (unit, records)",
        )
        .selectExpr(
            *passthrough_cols,
            "taxonomy",
            "tag",
            "unit",
            "posexplode(records) AS (record_pos, record)",
        )
        .select(*passthrough_cols, "taxonomy", "tag", "unit", "record_pos", "record.*")
    )
