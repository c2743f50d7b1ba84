"""Revenue concentration, regional exposure and segment reorganisations, derived from disclosed revenue lines.

All of a company's reports come from its single current filing list, which bounds the window partitions used here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.functions.columns import TOTAL
from filinglake.functions.names import name_key, starts_with_total
from filinglake.functions.ratios import change_pct, ratio

FILING_ORDER_COLUMNS = ("filing_date", "filing_url")


def measure_concentration(disclosures: DataFrame) -> DataFrame:
    """Return the Herfindahl index (sum of squared shares) and largest line from the latest report covering each year."""
    table_summary = F.expr(
        """struct(filing_url, count(*) AS lines, sum(value) AS total, sum(pow(double(value), 2)) AS squares,
                  max(struct(value, -row_pos AS printed_first, name)) AS top) AS summary"""
    )
    return (
        _filter_positive_line_items(disclosures)
        .groupBy("cik", "kind", "year", *FILING_ORDER_COLUMNS)
        .agg(table_summary)
        .groupBy("cik", "kind", "year")
        .agg(F.max_by("summary", F.struct(*FILING_ORDER_COLUMNS)).alias("latest"))
        .selectExpr(
            "cik",
            "kind",
            "year",
            "latest.filing_url",
            "latest.lines AS line_count",
            "latest.squares / pow(double(latest.total), 2) AS concentration",
            "latest.top.name AS top_name",
            "double(latest.top.value) / double(latest.total) AS top_share",
        )
    )


def measure_regional_exposure(disclosures: DataFrame) -> DataFrame:
    """Return the number of companies with revenue in each region and their mean revenue share there, per year."""
    latest_filing_window = Window.partitionBy("cik", "year").orderBy(
        *map(F.desc, FILING_ORDER_COLUMNS)
    )
    return (
        _filter_positive_line_items(disclosures.filter("kind = 'geographic'"))
        .groupBy("cik", "year", *FILING_ORDER_COLUMNS, name_key("name").alias("region"))
        .agg(F.sum("value").alias("value"))
        .withColumn("age", F.rank().over(latest_filing_window))
        .filter("age = 1")
        .withColumn("total", F.expr("sum(value) OVER (PARTITION BY cik, year)"))
        .groupBy("year", "region")
        .agg(
            F.count("*").alias("companies"),
            F.avg(ratio("value", "total")).alias("mean_share"),
            F.expr("count_if(2 * value > total) AS majority_companies"),
        )
    )


def find_segment_changes(disclosures: DataFrame) -> DataFrame:
    """Return the segment names added or dropped in each report, compared with the company's previous report."""
    filing_window = Window.partitionBy("cik").orderBy(*FILING_ORDER_COLUMNS)
    changes_expr = """inline(concat(
        transform(array_except(names, previous.names), name -> struct(name AS name_key, 'added' AS change)),
        transform(array_except(previous.names, names), name -> struct(name AS name_key, 'dropped' AS change))))"""
    return (
        disclosures.filter(F.expr("kind = 'segment'") & ~starts_with_total("name"))
        .groupBy("cik", *FILING_ORDER_COLUMNS)
        .agg(F.collect_set(name_key("name")).alias("names"))
        .withColumn(
            "previous", F.lag(F.struct("filing_url", "names")).over(filing_window)
        )
        .selectExpr(
            "filing_url",
            "cik",
            "filing_date",
            "previous.filing_url AS previous_url",
            changes_expr,
        )
        .select(
            "filing_url", "name_key", "cik", "filing_date", "previous_url", "change"
        )
    )


def find_recasts(disclosures: DataFrame) -> DataFrame:
    """Return the values that differ from the previous report containing the same line item and year."""
    line_item_key = ["kind", "name_key", "year", "cik"]
    filing_window = Window.partitionBy(*line_item_key).orderBy(*FILING_ORDER_COLUMNS)
    return (
        disclosures.withColumn("name_key", name_key("name"))
        .groupBy(*line_item_key, *FILING_ORDER_COLUMNS)
        .agg(F.sum("value").cast(TOTAL).alias("value"))
        .select(
            "filing_url",
            *line_item_key,
            F.lag("filing_url").over(filing_window).alias("previous_url"),
            F.lag("value").over(filing_window).alias("previous_value"),
            "value",
        )
        .filter("value != previous_value")
        .withColumn(
            "change_pct", change_pct("value - previous_value", "previous_value")
        )
    )


def _filter_positive_line_items(disclosures: DataFrame) -> DataFrame:
    return disclosures.filter(F.expr("value > 0") & ~starts_with_total("name"))
