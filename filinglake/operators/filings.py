"""Build the index of periodic reports and analyze amendments, filing gaps and filing delays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.defaults import ANNUAL_FORMS, AS_OF, PERIODIC_FORMS, LOOKBACK_YEARS
from filinglake.functions.dates import parse_date, within_lookback
from filinglake.functions.identifiers import accession_folder, filing_url
from filinglake.operators.screening import get_company_key
from filinglake.sources.payloads import FILING_ARRAYS

# Filing deadline for each form, in days after the period end.
DUE_DAYS = {"10-K": 90, "10-Q": 45}


def explode_filings(submissions: DataFrame) -> DataFrame:
    """Explode the parallel arrays in parsed submissions into one row per filing, with its document URL.

    Short or missing arrays are padded with nulls. A payload without filings produces one row of nulls.
    """
    passthrough_cols = [name for name in submissions.columns if name != "payload"]
    arrays = [
        F.expr(f"coalesce(payload.filings.recent.{name}, array())").alias(name)
        for name in FILING_ARRAYS
    ]
    exploded = submissions.select(
        *passthrough_cols,
        F.expr("payload IS NOT NULL AS readable"),
        F.posexplode_outer(F.arrays_zip(*arrays)).alias("source_pos", "filing"),
    )
    return exploded.select(
        *passthrough_cols,
        "readable",
        "source_pos",
        "filing.form",
        parse_date("filing.filingDate").alias("filing_date"),
        parse_date("filing.reportDate").alias("report_date"),
        F.expr("filing.accessionNumber AS accession_number"),
        F.expr("filing.primaryDocument AS primary_document"),
        filing_url("cik", "filing.accessionNumber", "filing.primaryDocument").alias(
            "filing_url"
        ),
    )


def classify_filings(
    submissions: DataFrame,
    as_of: date = AS_OF,
    years_back: int | None = LOOKBACK_YEARS,
    forms: Sequence[str] = PERIODIC_FORMS,
) -> DataFrame:
    """Flatten parsed submissions and label each filing with a validation ``outcome``.

    A filing is accepted if it is a complete entry for one of ``forms`` filed within the lookback
    period, or at any time if ``years_back`` is None. Other forms and older filings are ignored.
    """
    is_recent = (
        F.lit(True)
        if years_back is None
        else within_lookback("filing_date", as_of, years_back)
    )
    outcome = (
        F.when(F.expr("NOT readable"), "unreadable")
        .when(F.isnull("form") | ~F.col("form").isin(*forms), "ignored")
        .when(F.isnull("filing_date"), "bad_date")
        .when(~is_recent, "ignored")
        .when(
            F.expr("accession_number IS NULL OR primary_document IS NULL"),
            "missing_field",
        )
        .otherwise("accepted")
    )
    return explode_filings(submissions).withColumn("outcome", outcome).drop("readable")


def order_filings(filings: DataFrame) -> DataFrame:
    """Add a per-company row number ``seq``: latest filing date first, with ties broken by source position."""
    window = Window.partitionBy(*get_company_key(filings)).orderBy(
        F.desc("filing_date"), "source_pos"
    )
    return filings.withColumn("seq", F.row_number().over(window))


def limit_rows_per_company(
    ordered_df: DataFrame, max_rows: int, count_col: str
) -> DataFrame:
    """Keep each company's first ``max_rows`` rows by ``seq``, adding its total row count as ``count_col``."""
    company_window = Window.partitionBy(*get_company_key(ordered_df))
    return ordered_df.withColumn(count_col, F.count("*").over(company_window)).filter(
        F.col("seq") <= max_rows
    )


def filter_annual_reports(filings: DataFrame) -> DataFrame:
    """Return one row per annual report document, deduplicated to its latest filing date."""
    return (
        filings.filter(F.col("form").isin(*ANNUAL_FORMS))
        .groupBy(
            *get_company_key(filings),
            "filing_url",
            accession_folder("accession_number").alias("accession_folder"),
            F.col("primary_document").alias("document_name"),
        )
        .agg(F.max("filing_date").alias("filing_date"))
    )


def fill_filing_fiscal_year(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the maximum ``fiscal_year`` and the ``fact_count`` of the facts reported in each filing."""
    join_keys = ["cik", "accession_number"]
    fact_stats = facts.groupBy(*join_keys).agg(
        F.max("fiscal_year").alias("fiscal_year"), F.count("*").alias("fact_count")
    )
    return filings.join(fact_stats, join_keys, "left").fillna({"fact_count": 0})


def link_amendments(filings: DataFrame) -> DataFrame:
    """Link each amendment to the latest original report for the same period filed on or before it.

    A running maximum avoids a self-join, which would be quadratic for companies with many filings per period.
    """
    report_window = Window.partitionBy(
        "cik", F.expr("substring_index(form, '/', 1)"), "report_date"
    )
    original = F.expr(
        """max(IF(endswith(form, '/A') OR report_date IS NULL, NULL,
                  struct(filing_date, -source_pos AS listed_first, accession_number)))"""
    ).over(report_window.orderBy("filing_date"))
    return (
        filings.withColumn("original", original)
        .filter("endswith(form, '/A')")
        .selectExpr(
            "cik",
            "source_pos",
            "accession_number",
            "form",
            "report_date",
            "original.accession_number AS original_accession",
            "datediff(filing_date, original.filing_date) AS days_after",
        )
    )


def find_filing_gaps(filings: DataFrame, as_of: date, max_gap_days: int) -> DataFrame:
    """Find gaps longer than ``max_gap_days`` in which a company filed no original report, up to ``as_of``."""
    originals = filings.filter(
        F.col("form").isin(*DUE_DAYS) & (F.col("filing_date") <= F.lit(as_of))
    )
    filing_dates = originals.selectExpr("cik", "filing_date AS last_filed").distinct()
    return (
        filing_dates.withColumn(
            "next_filed",
            F.expr("lead(last_filed) OVER (PARTITION BY cik ORDER BY last_filed)"),
        )
        .withColumn(
            "gap_days", F.datediff(F.coalesce("next_filed", F.lit(as_of)), "last_filed")
        )
        .filter(F.col("gap_days") > max_gap_days)
    )


def summarize_filing_delays(filings: DataFrame) -> DataFrame:
    """Summarize the days from period end to filing, by form and year.

    Percentiles are exact. They are computed from a histogram of delays, whose size is bounded by the date range.
    """
    histogram = (
        filings.filter(F.col("form").isin(*DUE_DAYS))
        .groupBy("cik", "accession_number")
        .agg(
            F.expr(
                "min_by(struct(form, filing_date, report_date), source_pos) AS filing"
            )
        )
        .filter("filing.report_date <= filing.filing_date")
        .selectExpr(
            "filing.form",
            "year(filing.report_date) AS report_year",
            "datediff(filing.filing_date, filing.report_date) AS delay",
        )
        .groupBy("form", "report_year", "delay")
        .agg(F.count("*").alias("n"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY form, report_year ORDER BY delay) AS reached",
        "sum(n) OVER (PARTITION BY form, report_year) AS total",
    )
    deadline_cases = " ".join(
        f"WHEN '{form}' THEN {days}" for form, days in DUE_DAYS.items()
    )
    return cumulative.groupBy("form", "report_year").agg(
        F.expr("sum(n) AS filings"),
        F.expr(
            f"sum(IF(delay > CASE form {deadline_cases} END, n, 0)) AS late_filings"
        ),
        F.expr("sum(n * delay) / sum(n) AS mean_delay"),
        F.expr("min(IF(2 * reached >= total, delay, NULL)) AS median_delay"),
        F.expr("min(IF(10 * reached >= 9 * total, delay, NULL)) AS p90_delay"),
    )
