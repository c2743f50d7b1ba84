"""Reconcile reports across all sources to distinguish stale downloads from missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.defaults import ANNUAL_FORMS, PERIODIC_FORMS
from filinglake.functions.dates import utc_date
from filinglake.functions.identifiers import accession_folder
from filinglake.scaling.joins import join_aggregate, union_all
from filinglake.sources.fetches import DOCUMENT_KEY, filter_successful_fetches

REPORT_KEY = ("cik", "accession_number")
COUNT_COLUMNS = ("listings", "payload_facts", "feed_records")


def count_report_references(
    filings_df: DataFrame, facts_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return one row per periodic report found in any source, with per-source counts in :data:`COUNT_COLUMNS`.

    If the sources conflict, the minimum ``form`` and earliest ``filing_date`` are used. Feed records that were
    delivered more than once are deduplicated.
    """
    feed_df = records_df.selectExpr(
        "record_id", "cik", "accn AS accession_number", "form", "filed AS filing_date"
    ).distinct()
    source_dfs = (
        filings_df,
        facts_df.withColumnRenamed("filed_date", "filing_date"),
        feed_df,
    )
    references_df = union_all(
        df.select(*REPORT_KEY, "form", "filing_date", F.lit(True).alias(name))
        for name, df in zip(COUNT_COLUMNS, source_dfs)
    )
    # Find the minimum form by its index in a sorted array, since min() on a string forces a sort-based aggregation.
    sorted_forms = F.lit(sorted(PERIODIC_FORMS))
    return (
        references_df.filter(
            F.col("accession_number").isNotNull() & F.col("form").isin(*PERIODIC_FORMS)
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.element_at(
                sorted_forms,
                F.min(F.array_position(sorted_forms, F.col("form"))).cast("int"),
            ).alias("form"),
            F.min("filing_date").alias("filing_date"),
            *(F.count(name).alias(name) for name in COUNT_COLUMNS),
        )
    )


def audit_report_completeness(
    reports_df: DataFrame,
    submissions_df: DataFrame,
    company_facts_df: DataFrame,
    documents_df: DataFrame,
) -> DataFrame:
    """Add ``has_document`` and ``status`` (the first failed check) to the output of :func:`count_report_references`.

    A report missing from a company's filing list or facts is ``list_stale`` or ``facts_stale`` if that payload was not
    fetched after the filing date, so a refetch may help. Otherwise it is ``unlisted`` or ``no_facts``.
    The remaining statuses, in order, are ``not_in_feed``, ``no_document`` (annual reports only) and ``complete``.
    """
    fetch_dates_df = union_all(
        filter_successful_fetches(fetches_df).select(
            "cik", utc_date("fetched_at").alias(name)
        )
        for name, fetches_df in (
            ("list_day", submissions_df),
            ("facts_day", company_facts_df),
        )
    )
    latest_fetch_df = fetch_dates_df.groupBy("cik").agg(
        *(F.max(name).alias(name) for name in ("list_day", "facts_day"))
    )
    status_expr = f"""CASE WHEN listings = 0 THEN IF(list_day > filing_date, 'unlisted', 'list_stale')
                      WHEN payload_facts = 0 THEN IF(facts_day > filing_date, 'no_facts', 'facts_stale')
                      WHEN feed_records = 0 THEN 'not_in_feed'
                      WHEN form IN {ANNUAL_FORMS} AND NOT has_document THEN 'no_document'
                      ELSE 'complete' END AS status"""
    audit_df = reports_df.withColumn(
        "accession_folder", accession_folder("accession_number")
    )
    audit_df = audit_df.join(
        _get_document_availability(documents_df), ["cik", "accession_folder"], "left"
    )
    audit_df = join_aggregate(audit_df, latest_fetch_df, "cik", "left").fillna(
        {"has_document": False}
    )
    return audit_df.selectExpr(*reports_df.columns, "has_document", status_expr)


def _get_document_availability(documents_df: DataFrame) -> DataFrame:
    fetched_df = (
        filter_successful_fetches(documents_df)
        .withColumn("filled", F.expr("html != ''"))
        .drop("html")
    )
    latest_df = fetched_df.groupBy(*DOCUMENT_KEY).agg(
        F.expr("max_by(filled, struct(fetched_at, fetch_id)) AS filled")
    )
    return latest_df.groupBy("cik", "accession_folder").agg(
        F.bool_or("filled").alias("has_document")
    )
