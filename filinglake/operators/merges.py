"""Merge incremental loads into stored tables.

Each merge function takes the stored rows and a load and returns only the rows to upsert. Loads may arrive out of
order. The stored side is prefiltered to the rows that the load can affect.

A table's ``*_DISTRIBUTION_KEY`` determines which rows are colocated. It keeps rows that are merged together in one
part, and is finer-grained than the company, so a very large company is spread over many parts. Its ``*_PERIOD_EXPR``
clusters rows filed around the same time, so a load of recent filings reads only a few parts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.dates import parse_dates
from filinglake.operators.facts import explode_all_records
from filinglake.operators.feed import filter_valid_records
from filinglake.scaling.joins import prefilter, union_all
from filinglake.scaling.sizing import repartition_by_key
from filinglake.sources.fetches import filter_successful_fetches

# Extracts the two-digit year from an accession number, with or without hyphens; 0 for any other format.
ACCESSION_YEAR_TEMPLATE = (
    "coalesce(try_cast(substr(replace({}, '-'), 11, 2) AS int), 0)"
)
END_YEAR_MONTH = "year(end_date) % 100 * 100 + month(end_date)"

FILING_KEY = ("cik", "accession_number")
# An accession number begins with the filer's id and the year.
FILING_DISTRIBUTION_KEY = ("cik", "substring_index(accession_number, '-', 2)")
FILING_PERIOD_EXPR = ACCESSION_YEAR_TEMPLATE.format("accession_number")
FILING_STORE_SCHEMA = (
    "cik bigint, accession_number string, form string, filing_date date, primary_document string,"
    " first_seen_at timestamp, last_seen_at timestamp, fetches bigint, last_fetch_id bigint"
)

FACT_KEY = ("cik", "accn", "taxonomy", "tag", "unit", "start_date", "end_date")
FACT_DISTRIBUTION_KEY = ("cik", "accn")
FACT_PERIOD_EXPR = (
    f"{ACCESSION_YEAR_TEMPLATE.format('accn')} * 10000 + {END_YEAR_MONTH}"
)
FACT_STORE_SCHEMA = (
    "cik bigint, accn string, taxonomy string, tag string, unit string, start_date date, end_date date,"
    " val decimal(28,6), filed date, action string, base_val decimal(28,6), record_id bigint"
)
# Row count multipliers for partition sizing. A task that writes its facts directly also has to sort them, and
# a task that merges whole parts holds both the stored and the incoming values.
BASE_WEIGHT, WHOLE_MERGE_WEIGHT = 2, 3

FIGURE_KEY = ("cik", "tag", "unit", "start_date", "end_date")
HISTORY_KEY = (*FIGURE_KEY, "filed")
HISTORY_DISTRIBUTION_KEY = ("cik", "end_date")
HISTORY_PERIOD_EXPR = END_YEAR_MONTH
HISTORY_STORE_SCHEMA = (
    "cik bigint, tag string, unit string, start_date date, end_date date, filed date, record_id bigint,"
    " val decimal(28,6), version int, valid_to date"
)

REPORT_STORE_SCHEMA = (
    "cik bigint, fetch_id bigint, fetched_at timestamp, run_no int,"
    " findings array<struct<seq: int, rule: string, fiscal_year: int, status: string, message: string>>"
)


def merge_filings(
    stored: DataFrame, filings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the filing index for the filings listed by new fetches of ``companies``.

    A filing's details come from the latest fetch that lists it, so an older fetch never overwrites a newer one.
    """
    detail_cols = "form, filing_date, primary_document"
    incoming = filings.groupBy(*FILING_KEY, "fetch_id").agg(
        F.expr(
            f"max(struct(fetched_at, fetch_id, -source_pos AS listed_first, {detail_cols})) AS listing"
        ),
        F.expr("min(fetched_at) AS first_seen_at"),
        F.expr("1L AS fetches"),
    )
    existing = prefilter(stored, companies, "cik").selectExpr(
        *FILING_KEY,
        f"struct(last_seen_at AS fetched_at, last_fetch_id AS fetch_id, 0 AS listed_first, {detail_cols}) AS listing",
        "first_seen_at",
        "fetches",
    )
    return (
        union_all([incoming, existing])
        .groupBy(*FILING_KEY)
        .agg(
            F.expr("max(listing) AS listing"),
            F.expr("min(first_seen_at) AS first_seen_at"),
            F.expr("sum(fetches) AS fetches"),
            F.expr("count(fetch_id) > 0 AS relisted"),
        )
        .filter("relisted")
        .selectExpr(
            *FILING_KEY,
            "listing.form",
            "listing.filing_date",
            "listing.primary_document",
            "first_seen_at",
            "listing.fetched_at AS last_seen_at",
            "fetches",
            "listing.fetch_id AS last_fetch_id",
        )
    )


def build_base_facts(company_facts: DataFrame, record_count: int) -> DataFrame:
    """Build the initial fact store from fully parsed payloads, deduplicating to the last listed record per key.

    ``record_count`` is the estimated number of records in the payloads and only affects the partition count.
    """
    dates = parse_dates(start_date="start", end_date="`end`", filed="filed")
    records = (
        explode_all_records(company_facts)
        .select("cik", "accn", "taxonomy", "tag", "unit", "record_pos", "val", dates)
        .dropna(subset=["accn", "val", "end_date", "filed"])
    )
    return (
        repartition_by_key(records, FACT_KEY, BASE_WEIGHT * record_count)
        .groupBy(*FACT_KEY)
        .agg(
            F.expr("max_by(val, record_pos) AS val"),
            F.expr("max_by(filed, record_pos) AS filed"),
        )
        .selectExpr(
            "*", "'kept' AS action", "val AS base_val", "bigint(NULL) AS record_id"
        )
    )


def merge_shuffles_most_facts(
    stored: DataFrame, feed: DataFrame, stored_count: int
) -> bool:
    """Return whether merging the feed would shuffle over half of the ``stored_count`` rows even after prefiltering."""
    return 2 * prefilter(stored, feed, "accn").count() > stored_count


def merge_facts(
    stored: DataFrame, feed: DataFrame, row_count: int, whole: bool = False
) -> DataFrame:
    """Return the facts with a newer record in the feed than in the store, and their ``action`` relative to the base value.

    The store tracks each fact's base value and last applied record, so the merge is idempotent. With ``whole``,
    all other ``stored`` facts are also returned, unchanged.
    ``row_count`` is the estimated combined row count of the two tables and only affects the partition count.
    """
    incoming = (
        filter_valid_records(feed)
        .filter("record_id IS NOT NULL")
        .select(*FACT_KEY, "val", "filed", "record_id")
    )
    state_cols = (*FACT_KEY, "base_val", "record_id AS applied_id")
    existing = (
        stored.selectExpr(*state_cols, "val", "filed")
        if whole
        else prefilter(stored, feed, "accn").selectExpr(*state_cols)
    )
    is_newer = "record_id IS NOT NULL AND (record_id <= applied_id) IS NOT TRUE"
    facts = (
        repartition_by_key(
            union_all([incoming, existing]),
            FACT_KEY,
            WHOLE_MERGE_WEIGHT * row_count if whole else row_count,
        )
        .groupBy(*FACT_KEY)
        .agg(
            *(
                F.expr(f"max_by({name}, record_id) AS {name}")
                for name in ("val", "filed")
            ),
            *(
                F.expr(f"max(IF(record_id IS NULL, {name}, NULL)) AS stored_{name}")
                for name in ("val", "filed")
            ),
            *(
                F.max(name).alias(name)
                for name in ("base_val", "record_id", "applied_id")
            ),
        )
    )
    if whole:
        stored_cols = {
            "val": "stored_val",
            "filed": "stored_filed",
            "record_id": "applied_id",
        }
        facts = facts.withColumns(
            {
                name: F.expr(f"IF({is_newer}, {name}, {old})")
                for name, old in stored_cols.items()
            }
        )
    else:
        facts = facts.filter(is_newer)
    action = """CASE WHEN record_id IS NULL THEN 'kept'
                     WHEN base_val IS NULL THEN 'inserted'
                     WHEN base_val = val THEN 'confirmed'
                     ELSE 'updated' END AS action"""
    return facts.selectExpr(*FACT_KEY, "val", "filed", action, "base_val", "record_id")


def merge_history(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the value history rows that ``records`` insert or update.

    The store has a row for every date a figure was filed, but only the dates on which its value changed
    have a ``version``. The other rows are kept so that a late-arriving record can split a stored interval.
    """
    state_cols = ("record_id", "version", "valid_to")
    existing = prefilter(stored, records, "cik").selectExpr(
        *HISTORY_KEY,
        "record_id",
        "val",
        *(f"{name} AS stored_{name}" for name in state_cols),
    )
    window = f"PARTITION BY {', '.join(FIGURE_KEY)} ORDER BY filed"
    return (
        union_all([records.select(*HISTORY_KEY, "record_id", "val"), existing])
        .groupBy(*HISTORY_KEY)
        .agg(
            F.expr("max(record_id) AS record_id"),
            F.expr("max_by(val, record_id) AS val"),
            *(F.expr(f"max(stored_{name}) AS stored_{name}") for name in state_cols),
        )
        .withColumn("changes", F.expr(f"NOT val <=> lag(val) OVER ({window})"))
        .selectExpr(
            "*",
            f"IF(changes, int(count_if(changes) OVER ({window})), NULL) AS version",
            f"IF(changes, lead(IF(changes, filed, NULL)) IGNORE NULLS OVER ({window}), NULL) AS valid_to",
        )
        .filter(" OR ".join(f"NOT {name} <=> stored_{name}" for name in state_cols))
        .select(*HISTORY_KEY, "record_id", "val", "version", "valid_to")
    )


def build_value_intervals(history: DataFrame) -> DataFrame:
    """Convert the history to SCD Type 2 intervals, with each value valid from its filing date until it is superseded."""
    return history.filter("version IS NOT NULL").selectExpr(
        *FIGURE_KEY, "version", "val", "filed AS valid_from", "valid_to"
    )


def find_stale_reports(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each company whose stored report is missing or based on an older fetch."""
    return (
        filter_successful_fetches(fetches)
        .groupBy("cik")
        .agg(F.expr("max(struct(fetched_at, fetch_id)) AS newest"))
        .join(
            stored.selectExpr("cik", "struct(fetched_at, fetch_id) AS checked"),
            "cik",
            "left",
        )
        .filter("checked IS NULL OR newest > checked")
        .select("cik", "newest.fetch_id", "newest.fetched_at")
    )


def build_report_store_rows(
    rechecked_companies: DataFrame, report: DataFrame, run_no: int
) -> DataFrame:
    """Build one row per rechecked company, so an upsert replaces all its earlier findings even if it now has none."""
    findings = report.groupBy("cik").agg(
        F.expr(
            "collect_list(struct(seq, rule, fiscal_year, status, message)) AS findings"
        )
    )
    return rechecked_companies.withColumn("run_no", F.lit(run_no)).join(
        findings, "cik", "left"
    )
