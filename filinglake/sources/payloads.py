"""Schemas and parsers for the JSON payloads.

Each parser replaces ``body`` with ``payload``, which is null unless the body is exactly one complete
JSON object. The schemas declare only the fields a job needs; other fields are skipped, not deserialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.columns import evaluate_once, sql_name
from filinglake.sources.dictionary import MetricDictionary

REGISTRY_SCHEMA = "map<string, struct<cik_str: bigint, ticker: string, title: string>>"

FILING_ARRAYS = (
    "form",
    "filingDate",
    "reportDate",
    "accessionNumber",
    "primaryDocument",
)
RECENT_FILINGS_FIELDS = ", ".join(f"{name}: array<string>" for name in FILING_ARRAYS)
SUBMISSIONS_SCHEMA = f"struct<filings: struct<recent: struct<{RECENT_FILINGS_FIELDS}>>>"
COMPANY_HEADER_SCHEMA = "struct<sic: string>"

METRIC_RECORD_SCHEMA = (
    "struct<end: string, filed: string, val: decimal(28,6), fy: int, fp: string, form: string, frame: string,"
    " accn: string>"
)
PERIOD_RECORD_SCHEMA = "struct<start: string, end: string, filed: string, val: decimal(28,6), accn: string>"
ALL_FACTS_SCHEMA = f"struct<facts: map<string, map<string, struct<units: map<string, array<{PERIOD_RECORD_SCHEMA}>>>>>>"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_bodies(df: DataFrame, schema: str) -> DataFrame:
    """Parse the ``body`` column into ``payload``.

    ``from_json`` stops after the first value and returns partial results for malformed input, so the body is
    wrapped in an envelope whose trailing sentinel key is only reached if everything before it is well formed.
    The sentinel is the body's hash, which the body cannot contain, and no other key may appear in between.
    The generator prevents predicate pushdown from duplicating the parse in downstream filters.
    """
    wrapped_body = F.expr("""concat('{"":[', body, '],"', seal, '":[]}')""")
    envelope = F.from_json(
        wrapped_body, f"map<string, array<{schema}>>", STRICT_JSON_OPTIONS
    )
    passthrough_columns = [name for name in df.columns if name != "body"]
    is_well_formed = "map_keys(envelope) = array('', seal) AND size(envelope['']) = 1"
    return (
        df.withColumn("seal", F.xxhash64("body").cast("string"))
        .select(*passthrough_columns, "seal", evaluate_once(envelope).alias("envelope"))
        .selectExpr(
            *passthrough_columns,
            f"IF({is_well_formed}, envelope[''][0], NULL) AS payload",
        )
    )


def parse_submissions(fetches: DataFrame) -> DataFrame:
    """Parse the parallel arrays that list a company's recent filings."""
    return parse_bodies(fetches, SUBMISSIONS_SCHEMA)


def parse_headers(fetches: DataFrame) -> DataFrame:
    """Parse only the SIC industry code, which is the cheapest way to check that a body is parseable."""
    return parse_bodies(fetches, COMPANY_HEADER_SCHEMA)


def parse_metric_facts(fetches: DataFrame, dictionary: MetricDictionary) -> DataFrame:
    """Parse the dictionary's ``us-gaap`` tags, one struct field each, and skip all other tags."""
    concept_schema = f"struct<units: map<string, array<{METRIC_RECORD_SCHEMA}>>>"
    fields = ", ".join(f"{sql_name(tag)}: {concept_schema}" for tag in dictionary.tags)
    return parse_bodies(fetches, f"struct<facts: struct<`us-gaap`: struct<{fields}>>>")


def parse_all_facts(fetches: DataFrame) -> DataFrame:
    """Parse the records of every taxonomy, tag and unit."""
    return parse_bodies(fetches, ALL_FACTS_SCHEMA)
