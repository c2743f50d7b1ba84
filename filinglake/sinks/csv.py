"""Write and read spreadsheet-compatible CSV files that round-trip losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake import files, task_files
from filinglake.functions.identifiers import export_prefix, normalize_cik
from filinglake.operators.screening import get_company_key
from filinglake.scaling.joins import fan_out_join, join_aggregate, union_all
from filinglake.session import get_fixed_partition_count

DIALECT = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty cell is always null. Setting nullValue to a sentinel that never occurs preserves "" as an empty string.
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}

# Characters that Spark escapes as %XX in partition directory names.
PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

# Column names and types of each per-company export.
EXPORT_COLUMNS = {
    "filings": {
        "cik": "string",
        "form": "string",
        "filing_date": "date",
        "accession_number": "string",
        "primary_document": "string",
        "filing_url": "string",
        "fiscal_year": "int",
    },
    "financial": {
        "metric": "string",
        "metric_name": "string",
        "value": "decimal(28,6)",
        "unit": "string",
        "fiscal_year": "int",
        "fiscal_period": "string",
        "form": "string",
        "filed_date": "date",
        "end_date": "date",
        "frame": "string",
        "Accession_Number": "string",
    },
    "quality_report": {"type": "string", "message": "string"},
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with headers."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    header: bool = True,
) -> DataFrame:
    """Read a CSV dataset with the given column types, or as string columns named after its header."""
    schema = columns and ", ".join(
        f"{name} {data_type}" for name, data_type in columns.items()
    )
    with files.limit_listing_parallelism(spark):
        return spark.read.options(**READ_OPTIONS).csv(
            path, schema=schema, header=header
        )


def export_per_company(
    df: DataFrame, companies: DataFrame, path: str, columns: Sequence[str]
) -> None:
    """Write the rows for each of ``companies``, ordered by ``seq``, to ``path/company=TICKER_0000001234``.

    With multiple lookback periods, the output is partitioned by ``years_back=N`` first. The ``cik`` column,
    if exported, is zero-padded to ten digits. The header is written as a regular row, so a company with no rows
    still gets a file.

    Tasks write directly to the final paths. Spark's writer adds milliseconds of overhead per file and then moves
    each directory sequentially on the driver, so it is only a fallback for storage that tasks cannot open directly.
    """
    spark, key = df.sparkSession, get_company_key(df)
    partition_cols = [*key[1:], "company"]
    targets = companies.select(
        *key,
        export_prefix("ticker", "cik").alias("company"),
        _export_file_path(key).alias("path"),
    )
    headers = targets.select(
        *partition_cols,
        "path",
        F.lit(0).alias("seq"),
        *(F.lit(name).alias(name) for name in columns),
    )
    data_rows = (
        fan_out_join(df, targets, key, "seq")
        .withColumn("cik", normalize_cik("cik"))
        .select(
            *partition_cols,
            "path",
            "seq",
            *(F.col(name).cast("string") for name in columns),
        )
    )
    records = headers.union(data_rows)
    if task_files.can_open(spark, path):
        text = F.concat(F.to_csv(F.struct(*columns), WRITE_OPTIONS), F.lit("\n")).alias(
            "text"
        )
        task_files.write_text_files(
            records.select("path", F.col("seq").alias("place"), text),
            path,
            companies.count(),
        )
        files.touch(spark, f"{path}/_SUCCESS")
    else:
        # Creating many small files is slow, so fix the partition count to stop AQE from coalescing by size.
        sorted_df = records.repartition(
            get_fixed_partition_count(spark), *partition_cols
        ).sortWithinPartitions(*partition_cols, "seq")
        sorted_df.drop("path", "seq").write.options(**WRITE_OPTIONS).partitionBy(
            *partition_cols
        ).csv(path, header=False)


def export_company_tables(
    tables: Mapping[str, DataFrame], companies: DataFrame, output_dir: str
) -> None:
    """Export the ``filings``, ``financial`` and ``quality_report`` tables, each to its own subdirectory."""
    exports = {
        "filings": tables["filings"].withColumn("fiscal_year", F.lit(None).cast("int")),
        "financial": tables["financial"].withColumnRenamed(
            "accession_number", "Accession_Number"
        ),
        "quality_report": tables["quality_report"],
    }
    for dataset, df in exports.items():
        export_per_company(
            df, companies, f"{output_dir}/{dataset}", list(EXPORT_COLUMNS[dataset])
        )


def export_revenue_tables(
    revenue_lines: DataFrame, companies: DataFrame, output_dir: str
) -> None:
    """Export revenue lines, latest report first, to ``segment`` and ``geographic``, partitioned by company.

    The ``amounts`` column maps years to values. Each file has one column per year present in its data, so the schema
    varies by file, which Spark's CSV writer does not support. A company with no lines of a kind gets no file for it.
    """
    key = get_company_key(revenue_lines)
    years = revenue_lines.select(
        *key, "kind", F.explode(F.map_keys("amounts")).alias("year")
    )
    years_by_file = years.groupBy(*key, "kind").agg(
        F.sort_array(F.collect_set("year")).alias("years")
    )
    source_cols = ("filing_date", "filing_url", "source_section")
    year_headers = F.transform("years", lambda year: F.format_string("year_%04d", year))
    amounts = F.transform(
        "years",
        lambda year: F.coalesce(F.col("amounts")[year].cast("string"), F.lit("")),
    )
    name_csv, source_csv = (
        F.to_csv(F.struct(*cols), WRITE_OPTIONS) for cols in (["name"], source_cols)
    )

    headers = years_by_file.withColumn(
        "text", F.concat_ws(",", F.lit("name"), year_headers, *map(F.lit, source_cols))
    )
    data_rows = join_aggregate(
        revenue_lines, years_by_file, [*key, "kind"]
    ).withColumns(
        {
            "text": F.concat_ws(",", name_csv, amounts, source_csv),
            "place": F.struct(-F.unix_date("filing_date"), "filing_url", "row_pos"),
        }
    )
    targets = companies.select(*key, _export_file_path(key).alias("file"))
    records = fan_out_join(union_all([headers, data_rows]), targets, key, "place")
    csv_lines = records.selectExpr(
        "kind || '/' || file AS path", "place", "text || '\\n' AS text"
    )
    task_files.write_text_files(csv_lines, output_dir, 2 * companies.count())


def audit_company_tables(companies: DataFrame, output_dir: str) -> DataFrame:
    """Read the exports back and return the ``row_count`` and the facts' ``value_sum`` per ticker and dataset.

    ``row_count`` is null if the file is missing. Where the storage supports it, tasks open the files directly by
    path, which avoids directory listings and keeps the file list off the driver.
    """
    spark = companies.sparkSession
    paths_df = companies.select(
        export_prefix("ticker", "cik").alias("company"),
        _export_file_path(["cik"]).alias("path"),
    )
    paths_df = paths_df.repartition(
        task_files.estimate_task_count(spark, companies.count()), "company"
    ).distinct()

    def read_raw_records(path: str, columns: Sequence[str]) -> DataFrame:
        if task_files.can_open(spark, path):
            return task_files.read_csv_records(paths_df, path, columns)
        return read_csv(
            spark, path, dict.fromkeys([*columns, "company"], "string"), header=False
        )

    def read_export(dataset: str, columns: Mapping[str, str]) -> DataFrame:
        # Read the header as a row to distinguish an empty export from a missing one.
        raw_df = read_raw_records(f"{output_dir}/{dataset}", list(columns))
        is_data = F.concat_ws(",", *columns) != ",".join(columns)
        typed_cols = (
            F.when(is_data, F.col(name).cast(data_type)).alias(name)
            for name, data_type in columns.items()
        )
        return raw_df.select(
            "company",
            F.lit(dataset).alias("dataset"),
            is_data.alias("is_data"),
            *typed_cols,
        )

    totals = (
        union_all(read_export(*export) for export in EXPORT_COLUMNS.items())
        .groupBy("company", "dataset")
        .agg(
            F.count_if("is_data").alias("row_count"), F.sum("value").alias("value_sum")
        )
    )
    expected = companies.select(
        "ticker",
        F.explode(F.lit(list(EXPORT_COLUMNS))).alias("dataset"),
        normalize_cik("cik").alias("padded_cik"),
        export_prefix("ticker", "cik").alias("company"),
    )
    return expected.join(totals, ["company", "dataset"], "left").select(
        "ticker", "dataset", "padded_cik", "row_count", "value_sum"
    )


def _export_file_path(key: Sequence[str]) -> Column:
    """Build a company's file path relative to the dataset root, given the key from :func:`get_company_key`."""
    company = _escape_partition_value(export_prefix("ticker", "cik"))
    partition_dirs = [
        *(F.concat(F.lit(f"{name}="), name) for name in key[1:]),
        F.concat(F.lit("company="), company),
    ]
    return F.concat_ws("/", *partition_dirs, F.lit("part-00000.csv"))


def _escape_partition_value(value: Column) -> Column:
    def escape_char(char: Column) -> Column:
        escaped = F.format_string("%%%02X", F.ascii(char))
        return F.when(char.rlike(PARTITION_ESCAPE_PATTERN), escaped).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), escape_char), "")
