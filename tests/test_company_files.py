from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filinglake import task_files
from filinglake.sinks.csv import (
    EXPORT_COLUMNS,
    audit_company_tables,
    export_per_company,
)
from tests.archives import to_sorted_tuples

TEXTS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    'a""b',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    "#a",
    "007",
    "控股",
    "a\uffffb",
]
TICKERS = [("A/WS", 1), ("B.%2F É:", 1), ("EMPTY", 2)]


def read_csv_contents(directory):
    return {
        str(path.parent.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*.csv")
    }


def test_direct_write_creates_one_file_per_company_identical_to_spark_writer(
    spark, tmp_path, monkeypatch
):
    rows = [(1, seq, text, text) for seq, text in enumerate(TEXTS, start=1)]
    df = spark.createDataFrame(
        rows[::-1], "cik bigint, seq int, first string, last string"
    )
    companies_df = spark.createDataFrame(
        [(ticker.replace("É", "E"), cik) for ticker, cik in TICKERS], ["ticker", "cik"]
    )
    export_per_company(df, companies_df, f"{tmp_path}/direct", ["first", "cik", "last"])
    assert [path.name for path in tmp_path.glob("direct/*/*")] == ["part-00000.csv"] * 3

    monkeypatch.setattr(task_files, "_arrow_uri", lambda *_: "viewfs://elsewhere/")
    export_per_company(
        df, companies_df, f"{tmp_path}/committed", ["first", "cik", "last"]
    )
    assert read_csv_contents(tmp_path / "direct") == read_csv_contents(
        tmp_path / "committed"
    )


@pytest.mark.parametrize("by_name", [True, False])
def test_audit_handles_edge_case_strings_and_detects_missing_files(
    spark, tmp_path, monkeypatch, by_name
):
    if not by_name:
        monkeypatch.setattr(task_files, "_arrow_uri", lambda *_: "viewfs://elsewhere/")
    texts_df = spark.createDataFrame(
        [(1, *item) for item in enumerate(TEXTS, start=1)],
        "cik long, seq int, text string",
    )
    companies_df = spark.createDataFrame([*TICKERS, ("LOST", 1)], ["ticker", "cik"])
    for dataset, columns in EXPORT_COLUMNS.items():
        column_exprs = {
            name: F.col("text") if dtype == "string" else F.lit(None)
            for name, dtype in columns.items()
        }
        df = texts_df.withColumns(
            column_exprs | {"cik": F.col("cik"), "value": F.lit(2)}
        )
        export_per_company(
            df,
            companies_df.filter("ticker != 'LOST'"),
            f"{tmp_path}/{dataset}",
            list(columns),
        )

    audit_df = audit_company_tables(companies_df, str(tmp_path))
    expected_counts = {
        "A/WS": len(TEXTS),
        "B.%2F É:": len(TEXTS),
        "EMPTY": 0,
        "LOST": None,
    }
    assert to_sorted_tuples(audit_df.drop("padded_cik")) == [
        (
            ticker,
            dataset,
            count,
            2 * count if count and dataset == "financial" else None,
        )
        for ticker, count in expected_counts.items()
        for dataset in EXPORT_COLUMNS
    ]
    assert len(audit_df.inputFiles()) == (0 if by_name else 9)
