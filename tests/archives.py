"""Helpers for building small test archives. All companies, filings and figures in the tests are fictional."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from filinglake.sources.archive import ALL_SCHEMAS, SCHEMAS
from filinglake.sources.dictionary import STANDARD_METRICS, MetricDictionary

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(28,6)": pa.decimal128(28, 6),
    "array": pa.list_(
        pa.struct(
            {
                "kind": "string",
                "name": "string",
                "year": "int32",
                "value": pa.decimal128(28, 6),
            }
        )
    ),
}

ids = count(1)


def write_archive(folder, **tables):
    """Write an archive with the given tables and return its path.

    ``metric_tags`` defaults to the standard dictionary, other raw tables default to empty, and optional tables
    are written only if given.
    """
    tables.setdefault(
        "metric_tags", [entry._asdict() for entry in MetricDictionary.of().entries]
    )
    for name in SCHEMAS | tables:
        add_rows(folder, name, tables.get(name, []))
    return str(folder)


def arrow_schema(table):
    columns = ALL_SCHEMAS[table].partition("<")[0].split(", ")
    return pa.schema(
        (name, ARROW_TYPES[type_name]) for name, type_name in map(str.split, columns)
    )


def add_rows(folder, table, rows):
    """Append rows to an archive table as a new Parquet file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table)),
        table_dir / f"part-{next(ids)}.parquet",
    )


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text):
    return text and date.fromisoformat(text)


def entry(entry_no, ticker, cik, title="Acme Corp"):
    return {"entry_no": entry_no, "ticker": ticker, "cik": cik, "title": title}


def request(ticker, years_back=None, at="2024-01-01"):
    return {
        "request_id": next(ids),
        "ticker": ticker,
        "years_back": years_back,
        "requested_at": utc_timestamp(at),
    }


def make_fetch(cik, body, at="2024-12-01", status=200):
    return {
        "fetch_id": next(ids),
        "cik": cik,
        "fetched_at": utc_timestamp(at),
        "http_status": status,
        "body": body,
    }


def document(cik, accession, html, at="2024-12-01", status=200, name="k.htm"):
    return make_fetch(cik, None, at, status) | {
        "accession_folder": accession.replace("-", ""),
        "document_name": name,
        "html": html,
    }


def exhibit(cik, accession, html):
    return {
        "exhibit_id": next(ids),
        "cik": cik,
        "accession_folder": accession.replace("-", ""),
        "html": html,
    }


def filing(form, filed, accession, report_date=None, name="k.htm"):
    return {
        "form": form,
        "filingDate": filed,
        "accessionNumber": accession,
        "reportDate": report_date,
        "primaryDocument": name,
    }


def make_submissions_body(*filings):
    arrays = {name: [row[name] for row in filings] for name in filing(None, None, None)}
    return json.dumps({"filings": {"recent": arrays}})


def figure(metric, year, val, **overrides):
    """Build an annual ``(tag, record)`` pair for a metric's preferred tag, for :func:`make_facts_body`."""
    record = {
        "end": f"{year}-12-31",
        "filed": f"{year + 1}-02-15",
        "val": val,
        "fy": year,
        "fp": "FY",
        "accn": f"a-{year}",
    }
    return STANDARD_METRICS[metric][0], record | overrides


def make_annual_figures(year, **values):
    return [figure(metric, year, val) for metric, val in values.items()]


def make_facts_body(*figures):
    tags = {}
    for tag, record in figures:
        tags.setdefault(tag, {"units": {"USD": []}})["units"]["USD"].append(record)
    return json.dumps({"facts": {"us-gaap": tags}})


def record(
    metric,
    val,
    end="2023-12-31",
    filed="2024-02-15",
    start=None,
    received=None,
    **overrides,
):
    """Build a valid feed record for a metric's preferred tag."""
    return {
        "record_id": next(ids),
        "cik": 1,
        "accn": f"a-{filed}",
        "taxonomy": "us-gaap",
        "tag": STANDARD_METRICS[metric][0],
        "unit": "USD",
        "val": Decimal(str(val)),
        "start_date": day(start),
        "end_date": day(end),
        "filed": day(filed),
        "fy": int(end[:4]),
        "fp": "FY",
        "form": "10-K",
        "received_at": utc_timestamp(received or filed),
    } | overrides


def to_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
