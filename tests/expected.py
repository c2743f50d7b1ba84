"""Compute expected results with DuckDB and compare Spark's output against them."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from filinglake.defaults import TABLE_KEYWORDS
from filinglake.plans.sql import build_statement
from filinglake.sources.archive import ALL_SCHEMAS
from tests.archives import arrow_schema
from tests.html_tree import Document
from tests.page_tree import describe_table, page_tables

SCANNED_SCHEMAS = {
    "html_table_cells": {
        "fetch_id": "int64",
        "table_pos": "int32",
        "row_pos": "int32",
        "col_pos": "int32",
        "cell_text": "string",
    },
    "revenue_table_locations": {
        "fetch_id": "int64",
        "kind": "string",
        "table_pos": "int32",
        "source_section": "string",
    },
    "document_tables": {
        "fetch_id": "int64",
        "table_pos": "int32",
        "row_count": "int32",
        "cell_count": "int32",
        "nested_tables": "int32",
        "heading": "string",
    },
    "report_table_grids": {
        "source": "string",
        "text_id": "int64",
        **dict.fromkeys(
            ("table_pos", "row_pos", "col_pos", "row_span", "col_span"), "int32"
        ),
        "cell_text": "string",
    },
    "report_table_units": {
        "source": "string",
        "text_id": "int64",
        "table_pos": "int32",
        "title": "string",
        "header_row": "int32",
        "unit_mark": "string",
        "scale": "int32",
    },
}


class DuckDBReference:
    """An in-memory DuckDB database over an archive, with documents parsed by the reference HTML parser."""

    def __init__(self, folder):
        self.connection = duckdb.connect()
        for table in ALL_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                self.connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            else:
                self.connection.register(table, arrow_schema(table).empty_table())
        for name, rows in (self._scan_documents() | self._lay_out_tables()).items():
            schema = SCANNED_SCHEMAS[name]
            self.connection.register(
                name,
                pa.Table.from_pylist(
                    [dict(zip(schema, row)) for row in rows], pa.schema(schema)
                ),
            )

    def query(self, sql):
        return self.connection.sql(sql).to_arrow_table()

    def result(self, name):
        return self.query(
            f"FROM {name}" if name in SCANNED_SCHEMAS else build_statement(name)
        )

    def _scan_documents(self):
        cells, locations, tables = [], [], []
        documents = self.connection.execute(
            "SELECT fetch_id, html FROM filing_documents WHERE http_status = 200"
        ).fetchall()
        for fetch_id, html in documents:
            document = Document(html or "")
            headings = {
                table_pos: text for text, table_pos in reversed(document.headings())
            }
            for table_pos, grid in enumerate(document.grids()):
                num_nested = len(document.tables[table_pos].beneath("table"))
                tables.append(
                    (
                        fetch_id,
                        table_pos,
                        len(grid),
                        sum(map(len, grid)),
                        num_nested,
                        headings.get(table_pos),
                    )
                )
                cells += [
                    (fetch_id, table_pos, r, c, text)
                    for r, row in enumerate(grid)
                    for c, text in enumerate(row)
                ]
            for kind, keywords in TABLE_KEYWORDS.items():
                if location := document.locate(kind, keywords):
                    locations.append((fetch_id, kind, *location))
        return {
            "html_table_cells": cells,
            "revenue_table_locations": locations,
            "document_tables": tables,
        }

    def _lay_out_tables(self):
        cells, units = [], []
        documents = self.connection.execute(
            """SELECT 'filing_documents', fetch_id, html FROM filing_documents WHERE http_status = 200
               UNION ALL SELECT 'report_exhibits', exhibit_id, html FROM report_exhibits"""
        ).fetchall()
        for source, text_id, html in documents:
            for table_pos, (fragments, table_cells) in enumerate(
                page_tables(html or "")
            ):
                cells += [(source, text_id, table_pos, *cell) for cell in table_cells]
                units += [
                    (
                        source,
                        text_id,
                        table_pos,
                        *describe_table(fragments, table_cells),
                    )
                ] * bool(table_cells)
        return {"report_table_grids": cells, "report_table_units": units}


@cache
def expected_in(folder):
    return DuckDBReference(folder)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
