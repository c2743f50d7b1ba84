"""Extract every table in a document as rendered, resolving merged cells to their row and column positions.

Plain-text tables are parsed with Spark expressions. HTML needs a stack for tag matching, so only HTML is sent to
Python, where it is parsed with the rules of ``markup``. Unlike in that module, each row, cell and text node belongs
only to its nearest enclosing table, row and cell, respectively. No shuffle is required.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from filinglake.functions.columns import evaluate_once
from filinglake.session import limit_arrow_batch_size
from filinglake.shipping import ship_library
from filinglake.sources.markup import (
    CELL_TAGS,
    DOCUMENTS_PER_CHUNK,
    TOKEN,
    VOID_TAGS,
    decode_entities,
)

CELL_POSITION_FIELDS = ("row_pos", "col_pos", "row_span", "col_span")
CELL_TYPE = pa.struct(
    {**dict.fromkeys(CELL_POSITION_FIELDS, pa.int32()), "cell_text": pa.string()}
)
TABLES_TYPE = pa.list_(
    pa.struct({"lead": pa.list_(pa.string()), "cells": pa.list_(CELL_TYPE)})
)

# Spans above the HTML standard's colspan limit are treated as 1.
MAX_SPAN = 1000
MAX_LEAD_FRAGMENTS = 2
ATTRIBUTE = re.compile(
    r"""([^\s/=>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
WHITE_SPACE = r"\p{IsWhite_Space}"


def read_page_tables(documents: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per non-empty table. Empty tables, rows and cells still count toward positions.

    Each table has a ``table_pos`` and ``cells``, ordered by row and column. Each cell has the
    :data:`CELL_POSITION_FIELDS`, a whitespace-normalized ``cell_text`` and the ``width`` of its raw text. ``lead``
    holds the last two text fragments before the table. A document with no end tags is flagged ``plain_text``: a table
    is then a block of lines where at least one contains two consecutive spaces, and a fragment is a line. In HTML,
    line breaks become spaces and superscripts are dropped.
    """
    ship_library(documents.sparkSession)
    limit_arrow_batch_size(documents.sparkSession)
    passthrough_columns = [name for name in documents.columns if name != "html"]
    is_markup = F.col("html").contains("</")
    html_tables = F.arrow_udf(_scan_batches, from_arrow_type(TABLES_TYPE))(
        F.when(is_markup, F.col("html").cast("binary"))
    )
    tables = F.when(is_markup, html_tables).otherwise(
        _parse_plain_text_tables(F.col("html"))
    )

    def normalize_cell(cell: Column) -> Column:
        text = cell["cell_text"]
        return cell.withField("width", F.length(text)).withField(
            "cell_text", _normalize_whitespace(text)
        )

    cells = F.filter(
        F.transform("table.cells", normalize_cell), lambda cell: cell["cell_text"] != ""
    )
    return (
        documents.withColumn("plain_text", ~is_markup)
        .select(
            *passthrough_columns,
            "plain_text",
            F.posexplode(tables).alias("table_pos", "table"),
        )
        .withColumn("lead", F.transform("table.lead", _normalize_whitespace))
        .withColumn("cells", evaluate_once(cells))
        .where("size(cells) > 0")
        .drop("table")
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def _parse_plain_text_tables(text: Column) -> Column:
    def parse_cells(line: Column, row_pos: Column) -> Column:
        # Each cell keeps its leading spaces. The tab is a placeholder first cell when the line starts with a gap.
        cell_texts = F.split(F.concat(F.lit("\t"), line), "(?<! )(?=  )")
        return F.transform(
            cell_texts,
            lambda cell_text, col_pos: F.struct(
                row_pos, col_pos, F.lit(1), F.lit(1), cell_text
            ),
        )

    def parse_tables(blocks: Column) -> Column:
        def parse_table(lines: Column, block_index: Column) -> Column:
            preceding_blocks = (
                F.get(blocks, block_index - offset)
                for offset in range(MAX_LEAD_FRAGMENTS, 0, -1)
            )
            lead = F.reverse(
                F.slice(
                    F.reverse(F.flatten(F.array_compact(F.array(*preceding_blocks)))),
                    1,
                    MAX_LEAD_FRAGMENTS,
                )
            )
            has_gap = F.exists(lines, lambda line: line.contains("  "))
            return F.when(
                has_gap, F.struct(lead, F.flatten(F.transform(lines, parse_cells)))
            )

        return F.array_compact(F.transform(blocks, parse_table))

    raw_blocks = F.split(
        F.concat(F.lit("\n\n"), text, F.lit("\n\n")), rf"\n{WHITE_SPACE}*\n"
    )
    blocks = F.transform(
        F.array_remove(raw_blocks, ""), lambda block: F.split(block, "\n")
    )
    return F.transform(F.array(blocks), parse_tables)[0].cast(
        from_arrow_type(TABLES_TYPE)
    )


def _scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_PER_CHUNK):
            contents = batch[start : start + DOCUMENTS_PER_CHUNK].to_pylist()
            yield pa.array(
                [
                    parse_html_tables((content or b"").decode(errors="replace"))
                    for content in contents
                ],
                TABLES_TYPE,
            )


def parse_html_tables(html: str) -> list[tuple[list[str], list[tuple]]]:
    """Return each table's lead text and positioned cells, in start-tag order. Whitespace is not normalized."""
    builder, offset = _PageTableBuilder(), 0
    for token in TOKEN.finditer(html):
        if offset < token.start():
            builder.add_text(html[offset : token.start()])
        offset = token.end()
        cell_tag, cell_text, _, tag, self_closing = token.groups()
        if cell_tag:
            builder.start("td", html[token.end(1) : token.start(2)])
            builder.add_text(cell_text)
            builder.end("td")
        elif tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag and (name := tag.lower()) not in VOID_TAGS:
            builder.start(name, html[token.end(4) : offset])
            if self_closing:
                builder.end(name)
        elif tag and name == "br":
            builder.add_text(" ")
    builder.add_text(html[offset:])
    return [(lead, list(_assign_cell_positions(rows))) for lead, rows in builder.tables]


class _PageTableBuilder:
    """Accumulates tables during parsing. ``open`` maps each tag name to its open elements' contents, innermost last."""

    def __init__(self):
        self.tables = []
        self.lead = deque(maxlen=MAX_LEAD_FRAGMENTS)
        self.stack = []
        self.open = defaultdict(list)
        self.open_cells = []

    def add_text(self, text):
        if not self.open["sup"]:
            text = decode_entities(text)
            if text.strip():
                self.lead.append(text)
            if self.open_cells:
                self.open_cells[-1].append(text)

    def start(self, name, attributes):
        content = []
        if name == "table":
            self.tables.append((list(self.lead), content))
        elif name == "tr" and self.open["table"]:
            self.open["table"][-1].append(content)
        elif name in CELL_TAGS:
            self.open_cells.append(content)
            if self.open["tr"]:
                self.open["tr"][-1].append((*_parse_spans(attributes), content))
        self.stack.append(name)
        self.open[name].append(content)

    def end(self, name):
        depth = len(self.open[name])
        while depth and len(self.open[name]) == depth:
            innermost = self.stack.pop()
            self.open[innermost].pop()
            if innermost in CELL_TAGS:
                self.open_cells.pop()


def _parse_spans(attributes: str) -> tuple[int, int]:
    if "=" not in attributes:
        return 1, 1
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE.findall(attributes))
    }
    span_matches = (
        re.fullmatch("0*+([0-9]{1,4})", values.get(name, ""))
        for name in ("rowspan", "colspan")
    )
    return tuple(
        int(match[1]) if match and int(match[1]) <= MAX_SPAN else 1
        for match in span_matches
    )


def _assign_cell_positions(rows: list[list[tuple]]) -> Iterator[tuple]:
    """Assign each cell to the first column in its row that is not covered by an earlier cell."""
    active_rowspans = []
    for row_pos, row in enumerate(rows):
        active_rowspans = [span for span in active_rowspans if span[2] > row_pos]
        pending_spans = sorted(active_rowspans, reverse=True)
        col_pos = 0
        for row_span, col_span, texts in row:
            while pending_spans and pending_spans[-1][0] <= col_pos:
                col_pos = max(col_pos, pending_spans.pop()[1])
            yield row_pos, col_pos, row_span, col_span, "".join(texts)
            if row_span > 1:
                active_rowspans.append(
                    (col_pos, col_pos + col_span, row_pos + row_span)
                )
            col_pos += col_span
