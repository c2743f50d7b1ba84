"""Extract tables from HTML documents.

Matching start and end tags requires a stack, which SQL lacks, so this step runs in Python. It only
builds a document outline; table selection, year detection and amount parsing are left to Spark.

Elements nest exactly as written, with no implicit closing. An end tag closes the nearest open element of that
name and its descendants, or is ignored if there is none. The end of the document closes all remaining elements.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from filinglake.session import limit_arrow_batch_size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
TOKEN = re.compile(
    rf"""<(?: (t[dh])(?=[\s>]) {ATTRIBUTES} (?<!/)> ([^<]*+) </\1>      # a plain cell, by far the commonest
            | (script|style)(?=[\s/>]) {ATTRIBUTES} (?: (?<=/)> | .*?(?:</\3\s*>|\Z) )
            | (/?[a-z][^\s/>]*+) {ATTRIBUTES} (?: (?<=/)(>) | > )      # any other tag, perhaps self-closing
            | !-- .*? (?:-->|\Z)
            | [!?] [^>]*+ >?                                           # a declaration
            | /?[a-z] .*+ )                                            # a tag that is cut off
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CELL_TAGS = frozenset("td th".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p div".split())

TABLE_TYPE = pa.struct(
    {
        "rows": pa.list_(pa.list_(pa.string())),
        "text": pa.string(),
        "lead": pa.string(),
        "heading": pa.string(),
        "nested": pa.int32(),
    }
)
HEADING_TYPE = pa.struct({"text": pa.string(), "table_pos": pa.int32()})
OUTLINE_SCHEMA = pa.schema(
    {
        "tables": pa.list_(TABLE_TYPE),
        "headings": pa.list_(HEADING_TYPE),
        "error": pa.string(),
    }
)

DOCUMENTS_PER_CHUNK = 128


def scan_documents(documents: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each document's ``tables``, ``headings`` and ``error``.

    ``headings`` are the h1-h6, p and div elements that contain a single text node, each with the ``table_pos``
    of the first table under its parent. ``tables`` are in start-tag order. Each has ``rows`` of cell
    text, collected at any depth, its full ``text``, the ``lead`` text immediately before it, the first
    ``heading`` that references it and the number of ``nested`` tables. Headings and full table text
    are lowercased for searching. ``error`` explains why a document has no outline.
    """
    limit_arrow_batch_size(documents.sparkSession)
    passthrough_fields = [field for field in documents.schema if field.name != "html"]
    return documents.mapInArrow(
        _scan_batches,
        StructType([*passthrough_fields, *from_arrow_schema(OUTLINE_SCHEMA)]),
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_PER_CHUNK):
            chunk = batch.slice(start, DOCUMENTS_PER_CHUNK)
            contents = chunk["html"].cast(pa.large_binary()).to_pylist()
            outlines = pa.RecordBatch.from_pylist(
                [outline_document(content) for content in contents], OUTLINE_SCHEMA
            )
            passthrough = chunk.drop_columns("html")
            yield pa.record_batch(
                passthrough.columns + outlines.columns,
                names=passthrough.schema.names + OUTLINE_SCHEMA.names,
            )


def outline_document(content: bytes | None) -> dict:
    """Build the outline of one UTF-8 document, as described in :func:`scan_documents`."""
    if content is None:
        return {"error": "The download holds no document."}
    builder = _OutlineBuilder()
    *parts, trailing_text = TOKEN.split(content.decode(errors="replace"))
    for text, _, cell_text, _, tag, self_closing in zip(
        *[iter(parts)] * (TOKEN.groups + 1)
    ):
        if text:
            builder.add_text(text)
        if cell_text is not None:
            builder.add_plain_cell(cell_text)
        elif tag is None:
            builder.add_invisible()
        elif tag[0] == "/":
            builder.end(tag[1:].lower())
        else:
            builder.start(tag.lower(), self_closing)
    if trailing_text:
        builder.add_text(trailing_text)
    return builder.finish()


def decode_entities(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which is still an invalid code point.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


class _OutlineBuilder:
    """Collects texts, cells, rows and tables into flat lists in start-tag order instead of building a tree.

    Each open element records the list lengths at its start tag; when it closes, its content is everything
    appended since. Nodes (elements, text and comments) are numbered in document order.
    """

    def __init__(self):
        self.texts = []
        self.cells = []
        self.rows = []
        self.tables = []
        self.headings = []
        self.stack = []
        self.open_counts = defaultdict(int)
        self.nodes_with_tables = set()
        self.nodes = self.last_text_node = self.last_text_depth = 0
        self.lead = ""
        self.start("#document", False)

    def add_text(self, text):
        self.nodes += 1
        self.last_text_node, self.last_text_depth = self.nodes, len(self.stack)
        self.texts.append(text := decode_entities(text))
        if not text.isspace():
            self.lead = text

    def add_invisible(self):
        self.nodes += 1

    def add_plain_cell(self, text):
        """Add a text-only cell. Equivalent to calling ``start``, ``add_text`` and ``end``."""
        self.nodes += 1
        if text:
            self.add_text(text)
            self.last_text_depth += 1
        self.cells.append(text and self.texts[-1].strip())

    def start(self, name, self_closing):
        self.nodes += 1
        if name == "tr":
            self.rows.append(None)
        elif name in CELL_TAGS:
            self.cells.append(None)
        elif name == "table":
            self.tables.append({"lead": self.lead})
        self.stack.append(
            (
                name,
                self.nodes,
                len(self.texts),
                len(self.cells),
                len(self.rows),
                len(self.tables),
            )
        )
        self.open_counts[name] += 1
        if self_closing or name in VOID_TAGS:
            self.end(name)

    def end(self, name):
        while self.open_counts[name]:
            if self._close_innermost() == name:
                break

    def finish(self):
        self.end("#document")
        headings = [
            (text, table_pos)
            for _, text, parent_id, table_pos in sorted(self.headings)
            if parent_id in self.nodes_with_tables
        ]
        for text, table_pos in headings:
            self.tables[table_pos].setdefault("heading", text)
        return {"tables": self.tables, "headings": headings}

    def _close_innermost(self):
        name, node_id, first_text, first_cell, first_row, first_table = self.stack.pop()
        self.open_counts[name] -= 1
        if nested_count := len(self.tables) - first_table:
            self.nodes_with_tables.add(node_id)
        if name == "tr":
            self.rows[first_row - 1] = self.cells[first_cell:]
        elif name in CELL_TAGS:
            self.cells[first_cell - 1] = "".join(
                map(str.strip, self.texts[first_text:])
            )
        elif name == "table":
            text = "".join(self.texts[first_text:]).lower()
            self.tables[first_table - 1].update(
                rows=self.rows[first_row:], text=text, nested=nested_count
            )
        elif name in HEADING_TAGS and self._holds_single_text(node_id):
            _, parent_id, *_, parent_first_table = self.stack[-1]
            self.headings.append(
                (node_id, self.texts[-1].lower(), parent_id, parent_first_table)
            )
        return name

    def _holds_single_text(self, node_id):
        """Return whether the element just closed contains only a single-child chain that ends in a text node."""
        return (
            self.last_text_node == self.nodes
            and self.nodes - node_id == self.last_text_depth - len(self.stack)
        )
