"""Simple, unoptimized reference implementation of table layout, using a DOM tree and a set of occupied grid slots."""

import re
from itertools import count, groupby, product

from tests.html_tree import Document, Element

SCALES = {
    "billions": 10**9,
    "millions": 10**6,
    "thousands": 1000,
    "$000": 1000,
    "000s": 1000,
}


def page_tables(text):
    """Return each table's preceding text fragments (up to two) and its non-empty cells with positions and spans."""
    tables = parse_html_tables(text) if "</" in text else parse_plain_text_tables(text)
    return [
        (fragments, [cell for cell in assign_cell_positions(rows) if cell[-1]])
        for fragments, rows in tables
    ]


def describe_table(title_fragments, cells):
    title = " ".join(" ".join(title_fragments).split())
    years = [
        (row, re.search("[0-9]*$", text)[0])
        for row, column, _, _, text in cells
        if column > 0
    ]
    header_row = min(
        (
            row
            for row, digits in years
            if len(digits) == 4 and "1900" <= digits <= "2099"
        ),
        default=None,
    )
    texts = [text.lower() for text in (*(cell[-1] for cell in sorted(cells)), title)]
    matches = [
        (i, text.index(marker), marker)
        for i, text in enumerate(texts)
        for marker in SCALES
        if marker in text
    ]
    scale_marker = min(matches)[2] if matches else None
    return title, header_row, scale_marker, SCALES.get(scale_marker, 1)


def parse_plain_text_tables(text):
    preceding_lines = []
    for is_blank, block in groupby(text.split("\n"), lambda line: not line.strip()):
        lines = [] if is_blank else list(block)
        if any("  " in line for line in lines):
            yield preceding_lines[-2:], [
                [(1, 1, [part]) for part in re.split("  +", line)] for line in lines
            ]
        preceding_lines += lines


def parse_html_tables(html):
    root = Document(html).root
    tables = []
    fragments = []
    contents = {}
    stack = [(root, root)]
    while stack:
        node, parent = stack.pop()
        if isinstance(node, Element) and node.name != "br":
            stack += [(child, node) for child in reversed(node.children)]
            contents[node] = []
            if node.name == "table":
                tables.append((fragments[-2:], contents[node]))
            elif node.name == "tr":
                contents.get(parent.nearest("table"), []).append(contents[node])
            elif node.name in ("td", "th"):
                contents.get(parent.nearest("tr"), []).append(
                    (span(node, "rowspan"), span(node, "colspan"), contents[node])
                )
        elif not parent.nearest("sup"):
            text = node if isinstance(node, str) else " "
            contents.get(parent.nearest("td", "th"), []).append(text)
            fragments += [text] * bool(text.strip())
    return tables


def span(cell, attribute):
    value = cell.attributes.get(attribute) or ""
    return (
        int(value)
        if value.isascii() and value.isdigit() and 1 <= int(value) <= 1000
        else 1
    )


def assign_cell_positions(rows):
    occupied = set()
    for row_pos, row in enumerate(rows):
        for row_span, col_span, texts in row:
            col_pos = next(
                column for column in count() if (row_pos, column) not in occupied
            )
            occupied.update(
                product(
                    range(row_pos, len(rows))[:row_span],
                    range(col_pos, col_pos + col_span),
                )
            )
            yield row_pos, col_pos, row_span, col_span, " ".join("".join(texts).split())
