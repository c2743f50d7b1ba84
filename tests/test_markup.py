"""Tests for the HTML document scanner. All markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.sources.markup import outline_document
from tests.html_tree import Document

TAGS = ["table", "tr", "td", "TH", "div", "p", "h2", "b"]
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS * 2),
    *(f"</{tag}>" for tag in TAGS),
    *(
        "<table><tr><td>",
        "<td title='a > b' nowrap>",
        "<td/>",
        "<br>",
        "</font>",
        "<!-- <table> -->",
    ),
    *(
        "<script>'<table>'</script>",
        "<td>x</TD>",
        "<th></th>",
        "Text",
        " \n",
        "&nbsp;A&amp;B ",
        "1 < 2 ",
    ),
]


def grids(html):
    return [table["rows"] for table in outline_document(html.encode())["tables"]]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_scanner_matches_reference_tree_parser(html):
    tree = Document(html)
    outline = outline_document(html.encode())
    assert [table["rows"] for table in outline["tables"]] == tree.grids()
    assert [table["text"] for table in outline["tables"]] == [
        "".join(table.texts()).lower() for table in tree.tables
    ]
    assert outline["headings"] == tree.headings()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<table><tr><td>North <b>America</b>&nbsp;</td><td></td></tr></table>",
            [[["NorthAmerica", ""]]],
        ),
        ("<TABLE><tr><td>a<td>b</tr><tr></tr>", [[["ab", "b"], []]]),
        (
            "<table><tr><td><table><tr><td>a</td></tr></table></td></tr></table>",
            [[["a", "a"], ["a"]], [["a"]]],
        ),
        ("<table><tr><td>a</td><td title='cut > off", [[["a"]]]),
        ("<style><table></style><!-- <table>", []),
    ],
)
def test_extracts_cell_text(html, expected):
    assert grids(html) == expected


def test_heading_has_single_text_node_and_references_first_table_in_parent():
    html = "<div><table></table><p><b>One</b></p><p>Not <b>one</b></p><table></table></div>"
    html += "<div><h2>No table</h2> </div>"
    assert outline_document(html.encode())["headings"] == [("one", 0)]


def test_invalid_documents_return_error_instead_of_raising():
    assert outline_document(None)["error"]
    assert outline_document(b"<table><tr><td>\xff")["tables"][0]["rows"] == [["�"]]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<p></font>", "<p>x"]
)
def test_pathological_markup_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    assert grids(piece * 200_000) == []
    assert time.process_time() - start_time < 20


def test_oversized_numeric_entity_does_not_affect_other_cells():
    html = f"<table><tr><td>&#{'9' * 5000};</td><td>&#{'0' * 5000}65; &amp; B</td></tr></table>"
    assert outline_document(html.encode())["tables"][0]["rows"] == [["\ufffd", "A & B"]]
