"""A simple, unoptimized reference parser that builds a DOM tree using the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6", "p", "div")


@dataclass(eq=False)
class Element:
    name: str
    parent: "Element | None" = None
    children: list = field(default_factory=list)
    attributes: dict = field(default_factory=dict)

    def nearest(self, *tag_names):
        """Return this element or its nearest ancestor that matches one of ``tag_names``."""
        element = self
        while element and element.name not in tag_names:
            element = element.parent
        return element

    def descendants(self):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack.extend(node.children[::-1])

    def beneath(self, *tag_names):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.name in tag_names
        ]

    def texts(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    def single_text(self):
        node = self
        while isinstance(node, Element) and len(node.children) == 1:
            node = node.children[0]
        return node if isinstance(node, str) else None


class Document(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element("")
        self.in_text = False
        self.feed(html)
        # Any unparsed input is either trailing text or a truncated tag or comment. Flush it only if it is text.
        if not re.match("</?[a-zA-Z]|<!--", self.rawdata):
            self.close()
        self.tables = self.root.beneath("table")

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        element = Element(tag, self.current, attributes=dict(reversed(attrs)))
        self.current.children.append(element)
        if tag not in VOID:
            self.current = element

    def handle_endtag(self, tag):
        self.in_text = False
        element = self.current
        while element is not None and element.name != tag:
            element = element.parent
        if element is not None:
            self.current = element.parent

    def handle_comment(self, data):
        self.in_text = False
        self.current.children.append(Element("#comment"))

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(
                self.current.children.pop() + data if self.in_text else data
            )
            self.in_text = True

    def grids(self):
        return [
            [
                [
                    "".join(text.strip() for text in cell.texts())
                    for cell in row.beneath("td", "th")
                ]
                for row in table.beneath("tr")
            ]
            for table in self.tables
        ]

    def headings(self):
        first_table_pos = {}
        for table_pos, node in enumerate(self.tables):
            while node := node.parent:
                first_table_pos.setdefault(node, table_pos)
        return [
            (element.single_text().lower(), first_table_pos[element.parent])
            for element in self.root.beneath(*HEADINGS)
            if element.single_text() is not None and element.parent in first_table_pos
        ]

    def locate(self, kind, keywords):
        headings = self.headings()
        matches = [
            (table_pos, keyword)
            for keyword in keywords
            for text, table_pos in headings
            if keyword in text
        ]
        matches += [
            (table_pos, f"{kind}_table")
            for table_pos, table in enumerate(self.tables)
            if any(keyword in "".join(table.texts()).lower() for keyword in keywords)
        ]
        return matches[0] if matches else None
