"""Lenient HTML trees for extraction inside Spark tasks.

Python's standard ``html.parser`` tokenises the page; this module only
builds the element tree with one fixed rule set, so that malformed pages
give the same result everywhere:

* tag names are case-insensitive;
* an end tag closes the nearest open element of that name and everything
  opened inside it; an end tag with no open match is ignored;
* void elements never open; ``script`` and ``style`` hold raw text;
* a declaration such as ``<![x]>`` counts as a comment, known or not;
* the end of input closes every open element.

Entities are decoded in text and attribute values.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# HTML void elements: they have no content and no end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
# The one marked section with a closing mark of its own; the standard parser fails on unknown ones.
_CHARACTER_DATA = re.compile(r"<!\[\s*cdata\b", re.I)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    def iter(self):
        """This element and all descendant elements, in order of their start tags."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            for child in reversed(node.children):
                if isinstance(child, Element):
                    stack.append(child)

    def descendants(self, *tags: str):
        for node in self.iter():
            if node is not self and node.tag in tags:
                yield node

    def text(self) -> str:
        """All descendant text, concatenated."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _open(self, tag, attrs, can_open: bool):
        parent = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(el)
        if can_open and tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        if _CHARACTER_DATA.match(self.rawdata, i):
            return super().parse_marked_section(i, report)
        return self.rawdata.find(">", i) + 1 or -1


def parse(html: str) -> Element:
    """The element tree of a page; never raises on malformed markup."""
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def decode_page(content: bytes | None) -> str:
    """Page bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    if content is None:
        return ""
    return bytes(content).decode("utf-8", errors="replace")


def table_rows(root: Element) -> list[tuple[int, int, list[str]]]:
    """``(table_idx, row_idx, cells)`` for every row with cells of every table, nested ones included."""
    out = []
    for t_idx, table in enumerate(root.descendants("table")):
        r_idx = 0
        for tr in table.descendants("tr"):
            cells = [c.text().strip() for c in tr.descendants("td", "th")]
            if cells:
                out.append((t_idx, r_idx, cells))
                r_idx += 1
    return out


def unique_headers(names: list[str]) -> list[str]:
    """Repeated header names get ``_2``, ``_3`` by occurrence."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out


def table_records(root: Element, table_idx: int) -> list[tuple[int, dict[str, str], bool]]:
    """Records of one table: ``(row_idx, header -> cell, width_ok)`` for each row with ``td`` cells."""
    tables = list(root.descendants("table"))
    if table_idx < 0 or table_idx >= len(tables):
        return []
    table = tables[table_idx]
    headers = unique_headers([th.text().strip() for th in table.descendants("th")])
    out = []
    for tr in table.descendants("tr"):
        cells = [td.text().strip() for td in tr.descendants("td")]
        if not cells:
            continue
        record = dict(zip(headers, cells))
        out.append((len(out), record, len(cells) == len(headers)))
    return out


def matches(root: Element, tag: str, css_class: str | None = None) -> list[Element]:
    tag = tag.lower()
    return [
        el for el in root.descendants(tag)
        if css_class is None or css_class in el.classes()
    ]


def visible_text(root: Element) -> str:
    """Text outside tags, without comments, doctype, scripts or styles; white space kept."""
    out: list[str] = []
    stack: list[Element | str] = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif node.tag not in RAW_TEXT_TAGS:
            stack.extend(reversed(node.children))
    return "".join(out)
