"""Ingredient links from the common-ingredients section of fetched
encyclopedia pages.

HTML structure cannot be walked with column expressions, so each page is
parsed on the executors by `mapInPandas` with the standard-library HTML
parser (Arrow batches in, rows out); the page stays inside one task and
nothing goes through the driver. Picking one row per ingredient across pages
is then an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECTION_ID = "Common_ingredients"
LINK_PREFIX = "/wiki/"
EXCLUDED_PREFIX = "/wiki/Special:"
DESCRIPTION_CHARS = 200

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

LINK_SCHEMA = "page_id long, fetched_at timestamp, seq int, ingredient string, link string, description string"


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def inside(self) -> Iterator["_Node | str"]:
        """Everything below this element, in document order. Unclosed tags can
        nest thousands deep, so this keeps its own stack."""
        waiting = self.children[::-1]
        while waiting:
            found = waiting.pop()
            yield found
            if isinstance(found, _Node):
                waiting += found.children[::-1]

    def texts(self) -> Iterator[str]:
        return (c for c in self.inside() if isinstance(c, str))

    def text(self) -> str:
        """Text pieces, each stripped, empty ones dropped, joined as is."""
        return "".join(t.strip() for t in self.texts() if t.strip())

    def find_all(self, tag: str) -> Iterator["_Node"]:
        return (c for c in self.inside() if isinstance(c, _Node) and c.tag == tag)


class _TreeBuilder(HTMLParser):
    """A small element tree; character references are decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, dict(attrs), self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _find_heading(node: _Node) -> _Node | None:
    return next((h for h in node.find_all("h2") if h.attrs.get("id") == SECTION_ID), None)


def section_links(html: str, url: str) -> list[tuple[str, str, str]]:
    """(ingredient, link, description) for each qualifying link of the
    section's paragraphs, in document order."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    heading = _find_heading(builder.root)
    if heading is None or heading.parent is None or heading.parent.parent is None:
        return []
    block, container = heading.parent, heading.parent.parent
    parts = urlsplit(url or "")
    origin = f"{parts.scheme}://{parts.netloc}" if parts.scheme else ""
    out = []
    started = False
    for child in container.children:
        if child is block:
            started = True
            continue
        if not started or isinstance(child, str):
            continue
        if child.tag == "div" and "mw-heading2" in (child.attrs.get("class") or "").split():
            break
        if child.tag != "p":
            continue
        description = child.text()[:DESCRIPTION_CHARS]
        for a in child.find_all("a"):
            href = a.attrs.get("href")
            if href is None or not href.startswith(LINK_PREFIX) or href.startswith(EXCLUDED_PREFIX):
                continue
            name = a.text()
            if len(name) > 2:
                out.append((name.upper(), origin + href, description))
    return out


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for page_id, url, fetched_at, html in zip(pdf["page_id"], pdf["url"], pdf["fetched_at"], pdf["html"]):
            if html is None:
                continue
            for seq, (ing, link, desc) in enumerate(section_links(html, url)):
                rows.append((page_id, fetched_at, seq, ing, link, desc))
        yield pd.DataFrame(rows, columns=["page_id", "fetched_at", "seq", "ingredient", "link", "description"])


def glossary_links(pages: DataFrame) -> DataFrame:
    """One row per ingredient name over all pages: the first occurrence by
    fetch time, page id and document order."""
    links = pages.filter(F.col("html").isNotNull()).select("page_id", "url", "fetched_at", "html").mapInPandas(
        _extract, LINK_SCHEMA
    )
    first = F.min_by(F.struct("link", "description", "page_id"), F.struct("fetched_at", "page_id", "seq"))
    return links.groupBy("ingredient").agg(first.alias("r")).select(
        "ingredient", "r.link", "r.description", "r.page_id"
    )
