"""Visible text of web pages, laid out as a browser would.

A page becomes a tree of elements, with end tags implied where HTML lets authors leave them out. The tree is then
rendered: hidden elements are skipped, blocks start on new lines, paragraphs and headings have an empty line around
them, list items get their bullet or number, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "svg", "audio", "video", "canvas"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "header", "footer", "nav", "aside", "main", "form", "fieldset", "address", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "option"}

#: Elements that a start tag ends, and the elements beyond which it ends nothing.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


@dataclass
class Element:
    tag: str
    hidden: bool = False
    start: int = 1
    children: list[Element | str] = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; ``root`` holds it. ``path`` has the open elements below the root, and ``places`` where
    in it those of each tag are, so that an end tag is matched without a walk along the path."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.path: list[Element] = []
        self.places: dict[str, list[int]] = {}

    @property
    def open(self) -> Element:
        return self.path[-1] if self.path else self.root

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers read it, whatever its keyword

    def close(self) -> None:
        """End the page. A tag or comment that is still open has no text."""
        if re.match(r"<[!?/A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and tag != "option":
            self._end({"p"}, {"table", "td", "th", "li", "div", "article", "section", "body"})
        if self.open.tag == "head" and tag in BLOCKS:
            self._end({"head"}, set())
        if tag in IMPLIED_ENDS:
            ends, limits = IMPLIED_ENDS[tag]
            self._end(ends, limits)
        given = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in given or bool(_INVISIBLE.search(given.get("style") or "")) or (tag == "input" and given.get("type") == "hidden")
        start = given.get("start") or ""
        element = Element(tag, hidden, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
        if tag == "img" and given.get("alt"):
            element.children.append(given["alt"])
        self.open.children.append(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.path))
            self.path.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` that lies within the nearest of ``limits``; of one tag, the innermost."""
        limit = max((self.places[tag][-1] for tag in limits if self.places.get(tag)), default=-1)
        found = []
        for tag in tags:
            places = self.places.get(tag) or [-1]
            if places[-1] > limit:
                found.append(places[-1] if len(tags) == 1 else places[bisect_right(places, limit)])
        if found:
            for element in self.path[min(found) :]:
                self.places[element.tag].pop()
            del self.path[min(found) :]


class _Page:
    """Lines of text under construction. White space collapses, also across elements."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.prefix = ""
        self.gap = False

    def text(self, data: str, kept: bool) -> None:
        if kept:
            first, *more = data.split("\n")
            self.line += first
            for line in more:
                self.end_line(True)
                self.line = line
            return
        words = re.sub(r"[ \t\n\r\f]+", " ", data)
        self.line += words.lstrip(" ") if not self.line or self.line.endswith(" ") else words

    def end_line(self, kept: bool = False) -> None:
        if self.line.strip() or kept:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.prefix + self.line.rstrip())
            self.prefix = " " * len(self.prefix) if self.prefix.strip() else self.prefix
            self.gap = False
        self.line = ""


def render(top: Element, in_table: bool = False) -> str:
    """The text of an element. A table within a table's cell is rendered as plain blocks."""
    page, depth, kept = _Page(), 0, 0
    numbers: list[int | None] = []
    steps: list[tuple[Element | str, bool]] = [(top, True)]
    while steps:
        node, entering = steps.pop()
        if isinstance(node, str):
            page.text(node, kept > 0)
            continue
        if node.hidden:
            continue
        if node.tag == "br":
            page.end_line(True)
            continue
        if node.tag in BLOCKS:
            page.end_line()
            page.gap |= node.tag in SPACED and not (node.tag in ("ul", "ol") and len(numbers) > (not entering))
        elif node.tag in ("td", "th") and not entering:
            page.text(" ", False)
        kept += (1 if entering else -1) * (node.tag == "pre")
        if node.tag == "table" and entering and not in_table:
            for line in _table_lines(node):
                page.line = line
                page.end_line()
            page.gap = True
            continue
        if node.tag in ("ul", "ol"):
            if entering:
                numbers.append(node.start if node.tag == "ol" else None)
            else:
                numbers.pop()
                page.prefix = ""
        if node.tag == "li":
            indent = "  " * max(len(numbers) - 1, 0)
            if not entering:
                page.prefix = ""
            elif numbers and numbers[-1] is not None:
                page.prefix = f"{indent}{numbers[-1]}. "
                numbers[-1] += 1
            else:
                page.prefix = f"{indent}- "
        if entering:
            steps.append((node, False))
            steps += [(child, True) for child in reversed(node.children)]
    page.end_line()
    return "\n".join(page.lines)


def _table_lines(table: Element) -> Iterator[str]:
    """A line for each row, with cells padded to the width of their column; captions stand on lines of their own."""
    rows: list[list[str]] = []
    loose: list[str] = []
    steps = list(reversed(table.children))
    while steps:
        node = steps.pop()
        if isinstance(node, str) or node.hidden:
            loose += [node.strip()] if isinstance(node, str) and node.strip() else []
        elif node.tag == "tr":
            rows.append([])
            steps += reversed(node.children)
        elif node.tag in ("td", "th"):
            rows = rows or [[]]
            rows[-1].append(" ".join(render(node, True).split()))
        elif node.tag in ("thead", "tbody", "tfoot"):
            steps += reversed(node.children)
        else:
            loose.append(" ".join(render(node, True).split()))
    widths = [max(len(row[i]) for row in rows if len(row) > i) for i in range(max(map(len, rows), default=0))]
    yield from loose
    for row in rows:
        yield "  ".join(cell.ljust(width) for cell, width in zip(row, widths))


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page of ``pages(page_id, url, html)``. Markup is
    read as browsers do, broken markup too; a null page has an empty text. Repeated rows and rows without an id stay."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(visible_text, na_action=None)
            yield batch[["page_id", "url"]].assign(text=text, n_chars=text.str.len())

    return pages.select("page_id", "url", "html").mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
