"""Visible text of web pages, laid out as a reader sees it.

A tree builder adds the end tags that HTML lets authors leave out; elements that a browser
does not show are dropped; and a renderer keeps block spacing, list marks and nesting,
preformatted text, and table columns, whose cells are padded to one width.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "noembed", "noframes", "object", "svg", "canvas",
          "audio", "video", "datalist", "select", "textarea", "title"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure", "hr"}
BLOCKS = PARAGRAPHS | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
                       "footer", "form", "header", "html", "li", "main", "menu", "nav", "section", "summary", "tbody", "tfoot", "thead", "tr"}
# An opening tag ends these open elements, up to the nearest of the given containers.
LISTS, TABLE = {"ul", "ol", "menu"}, {"table"}
IMPLIED = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, TABLE | {"tr"}), "th": ({"td", "th"}, TABLE | {"tr"}), "tr": ({"tr", "td", "th", "caption"}, TABLE),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, TABLE), "tbody": ({"thead", "tbody", "tfoot", "caption"}, TABLE),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, TABLE), "body": ({"head"}, {"html"}), "option": ({"option"}, {"select"}),
}
SCOPE = {"table", "td", "th", "caption", "button", "template"}
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?+")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
Event = tuple[str, str, dict]


def build(html: str) -> Iterator[Event]:
    """Events of a well-nested tree in document order: ("open" or "close", tag, attributes) and ("text", text, {})."""
    stack: list[str] = []
    depth: dict[str, int] = {}

    def open_(tag: str, attributes: dict) -> Event:
        stack.append(tag)
        depth[tag] = depth.get(tag, 0) + 1
        return "open", tag, attributes

    def close_to(size: int) -> Iterator[Event]:
        while len(stack) > size:
            tag = stack.pop()
            depth[tag] -= 1
            yield "close", tag, {}

    def nearest(tags: set[str], limits: set[str]) -> int | None:
        if not any(depth.get(tag) for tag in tags):
            return None
        for i in range(len(stack) - 1, -1, -1):
            if stack[i] in tags:
                return i
            if stack[i] in limits:
                return None
        return None

    at = 0
    while at < len(html):
        start = html.find("<", at)
        token = TOKEN.match(html, start) if start >= 0 else None
        if token is None:
            to = len(html) if start < 0 else start + 1
            yield "text", unescape(html[at:to]), {}
            at = to
            continue
        if start > at:
            yield "text", unescape(html[at:start]), {}
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if closing:
            found = nearest({tag}, SCOPE - {tag} if tag not in TABLE else set())
            if found is not None:
                yield from close_to(found)
            elif tag == "br":
                yield "open", "br", {}
                yield "close", "br", {}
            continue
        attributes = {a[1].lower(): unescape((a[2] or "").strip("\"'")) for a in ATTRIBUTE.finditer(token[3])}
        if tag in IMPLIED:
            ended, limits = IMPLIED[tag]
            while (found := nearest(ended, limits)) is not None:
                yield from close_to(found)
        elif tag in BLOCKS and (found := nearest({"p"}, SCOPE)) is not None:
            yield from close_to(found)
        yield open_(tag, attributes)
        if tag in VOID:
            yield from close_to(len(stack) - 1)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(html, at)
            to = end.start() if end else len(html)
            yield "text", unescape(html[at:to]) if tag in ("title", "textarea") else html[at:to], {}
            at = to
    yield from close_to(0)


class Flow:
    """Text of one box: runs of white space collapse, and blocks are kept apart by line ends."""

    def __init__(self):
        self.parts: list[str] = []
        self.lines, self.space, self.indent = 0, False, ""
        self.marked = False

    def gap(self, lines: int) -> None:
        """At least ``lines`` line ends before the next text, none right after a list mark."""
        self.lines = max(self.lines, lines if self.parts and not self.marked else 0)

    def mark(self, text: str) -> None:
        self.write(text, exact=True)
        self.marked = True

    def write(self, text: str, exact: bool = False) -> None:
        if not exact:
            words = text.split()
            if not words:
                self.space = self.space or bool(text)
                return
            self.space = self.space or text[0].isspace()
            after, text = text[-1].isspace(), " ".join(words)
        elif not text:
            return
        if self.lines or not self.parts:
            self.parts.append("\n" * self.lines + self.indent)
        elif self.space and not exact:
            self.parts.append(" ")
        self.parts.append(text.replace("\n", "\n" + self.indent) if exact else text)
        self.lines, self.space, self.marked = 0, False if exact else after, False

    def text(self) -> str:
        return "".join(self.parts)


def table_text(rows: list[list[str]]) -> str:
    """Cells side by side, padded to the width of their column; cell lines stay in their cell."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [max(len(line) for row in cells if len(row) > k for line in row[k]) for k in range(max(map(len, cells), default=0))]
    out = []
    for row in cells:
        for i in range(max(map(len, row), default=0)):
            out.append("  ".join((cell[i] if i < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip())
    return "\n".join(out)


def shown(events: Iterator[Event]) -> Iterator[Event]:
    """``events`` without the elements that a browser does not show, and all inside them."""
    hidden = 0
    for kind, tag, attributes in events:
        if hidden:
            hidden += {"open": 1, "close": -1, "text": 0}[kind]
        elif kind == "open" and (tag in HIDDEN or "hidden" in attributes or UNSEEN.search(attributes.get("style", ""))):
            hidden = 1
        else:
            yield kind, tag, attributes


def visible_text(html: str) -> str:
    """All text a reader sees, without leading line ends or trailing white space."""
    flow, exact = Flow(), 0
    outer: list[Flow] = []                        # flows around the open cells
    tables: list[list[list[str]]] = []
    lists: list[int | None] = []                  # next number of each open list, None: bullets
    for kind, tag, _ in shown(build(html)):
        opens = kind == "open"
        if kind == "text":
            flow.write(tag, bool(exact))
        elif tag in ("td", "th") and tables:
            if opens:
                tables[-1] = tables[-1] or [[]]
                outer.append(flow)
                flow = Flow()
            else:
                tables[-1][-1].append(flow.text())
                flow = outer.pop()
        elif tag == "tr" and tables:
            if opens:
                tables[-1].append([])
        elif tag == "table":
            flow.gap(2)
            if opens:
                tables.append([])
            else:
                flow.write(table_text([row for row in tables.pop() if row]), exact=True)
                flow.gap(2)
        elif tag == "br":
            if opens:
                flow.gap(flow.lines + 1)
        elif tag in BLOCKS:
            nested = tag in LISTS and len(lists) > (not opens)
            flow.gap(2 if tag in PARAGRAPHS and not nested else 1)
            if tag == "pre":
                exact += 1 if opens else -1
            elif tag in LISTS and opens:
                lists.append(1 if tag == "ol" else None)
                flow.indent += "  " * nested
            elif tag in LISTS:
                flow.indent = flow.indent[2 * nested:]
                lists.pop()
            elif tag == "li" and opens:
                number = lists[-1] if lists else None
                flow.mark("- " if number is None else f"{number}. ")
                if number is not None:
                    lists[-1] = number + 1
    return flow.text().strip("\n").rstrip()


def extract_text(df: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``df`` with the visible text of column ``html`` as ``out`` (replaced if it exists) in its place.

    Null and empty pages give an empty text; unclosed or stray tags never fail.
    """
    kept = df.drop(out).select(*[c for c in df.columns if c not in (out, html)], html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([visible_text(page or "") for page in part.columns[-1].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=schema.names)

    schema = kept.withColumn(out, F.col(html).cast("string")).drop(html).schema
    return kept.mapInArrow(run, schema)


def page_texts(spark, folder: str) -> DataFrame:
    """Visible text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
