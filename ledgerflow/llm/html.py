"""Visible text of HTML pages, laid out the way a browser would show it.

A tolerant tree builder closes tags that authors may leave open, visibility
rules drop what a browser hides, and the renderer keeps the spacing of blocks,
list marks and the columns of tables.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.words import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)

BLANK = " \t\n\f\r"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas defs desc metadata symbol".split())
# What a head can hold; any other start tag, and text that is not blank, ends an open head.
IN_HEAD = frozenset("base head html link meta noframes noscript script style template title".split())
# Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCK = SPACED | frozenset(
    "html body div section article aside header footer nav main address form li dt dd tr caption thead tbody tfoot "
    "figcaption details summary legend center dialog".split()
)
# A start tag closes an open element of these names, unless one of the second set lies in between.
_CELLS, _LISTS, _TABLE = frozenset(("td", "th")), frozenset(("ul", "ol", "dl")), frozenset(("table",))
IMPLIED_END = {
    "li": (frozenset(("li",)), _LISTS),
    "dt": (frozenset(("dt", "dd")), _LISTS),
    "dd": (frozenset(("dt", "dd")), _LISTS),
    "td": (_CELLS, _TABLE | {"tr"}),
    "th": (_CELLS, _TABLE | {"tr"}),
    "tr": (frozenset(("tr", "td", "th", "caption")), _TABLE),
    "option": (frozenset(("option",)), frozenset(("select",))),
} | {name: (frozenset(("tr", "td", "th", "thead", "tbody", "tfoot", "caption")), _TABLE) for name in ("thead", "tbody", "tfoot")}
_SCOPE = _TABLE | _CELLS | {"button"}
CLOSES_P = (frozenset(("p",)), _SCOPE)
# Cells are padded to the width of their column, up to this; longer cells stay whole.
MAX_COLUMN = 40
# Tables nested deeper than this are laid out as plain blocks.
MAX_NESTING = 8


@dataclass(slots=True)
class Node:
    name: str
    hidden: bool = False
    start: int = 1
    span: int = 1
    selected: bool = False
    children: list[Node | str] = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), unescape(m[2] or m[3] or m[4] or ""))
    return found


def _open(name: str, text: str) -> Node:
    node = Node(name, name in HIDDEN)
    if "=" in text or "hidden" in text.lower() or name in ("dialog", "option"):
        attrs = _attributes(text)
        hides = "hidden" in attrs or HIDING_STYLE.search(attrs.get("style", "")) is not None
        node.hidden |= hides or (name == "dialog" and "open" not in attrs)
        if name == "ol" and re.fullmatch(r"-?\d{1,9}", attrs.get("start", "")):
            node.start = int(attrs["start"])
        if name in _CELLS and re.fullmatch(r"[1-9]\d{0,2}", attrs.get("colspan", "")):
            node.span = int(attrs["colspan"])
        node.selected = "selected" in attrs
    return node


class OpenElements:
    """The stack of open elements, with a count by name so that absent names cost no search."""

    def __init__(self, root: Node) -> None:
        self.stack = [root]
        self.count: Counter[str] = Counter()

    def push(self, node: Node) -> None:
        self.stack.append(node)
        self.count[node.name] += 1

    def cut(self, to: int) -> None:
        for node in self.stack[to:]:
            self.count[node.name] -= 1
        del self.stack[to:]

    def close(self, names: frozenset[str], barrier: frozenset[str], outermost: bool) -> None:
        """Close an open element of ``names`` above the nearest barrier, the outermost or the innermost one."""
        if not any(self.count[name] for name in names):
            return
        to = None
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name in names:
                to = i
                if not outermost:
                    break
            elif self.stack[i].name in barrier:
                break
        if to is not None:
            self.cut(to)


def parse(html: str) -> Node:
    """The element tree of a page; stray end tags are ignored and open elements end with the page."""
    root = Node("html")
    opened, at = OpenElements(root), 0
    stack = opened.stack
    while at < len(html):
        m = TOKEN.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if stack[-1].name == "head" and text.strip(BLANK):
            opened.cut(len(stack) - 1)
        if text and not stack[-1].hidden:
            stack[-1].children.append(unescape(text) if "&" in text else text)
        if m is None:
            break
        at = m.end()
        if m["name"] is None or html[at - 1] != ">":  # a tag that the page ends in shows nothing
            continue
        name = m["name"].lower()
        if m["end"]:
            barrier = frozenset() if name in ("table", "body", "html") else _TABLE if name in _CELLS or name == "tr" else _SCOPE - {name}
            opened.close(frozenset((name,)), barrier, outermost=False)
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            opened.cut(len(stack) - 1)
        if name in IMPLIED_END:
            opened.close(*IMPLIED_END[name], outermost=True)
        if name in BLOCK:
            opened.close(*CLOSES_P, outermost=True)
        if name == "body":  # whatever the head left open ends here
            opened.cut(1)
        node = _open(name, m["attrs"])
        node.hidden |= stack[-1].hidden
        stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>?", re.I).search(html, at)
            if name == "textarea" and not node.hidden:
                node.children.append(unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif name not in VOID:
            opened.push(node)
    return root


class Page:
    """Collects text with collapsed white space and at most the asked-for blank lines."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.gap = False
        self.fresh = True
        self.marked = False

    def mark(self, text: str, indent: str) -> None:
        """A list mark; blocks that open next start on its line."""
        self.write(text, indent)
        self.gap = self.marked = True

    def open_block(self, breaks: int) -> None:
        if not self.marked:
            self.line(breaks)

    def line(self, breaks: int) -> None:
        self.breaks, self.gap, self.marked = max(self.breaks, breaks), False, False

    def write(self, text: str, indent: str = "") -> None:
        if self.breaks:
            self.parts.append("\n" * self.breaks if self.parts else "")
            self.parts.append(indent)
            self.breaks, self.fresh = 0, True
        elif not self.parts and indent:
            self.parts.append(indent)
        if self.gap and not self.fresh:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap = self.fresh = self.marked = False

    def words(self, text: str, indent: str) -> None:
        inner = " ".join(text.split())
        if inner:
            self.gap |= text[0].isspace()
            self.write(inner, indent)
        self.gap |= bool(text) and text[-1].isspace()


def _rows(table: Node) -> Iterator[tuple[str, list[Node | str]]]:
    """Captions and rows in order, those inside row groups included; loose content counts as a caption."""
    for child in table.children:
        if isinstance(child, str) or child.hidden:
            if isinstance(child, str) and child.strip():
                yield "", [child]
        elif child.name in ("thead", "tbody", "tfoot"):
            yield from _rows(child)
        elif child.name == "tr":
            yield "tr", child.children
        else:
            yield "", [child]


def _table(node: Node, depth: int) -> list[str]:
    """The lines of a table, its cells aligned in columns."""
    rows = []
    for kind, content in _rows(node):
        cells = [[c] for c in content if isinstance(c, Node) or c.strip()] if kind else [content]
        shown = [c for c in cells if not (isinstance(c[0], Node) and c[0].hidden)]
        spans = [c[0].span if kind and isinstance(c[0], Node) else 1 for c in shown]
        rows.append((kind, [" ".join(render(c, depth + 1).split()) for c in shown], spans))
    width: Counter[int] = Counter()
    for kind, cells, spans in rows:
        at = 0
        for cell, span in zip(cells, spans, strict=True) if kind else ():
            if span == 1:
                width[at] = min(MAX_COLUMN, max(width[at], len(cell)))
            at += span
    lines = []
    for kind, cells, spans in rows:
        parts, at = [], 0
        for cell, span in zip(cells, spans, strict=True):
            # A cell across several columns also covers the gaps between them.
            parts.append(cell.ljust(sum(width[i] for i in range(at, at + span)) + 2 * (span - 1)) if kind else cell)
            at += span
        lines.append("  ".join(parts).rstrip())
    return [line for line in lines if line]


def _chosen(select: Node) -> list[Node | str]:
    """What a closed choice field shows: the option selected last, or else the first."""
    options, work = [], [select]
    while work:
        node = work.pop()
        if node.name == "option":
            options.append(node)
        else:
            work += [c for c in reversed(node.children) if isinstance(c, Node) and not c.hidden]
    return [o for o in options if o.selected][-1:] or options[:1]


def render(content: list[Node | str], depth: int = 0) -> str:
    """The visible text of some content, without recursion but for cells of tables."""
    page = Page()
    # Entries: content still to write, its indent, whether white space counts, and the list it is in.
    work: list[tuple[object, str, bool, list | None]] = [(c, "", False, None) for c in reversed(content)]
    while work:
        item, indent, exact, items = work.pop()
        if isinstance(item, int):
            page.line(item)
        elif isinstance(item, str):
            if exact:
                for i, row in enumerate(item.replace("\r\n", "\n").split("\n")):
                    if i:
                        page.line(page.breaks + 1)
                    if row.strip():
                        page.write(row.rstrip(), indent)
            else:
                page.words(item, indent)
        elif item.hidden:
            continue
        elif item.name == "br":
            page.line(page.breaks + 1 if page.breaks < 2 else 2)
        elif item.name == "select":
            work += [(c, indent, exact, items) for c in reversed(_chosen(item))]
        elif item.name == "table" and depth < MAX_NESTING:
            page.line(2)
            for row in _table(item, depth):
                page.write(row, indent)
                page.line(1)
            page.line(2)
        else:
            breaks = (2 if items is None or item.name not in ("ul", "ol") else 1) if item.name in SPACED else int(item.name in BLOCK)
            if breaks:
                page.open_block(breaks)
                work.append((breaks, "", False, None))
            inside = items
            if item.name in ("ul", "ol"):
                inside = [item.start if item.name == "ol" else None]
            elif item.name == "li":
                mark = "- "
                if items and items[0] is not None:
                    mark, items[0] = f"{items[0]}. ", items[0] + 1
                page.mark(mark.rstrip(), indent)
                indent += "  "
            elif item.name in ("blockquote", "dd"):
                indent += "  "
            elif item.name in ("td", "th"):
                page.gap = True
            work += [(c, indent, exact or item.name == "pre", inside) for c in reversed(item.children)]
    return "".join(page.parts)


def visible_text(html: str | None) -> str:
    """The text a reader sees on a page; empty for null, empty or invisible pages."""
    return render([parse(html)]) if html else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id`` and its visible ``text``. Other columns are ignored, repeated rows kept, an empty table stays empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([visible_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), texts], ["page_id", "text"])

    source = pages.select(pages[id_col].alias("page_id"), pages[html_col].alias("html"))
    return source.mapInArrow(run, f"page_id {source.schema['page_id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
