"""The visible text of web pages, laid out as a reader sees it.

A page's tags build a tree of open elements: void elements stay empty, and
paragraphs, list items, table parts and options end where the next one begins.
An element that closes hands its laid-out lines to its parent, so nesting of
any depth needs no recursion. Blocks stand on lines of their own, paragraphs
and headings between blank lines; list items get a bullet or number and
indented lines; table cells are aligned in columns; white space counts only in
preformatted text. Scripts, styles, titles and whatever is hidden by
attribute or inline style stay out, but for visible parts of elements whose
visibility is off; all other text comes out. Cells that span columns or rows
keep later cells in their columns. Padding and indentation are bounded, so a
text stays in proportion to its page; very wide cells and very deep quotes
lose their alignment, never their text. The tags of the
head count for nothing: all that may stand in a head is hidden by itself, and
anything else ends the head and belongs to the page, as in browsers.

A null page gives null, an empty one an empty text. A tag that never ends
drops the rest of the page, as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from alertlens.llm.words import slices

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noscript", "noframes", "iframe", "xmp"}
HIDDEN = {"script", "style", "title", "template", "noscript", "iframe", "datalist", "audio", "video", "object"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | set("address article aside body caption center dd details dialog div dt fieldset figcaption footer form "
                      "header hgroup html legend li main menu nav option section summary tbody td tfoot th thead tr".split())

#: A tag that begins ends these open elements, up to the nearest of the second set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "caption"}, {"table"}),
}
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "html", "body", "legend"}

# A quote delimits a value only where the value begins; elsewhere it is an ordinary character.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[ \t\n\r\f/]++|[^ \t\n\r\f/>][^ \t\n\r\f/>=]*+(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+"
    r"(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^ \t\n\r\f>\"'][^ \t\n\r\f>]*+)?+)?+)*+)(>?)", re.S)
_ATTRIBUTE = re.compile(
    r"([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+"
    r"(?:\"([^\"]*+)\"|'([^']*+)'|([^ \t\n\r\f>\"'][^ \t\n\r\f>]*+))?+)?+")
_GONE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Characters up to which a cell widens its column, columns that a cell spans at most, and levels of indentation.
WIDEST, MOST_COLUMNS, DEEPEST = 30, 100, 20
INDENTED = {"li", "dd", "blockquote"}


class Element:
    __slots__ = ("tag", "hidden", "lines", "text", "cells", "rows", "number", "pre", "gap", "level", "span", "outside")

    def __init__(self, tag: str, parent: Element | None, hidden: bool = False, span: tuple[int, int] = (1, 1), outside: bool = True):
        self.tag = tag
        self.hidden = hidden or tag in HIDDEN or (parent is not None and parent.hidden)
        self.pre = tag == "pre" or (parent is not None and parent.pre)
        self.lines: list[str] = []
        self.text: list[str] = []
        self.cells: list[tuple[str, int, int]] = []  # text, columns and rows
        self.rows: list[list[tuple[str, int, int]]] = []
        self.number, self.gap = 0, False
        self.level = (parent.level if parent else 0) + (tag in INDENTED)
        self.span = span
        self.outside = outside  # whether text was visible before the element

    def end_line(self) -> None:
        """Turn running text into lines."""
        if self.text:
            text, self.text = "".join(self.text), []
            lines = text.split("\n") if self.pre else [x.strip(" ") for x in re.sub(" {2,}", " ", text).split("\n")]
            if self.pre or any(lines):
                self.add(lines, False)

    def add(self, lines: list[str], spaced: bool) -> None:
        if self.lines and (spaced or self.gap) and lines and self.lines[-1]:
            self.lines.append("")
        if self.lines:
            self.lines += lines
        else:
            self.lines = lines
        if lines:
            self.gap = spaced


def _aligned(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """The lines of a table. A line's padding is bounded by the cells it holds."""
    placed, taken, widths = [], {}, []
    for number, row in enumerate(rows):
        column, cells = 0, []
        for text, columns, deep in row:
            while taken.get(column, 0) > number:  # a cell from above
                column += 1
            parts = text.split("\n")
            cells.append((column, parts))
            widths += [0] * (column + columns - len(widths))
            if columns == 1:
                widths[column] = max(widths[column], *(len(x) for x in parts if len(x) <= WIDEST), 0)
            if deep > 1:
                taken.update(dict.fromkeys(range(column, column + columns), number + deep))
            column += columns
        placed.append(cells)
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    out = []
    for cells in placed:
        lines = [[] for _ in range(max((len(parts) for _, parts in cells), default=0))]
        for column, parts in cells:
            for line, part in zip(lines, parts):
                line.append((column, part))
        for line in lines:
            text, length, room = [], 0, (WIDEST + 2) * (len(line) + 2)
            for column, part in line:
                if part:
                    pad = min(starts[column] - length, room) if starts[column] > length else 2 * bool(length)
                    text += [" " * pad, part]
                    length, room = length + pad + len(part), room - pad
            out.append("".join(text))
    return out


def _close(element: Element, parent: Element) -> None:
    """Hand an element's content to its parent."""
    tag = element.tag
    element.end_line()
    if element.hidden:
        return
    if tag in ("td", "th"):
        parent.cells.append(("\n".join(element.lines), *element.span))
        return
    if element.cells:  # cells outside a row form one
        element.rows.append(element.cells)
    if tag in ("tr", "tbody", "thead", "tfoot") and element.rows:
        parent.end_line()
        parent.rows += element.rows
        parent.add(element.lines, False)
        return
    if element.rows:
        element.add(_aligned(element.rows), False)
    lines = element.lines
    if tag == "li":
        parent.number += 1
        mark = f"{parent.number}. " if parent.tag == "ol" else "- "
        if element.level > DEEPEST:
            lines = lines or [""]
            lines[0] = mark + lines[0]
        else:
            lines = [(mark if i == 0 else " " * len(mark)) + x if x or i == 0 else x for i, x in enumerate(lines or [""])]
    elif tag in INDENTED and element.level <= DEEPEST:
        lines = ["  " + x if x else x for x in lines]
    parent.end_line()
    parent.add(lines, tag in SPACED and not (tag in ("ul", "ol") and parent.tag == "li"))


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(text):
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def _shown(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element is left out with all in it, and the visibility it sets."""
    plain = attributes.lower()
    if "hidden" not in plain and "style" not in plain:
        return False, None
    found = _attributes(attributes)
    style = unescape(found.get("style", ""))
    visibility = _VISIBILITY.findall(style)
    return "hidden" in found or bool(_GONE.search(style)), visibility[-1].lower() == "visible" if visibility else None


def _span(attributes: str) -> tuple[int, int]:
    if "span" not in attributes.lower():
        return 1, 1
    found = _attributes(attributes)
    columns, rows = (int(n) if n.isascii() and n.isdigit() and len(n) < 9 else 1 for n in (found.get("colspan", ""), found.get("rowspan", "")))
    return min(max(columns, 1), MOST_COLUMNS), rows or 65534  # no rows: all that follow


def visible_text(html: str | None) -> str | None:
    """The text that a reader of the page sees."""
    if html is None:
        return None
    blocks, inline = [Element("html", None)], [[]]  # open blocks; the open inline elements in each: tag, what it hides, visibility before it
    hiding, visible, opened = 0, True, Counter()

    def say(text: str) -> None:
        if text and visible and not hiding and not blocks[-1].hidden:
            text = unescape(text)
            blocks[-1].text.append(text if blocks[-1].pre else _SPACE.sub(" ", text))

    def close_block() -> None:
        nonlocal hiding, visible
        hiding -= sum(h for _, h, _ in inline.pop())
        element = blocks.pop()
        visible = element.outside
        opened[element.tag] -= 1
        _close(element, blocks[-1])

    def close_open(tags: set[str], within: set[str]) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(blocks) - 1, 0, -1):
            if blocks[i].tag in within:
                return
            if blocks[i].tag in tags:
                while len(blocks) > i:
                    close_block()
                return

    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        if start < 0:
            say(html[at:])
            break
        token = _TOKEN.match(html, start)
        if token is None:
            say(html[at:start + 1])
            at = start + 1
            continue
        say(html[at:start])
        at = token.end()
        if token[2] is None:
            continue
        if not token[4]:
            break
        ends, tag, attributes = token[1], token[2].lower(), token[3]
        if tag == "head":
            continue
        if ends:
            if tag in BLOCKS or tag in HIDDEN:
                close_open({tag}, {"table"} if tag != "table" else set())
            else:
                for i in range(len(inline[-1]) - 1, -1, -1):
                    if inline[-1][i][0] == tag:
                        _, hides, before = inline[-1].pop(i)
                        hiding -= hides
                        visible = visible if before is None else before
                        break
            continue
        if tag in IMPLIED:
            close_open(*IMPLIED[tag])
        if tag in ENDS_PARAGRAPH:
            close_open({"p"}, {"td", "th", "table", "li"})
        if tag in VOID:
            if tag == "br":
                say("\n") if blocks[-1].pre else (not hiding and not blocks[-1].hidden and blocks[-1].text.append("\n"))
            elif tag == "hr" and not hiding and not blocks[-1].hidden:
                blocks[-1].end_line()
                blocks[-1].gap = True
            continue
        hidden, visibility = _shown(attributes)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            if tag == "textarea" and not hidden and visibility is not False:
                say(html[at:end.start() if end else size])
            close = html.find(">", end.start()) if end else -1
            at = close + 1 if close >= 0 else size
        elif tag in BLOCKS or tag in HIDDEN:
            blocks.append(Element(tag, blocks[-1], hidden or hiding > 0, _span(attributes) if tag in ("td", "th") else (1, 1), visible))
            inline.append([])
            opened[tag] += 1
            visible = visible if visibility is None else visibility
        else:
            inline[-1].append((tag, int(hidden), None if visibility is None else visible))
            hiding += hidden
            visible = visible if visibility is None else visibility
    while len(blocks) > 1:
        close_block()
    blocks[0].end_line()
    if blocks[0].cells or blocks[0].rows:
        blocks[0].add(_aligned(blocks[0].rows + [blocks[0].cells][:bool(blocks[0].cells)]), False)
    return "\n".join(blocks[0].lines).strip("\n")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "html"):
        texts = [visible_text(x) for x in rows.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page."""
    return pages.select("page_id", "url", "html").mapInArrow(_render, "page_id long, url string, text string")


def visible_pages(spark, folder: str) -> DataFrame:
    """The visible text of every stored page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
