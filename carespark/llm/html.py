"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes the elements that HTML lets authors leave open, skips what a browser does not
show, and renders while it reads: paragraphs are set apart, list items are marked and indented, and
the cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never shown.
HIDDEN = frozenset("script style template noscript head title iframe object canvas datalist".split())
#: Elements that are not shown inside a drawing.
HIDDEN_IN_SVG = frozenset("defs desc metadata symbol clippath mask pattern marker".split())
#: Elements that can stand in a head; any other opening tag ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements set apart by an empty line, and by a new line.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside details dialog dd div dt fieldset figcaption footer form header hr legend li main nav "
    "section summary body html caption tr option optgroup text".split())
#: What an opening tag closes, and the elements that such a search does not leave.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}), "optgroup": ({"option", "optgroup"}, {"select"}), "text": ({"text"}, {"svg"}),
    **{tag: ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
#: Cells wider than this are not padded, so one long cell does not widen a whole column.
WIDEST_PAD = 40

_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")


class _Area:
    """Text under construction: the page, a list item or a table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0
        self.space = False

    def breaks(self, lines: int) -> None:
        self.gap = max(self.gap, lines)
        self.space = False

    def add(self, text: str, keep_spaces: bool = False) -> None:
        if not keep_spaces:
            text = _SPACES.sub(" ", text)
            if text.startswith(" "):
                self.space = True
            trailing = text.endswith(" ")
            text = text.strip(" ")
            if not text:
                return
        if self.parts:
            self.parts.append("\n" * self.gap if self.gap else " " * self.space)
        self.gap, self.space = 0, False
        self.parts.append(text)
        if not keep_spaces:
            self.space = trailing

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.areas = [_Area()]
        self.hidden = self.pre = 0
        self.lists: list[int | None] = []
        self.tables: list[list[list[str]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag in CLOSES:
            self._close_implied(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close_implied({"p"}, {"li", "td", "th", "div", "section", "article", "blockquote", "table"})
        values = dict(attrs)
        hidden = (tag in HIDDEN or "hidden" in values or bool(_INVISIBLE.search(values.get("style") or ""))
                  or (tag in HIDDEN_IN_SVG and any(name == "svg" for name, _ in self.open)))
        if tag in VOID:
            if not self.hidden and not hidden:
                if tag == "br":
                    self.areas[-1].breaks(1)
                elif tag == "hr":
                    self.areas[-1].breaks(2)
            return
        self.open.append((tag, hidden))
        self.hidden += hidden
        if self.hidden:
            return
        if tag in BLOCKS:
            self.areas[-1].breaks(self._lines(tag))
        if tag in ("pre", "textarea"):
            self.pre += 1
        elif tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th", "li"):
            self.areas.append(_Area())

    def _leave_head(self) -> None:
        """Close a head that is open with nothing open inside it; authors may omit its end tag."""
        if self.open and self.open[-1][0] == "head":
            self._close_to(len(self.open) - 1)

    def _lines(self, tag: str) -> int:
        return 2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists) else 1

    def _close_implied(self, closed: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in bounds:
                break
            if tag in closed:
                self._close_to(depth)

    def handle_endtag(self, tag: str) -> None:
        stop = {"td": "table", "th": "table", "tr": "table", "li": "list"}.get(tag)
        for depth in range(len(self.open) - 1, -1, -1):
            here = self.open[depth][0]
            if here == tag:
                self._close_to(depth)
                return
            if here == stop or (stop == "list" and here in ("ul", "ol")) or (here in ("td", "th") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html")):
                return

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, hidden = self.open.pop()
            was_hidden = self.hidden
            self.hidden -= hidden
            if not was_hidden:
                self._finish(tag)

    def _finish(self, tag: str) -> None:
        if tag in ("pre", "textarea"):
            self.pre -= 1
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag in ("td", "th"):
            text = self.areas.pop().text()
            if self.tables:
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append(text)
            else:
                self.areas[-1].add(text, True)
        elif tag == "li":
            text = self.areas.pop().text()
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
                mark = f"{self.lists[-1]}. "
            if text:
                self.areas[-1].add(mark + text.replace("\n", "\n" + " " * len(mark)), True)
        elif tag == "table":
            rows = [row for row in self.tables.pop() if any(row)]
            if rows:
                self.areas[-1].add(_align(rows), True)
        if tag in BLOCKS:
            self.areas[-1].breaks(self._lines(tag))

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._leave_head()
        if not self.hidden:
            self.areas[-1].add(data, self.pre > 0)

    def finish(self) -> str:
        self.close()
        self._close_to(0)
        return self.areas[0].text()


def _align(rows: list[list[str]]) -> str:
    """Rows of cells as lines whose columns start at the same place."""
    widths = [0] * max(map(len, rows))
    lines = [[cell.split("\n") for cell in row] for row in rows]
    for row in lines:
        for column, cell in enumerate(row):
            widths[column] = max(widths[column], *(len(line) for line in cell if len(line) <= WIDEST_PAD), 0)
    out = []
    for row in lines:
        for at in range(max(map(len, row))):
            out.append("  ".join((cell[at] if at < len(cell) else "").ljust(widths[column])
                                 for column, cell in enumerate(row)).rstrip())
    return "\n".join(out)


def render_html(html: str | None) -> str:
    """The visible text of one page; NULL gives an empty text."""
    page = _Page()
    page.feed(html or "")
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every page, with its length in characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = [render_html(html.as_py()) for html in part.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
