"""Renders HTML pages as plain text that keeps the layout of what a reader sees.

The page is read into a stack of open elements with the usual implied end tags. Text
goes to the line being laid out; blocks begin new lines, paragraphs and headings are set
apart by blank lines, list items get a marker and indentation, and table cells are aligned in
columns. Elements that a browser does not show are left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.frames import field_type, slices, texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript iframe object audio video canvas datalist title".split())
# Parts of a drawing that are not drawn where they stand. Of the rest, only text and embedded HTML are words.
UNDRAWN = set("clippath defs desc marker mask metadata pattern symbol".split())
DRAWN_TEXT = {"text", "foreignobject"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details div dt fieldset figcaption footer form header hr html li "
    "main nav section summary tbody tfoot thead tr".split()
)
# What may stand in a head. Any other opening tag, and text, ends a head that has no end tag.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Tags inside a table's cell or caption do not end what lies around it, except those of the table's own parts.
CELLS = {"td", "th", "caption", "table"}
TABLE_PARTS = CELLS | {"tbody", "tfoot", "thead", "tr"}
# An opening tag ends these open elements, as far as they lie inside the nearest element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"} | CELLS),
    "dt": ({"dt", "dd"}, {"dl"} | CELLS),
    "dd": ({"dt", "dd"}, {"dl"} | CELLS),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "caption": (TABLE_PARTS - {"table"}, {"table"}),
    "tbody": (TABLE_PARTS - {"table"}, {"table"}),
    "tfoot": (TABLE_PARTS - {"table"}, {"table"}),
    "thead": (TABLE_PARTS - {"table"}, {"table"}),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "select": ({"select"}, CELLS),
}
# Input fields that show no text of their own.
TEXTLESS_INPUTS = set("checkbox color file hidden password radio range".split())
# Lists nested deeper are not indented further, and wider columns are not padded: both would let the text
# grow with the square of the page.
DEEPEST_INDENT = 20
WIDEST_COLUMN = 200
_BLANKS = re.compile(r"[ \t\n\r\f]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Flow:
    """Lines of text being laid out, for a page or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank_before = False
        self.marker = ""

    def write(self, text: str, indent: str, keep_blanks: bool) -> None:
        if keep_blanks:
            first, *rest = text.split("\n")
            self._add(first, indent)
            for line in rest:
                self.end_line(keep_empty=True)
                self._add(line, indent)
            return
        text = _BLANKS.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        self._add(text, indent)

    def _add(self, text: str, indent: str) -> None:
        if text:
            if not self.parts:
                self.parts.append(indent[:-2] + self.marker if self.marker else indent)
                self.marker = ""
            self.parts.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.parts).rstrip()
        self.parts = []
        if line or keep_empty:
            if self.blank_before and self.lines and self.lines[-1]:
                self.lines.append("")
            self.blank_before = False
            self.lines.append(line)

    def finished(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class Choices:
    """The options of a select element: a drop-down list shows one of them, a list box all."""

    def __init__(self, given: dict[str, str | None]) -> None:
        self.all_shown = "multiple" in given or (given.get("size") or "1").strip() not in ("0", "1")
        self.options: list[tuple[dict[str, str | None], str]] = []

    def shown(self) -> list[str]:
        if self.all_shown:
            return [text for _, text in self.options]
        selected = [text for given, text in self.options if "selected" in given]
        return selected[-1:] or [text for given, text in self.options if "disabled" not in given][:1]


class PageText(HTMLParser):
    """Collects the visible text of one page; ``text()`` returns it."""

    # Python versions differ in how they read a textarea, so it is read here: as text, up to its end tag.
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.depths: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each kind of element stands
        self.unseen: list[int] = []  # depths of open elements that are not shown
        self.flows = [Flow()]
        self.tables: list[list[list[list[str]]]] = []
        self.items: list[int | None] = []  # the next number of each open list, None where it has bullets
        self.pre = 0
        self.choices: list[Choices] = []
        self.option: dict[str, str | None] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(attrs)
        if tag not in IN_HEAD:
            self._leave_head()
        self._imply_ends(tag)
        if tag == "textarea":
            self.set_cdata_mode(tag)
        hidden = tag in UNSEEN or "hidden" in given or bool(_NOT_SHOWN.search(given.get("style") or ""))
        hidden = hidden or (tag in UNDRAWN and bool(self.depths["svg"]))
        if tag in VOID:
            if not self.unseen and not hidden:
                self._void(tag, given)
            return
        self.depths[tag].append(len(self.open))
        self.open.append(tag)
        if hidden:
            self.unseen.append(len(self.open))
        if self.unseen:
            return
        if tag in ("ul", "ol"):
            start = given.get("start") or "1"
            self.items.append((int(start) if start.isdecimal() and len(start) < 10 else 1) if tag == "ol" else None)
        if self._is_block(tag):
            self._new_block(tag)
        if tag == "li":
            self._mark_item()
        elif tag in ("pre", "textarea"):
            self.pre += 1
        elif tag == "select":
            self.choices.append(Choices(given))
            self.flows.append(Flow())
        elif tag == "option" and self.choices:
            self.option = given
            self.flows.append(Flow())
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(Flow())

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            around = {"table"} - {tag} if tag in TABLE_PARTS else CELLS
            if self._nearest([tag]) > self._nearest(around):
                self._close(self._nearest([tag]))

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip(" \t\n\r\f"):
            self._leave_head()
        if self.cdata_elem == "textarea":
            data = unescape(data).removeprefix("\n")
        if not self.unseen and self._is_drawn():
            self.flows[-1].write(data, self._indent(), bool(self.pre))

    def _indent(self) -> str:
        return "  " * min(len(self.items), DEEPEST_INDENT)

    def _nearest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element among ``tags``, -1 without one."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=-1)

    def _is_block(self, tag: str) -> bool:
        return tag in BLOCKS or tag == "textarea" or (tag in DRAWN_TEXT and bool(self.depths["svg"]))

    def _is_drawn(self) -> bool:
        """Whether text here is shown: in a drawing, only that of its text elements is."""
        return not self.depths["svg"] or self._nearest(DRAWN_TEXT) > self._nearest(["svg"])

    def _leave_head(self) -> None:
        if self.open and self.open[-1] == "head":
            self._close(len(self.open) - 1)

    def _imply_ends(self, tag: str) -> None:
        ends, around = IMPLIED_ENDS.get(tag, ({"p"}, {"li"} | CELLS) if tag in BLOCKS else ((), ()))
        while (depth := self._nearest(ends)) > self._nearest(around):
            self._close(depth)
        if tag in ("td", "th") and self._nearest(["table"]) > self._nearest(["tr"]):
            self.handle_starttag("tr", [])

    def _close(self, depth: int) -> None:
        """End all elements from ``depth`` of the stack on."""
        while len(self.open) > depth:
            tag, hidden = self.open.pop(), bool(self.unseen)
            self.depths[tag].pop()
            if self.unseen and self.unseen[-1] > len(self.open):
                self.unseen.pop()
            if hidden:
                continue
            if tag in ("td", "th") and self.tables and len(self.flows) > 1:
                self.tables[-1][-1].append(self.flows.pop().finished())
            elif tag == "table":
                self._lay_out(self.tables.pop())
            elif tag in ("pre", "textarea"):
                self.pre -= 1
            elif tag == "option" and self.choices:
                text = " ".join(self.flows.pop().finished())
                self.choices[-1].options.append((self.option, self.option.get("label") or text))
            elif tag == "select":
                self.flows.pop()
                self._choose(self.choices.pop())
            if self._is_block(tag):
                self._new_block(tag)
            if tag in ("ul", "ol"):
                self.items.pop()

    def _choose(self, choices: Choices) -> None:
        """Write the options that are shown, those of a list box on lines of their own."""
        flow, indent = self.flows[-1], self._indent()
        for text in choices.shown():
            if choices.all_shown:
                flow.end_line()
            flow.write(f" {text} ", indent, False)
        if choices.all_shown:
            flow.end_line()

    def _void(self, tag: str, given: dict[str, str | None]) -> None:
        if tag == "br":
            self.flows[-1].end_line(keep_empty=bool(self.flows[-1].parts))
        elif tag == "hr":
            self._new_block("p")
        elif tag == "img" and given.get("alt"):
            self.handle_data(given["alt"])
        elif tag == "input":
            kind = (given.get("type") or "text").strip().lower()
            shown = given.get("alt" if kind == "image" else "value")
            if shown and kind not in TEXTLESS_INPUTS:
                self.handle_data(f" {shown} ")

    def _new_block(self, tag: str) -> None:
        self.flows[-1].end_line()
        if tag in SPACED and not (tag in ("ul", "ol") and len(self.items) > 1):
            self.flows[-1].blank_before = True

    def _mark_item(self) -> None:
        number = self.items[-1] if self.items else None
        self.flows[-1].marker = "- " if number is None else f"{number}. "
        if number is not None:
            self.items[-1] = number + 1

    def _lay_out(self, rows: list[list[list[str]]]) -> None:
        """Write table rows with each column as wide as its widest cell, up to a limit."""
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for column, cell in enumerate(row[:-1]):
                widths[column] = min(WIDEST_COLUMN, max([widths[column], *map(len, cell)]))
        flow, indent = self.flows[-1], self._indent()
        for row in rows:
            for height in range(max(map(len, row), default=0)):
                cells = [cell[height] if height < len(cell) else "" for cell in row]
                flow.end_line()
                flow._add("  ".join(cell.ljust(width) for cell, width in zip(cells, widths, strict=False)), indent)
        flow.end_line()

    def text(self) -> str:
        if self.cdata_elem == "textarea":  # without an end tag, it holds the rest of the page
            self.handle_data(self.rawdata)
            self.rawdata = ""
        self.close()
        self._close(0)
        return "\n".join(self.flows[0].finished())


def page_text(html: str) -> str:
    """The visible text of a page."""
    page = PageText()
    page.feed(html)
    return page.text()


def extract_text(df: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id column, ``text``) for every page. Null and empty pages, and pages that show nothing, give an empty text."""

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in slices(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(map(page_text, held), pa.string())], names=[id_col, "text"])

    source = texts(df, id_col, html_col)
    return source.mapInArrow(rendered, f"`{id_col}` {field_type(source, 'id')}, text string")
