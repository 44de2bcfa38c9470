"""Extract the visible text of a web page, laid out much as a text browser would show it.

Blocks get their own lines, paragraphs and headings are surrounded by blank lines, list items get a
bullet or number with a hanging indent, and table cells are aligned in columns. Whitespace is
collapsed except in preformatted text. Visibility is determined by tags, attributes, inline styles
and embedded style sheets, to the extent that ``html_style`` supports them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loglantern.llm import html_tree
from loglantern.llm.html_style import Names, StyleSheets, get_simple_selectors
from loglantern.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)
from loglantern.llm.tasks import map_texts

# Element categories from the HTML standard's default style sheet.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script "
    "style template title video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
LINE_BREAK_TAGS = (
    BLOCK_TAGS | html_tree.TABLE_PART_TAGS | {"optgroup", "option", "textarea"}
)
INDENTED_TAGS = frozenset({"blockquote", "dd"})

# Maps values of the ``type`` attribute to CSS list styles.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
LIST_STYLES = frozenset({*LIST_TYPES.values(), "circle", "disc", "none", "square"})
ROMAN_NUMERALS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}

INDENT = "  "
COLUMN_GAP = 2

# Cells beyond these limits keep their text, but other rows are not padded to match.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64

_SPACES = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, title, text)`` without a shuffle.

    Null or empty HTML produces empty text, and a missing title is null. Malformed HTML is
    repaired, and pages of any length or nesting depth are accepted.
    """
    rendered = map_texts(
        "html",
        lambda html_bytes: render(html_bytes.decode(errors="replace")),
        "struct<title: string, text: string>",
    )
    return pages.select("page_id", "url", rendered.alias("page")).select(
        "page_id", "url", "page.*"
    )


def render(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    cleaned = (
        page.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "").replace("\r\n", "\n")
    )
    root = html_tree.parse(cleaned.replace("\r", "\n"))
    title, stylesheets = None, StyleSheets()
    for element in _iter_title_and_style_elements(root):
        content = "".join(child for child in element.children if isinstance(child, str))
        if element.tag == "style":
            stylesheets.read(content, element.attributes.get("media", ""))
        elif title is None:
            title = _SPACES.sub(" ", content).strip(" ")
    buffer = _TextBuffer()
    path = (
        (get_simple_selectors(Element("html")), get_simple_selectors(root))
        if stylesheets
        else ()
    )
    _Renderer(stylesheets).children(root, _RenderContext(path=path), buffer)
    return title, "\n".join(buffer.finish())


def _iter_title_and_style_elements(parent: Element) -> Iterator[Element]:
    for child in parent.children:
        if isinstance(child, Element):
            if child.tag in ("style", "title"):
                yield child
            elif child.tag not in ("svg", "template"):
                yield from _iter_title_and_style_elements(child)


def _number(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(digits[1]) if digits else default


class _TextBuffer:
    """Accumulates output lines. Breaks are deferred until text follows, so they collapse."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._indent = self._marked_indent = ""
        self._owes_space = self._owes_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                if index:
                    self.line_break()
                self._put(line)
            return
        text = _SPACES.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        self._put(text.strip(" "))
        self._owes_space |= text.endswith(" ")

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self._parts:
            if self._owes_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._parts.append(self._marked_indent)
            self._marked_indent = self._indent
        elif self._owes_space:
            self._parts.append(" ")
        self._parts.append(text)
        self._owes_space = self._owes_blank = False

    def line_break(self) -> None:
        if self._parts or self._lines:
            self._lines.append("".join(self._parts).replace("\xa0", " ").rstrip(" "))
            self._parts = []

    def block_edge(self, needs_blank_line: bool) -> None:
        if self._parts:
            self.line_break()
        self._owes_blank |= needs_blank_line

    def indent(self, marker: str) -> None:
        """Prefix the next line with the marker and indent later lines by the marker's width."""
        self._marked_indent += marker
        self._indent += " " * len(marker)

    def outdent(self, marker: str) -> None:
        self._indent = self._indent[: len(self._indent) - len(marker)]
        self._marked_indent = self._marked_indent[: len(self._indent)]

    def finish(self) -> list[str]:
        self.block_edge(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class _ListNumbering:
    """Generates the item markers for one list."""

    def __init__(self, element: Element):
        self._step = -1 if "reversed" in element.attributes else 1
        item_count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._next = _number(element, "start", item_count if self._step < 0 else 1)

    def marker(self, item: Element, style: str) -> str:
        number = _number(item, "value", self._next)
        self._next = number + self._step
        if style not in LIST_TYPES.values():
            return "" if style == "none" else "* "
        numeral = _format_numeral(number, style)
        return f"{numeral.upper() if style.startswith('upper') else numeral}. "


def _format_numeral(number: int, style: str) -> str:
    """Format a number as letters or Roman numerals, or as digits if the style cannot express it."""
    numeral = ""
    if style.endswith("alpha"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif style.endswith("roman") and 0 < number < 4000:
        for value, letters in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += letters * count
    return numeral or str(number)


def _resolve_list_style(element: Element, declared: str, inherited: str) -> str:
    if known_styles := LIST_STYLES.intersection(declared.split()):
        return min(known_styles)
    if element.tag != "li" and element.tag not in LIST_TAGS:
        return inherited
    default_style = {"li": inherited, "ol": "decimal"}.get(element.tag, "disc")
    return LIST_TYPES.get(element.attributes.get("type"), default_style)


@dataclass(slots=True)
class _RenderContext:
    """An element's rendering state. Children inherit everything except ``display``."""

    visible: bool = True
    preformatted: bool = False
    align: str = "left"
    numbering: _ListNumbering | None = None
    list_style: str = "disc"
    display: str = "block"
    # Simple selectors of the element and its ancestors; empty if the page has no layout rules.
    path: tuple[Names, ...] = ()


@dataclass(slots=True)
class _Cell:
    column: int
    span: int
    align: str
    lines: list[str]


class _Renderer:
    def __init__(self, stylesheets: StyleSheets):
        self._sheets = stylesheets

    def children(
        self, parent: Element, context: _RenderContext, buffer: _TextBuffer
    ) -> None:
        for index, child in enumerate(parent.children):
            if isinstance(child, Element):
                self._element(child, context, buffer)
            elif context.visible:
                follows_pre_tag = index == 0 and parent.tag in PREFORMATTED_TAGS
                text = child.removeprefix("\n") if follows_pre_tag else child
                buffer.write(text, context.preformatted)

    def _context(
        self, element: Element, parent_context: _RenderContext
    ) -> _RenderContext | None:
        """Compute the element's render context, or return None if its whole subtree is hidden."""
        tag, attributes = element.tag, element.attributes
        if tag in HIDDEN_TAGS:
            return None
        path = parent_context.path and (
            *parent_context.path,
            get_simple_selectors(element),
        )
        inline_style = attributes.get("style")
        style = self._sheets.style(path, inline_style) if path or inline_style else {}
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        default_display = (
            "none" if is_hidden else "block" if tag in LINE_BREAK_TAGS else "inline"
        )
        if (display := style.get("display", default_display)) == "none":
            return None
        visibility = style.get("visibility")
        white_space = style.get("white-space")
        return _RenderContext(
            visibility == "visible"
            or parent_context.visible
            and visibility not in ("hidden", "collapse"),
            (
                white_space.startswith("pre")
                if white_space
                else parent_context.preformatted or tag in PREFORMATTED_TAGS
            ),
            style.get("text-align")
            or attributes.get("align", parent_context.align).lower(),
            _ListNumbering(element) if tag in LIST_TAGS else parent_context.numbering,
            _resolve_list_style(
                element, style.get("list-style", ""), parent_context.list_style
            ),
            display,
            path,
        )

    def _element(
        self, element: Element, parent_context: _RenderContext, buffer: _TextBuffer
    ) -> None:
        tag = element.tag
        context = self._context(element, parent_context)
        if context is None:
            return
        if tag == "br":
            buffer.line_break()
            return
        if context.display.startswith(("inline", "contents")) and tag != "table":
            self.children(element, context, buffer)
            return
        if tag == "details" and "open" not in element.attributes:
            element = Element(
                tag, children=_find_children_by_tag(element, {"summary"})[:1]
            )
        needs_blank_line = tag in BLANK_LINE_TAGS and not (
            tag in LIST_TAGS and parent_context.numbering
        )
        marker = INDENT if tag in INDENTED_TAGS else ""
        if tag == "li":
            marker = (parent_context.numbering or _ListNumbering(element)).marker(
                element, context.list_style
            )
        buffer.block_edge(needs_blank_line)
        buffer.indent(marker)
        (self._table if tag == "table" else self.children)(element, context, buffer)
        buffer.block_edge(needs_blank_line)
        buffer.outdent(marker)

    def _table(
        self, table: Element, context: _RenderContext, buffer: _TextBuffer
    ) -> None:
        grid, rowspan_ends = [], {}
        for row, row_context in self._rows(table, context, buffer):
            cells, column = [], 0
            for cell in _find_children_by_tag(row, CELL_TAGS):
                if (cell_context := self._context(cell, row_context)) is None:
                    continue
                while rowspan_ends.get(column, 0) > len(grid):
                    column += 1
                cell_buffer = _TextBuffer()
                self.children(cell, cell_context, cell_buffer)
                colspan = min(max(_number(cell, "colspan", 1), 1), MAX_ALIGNED_COLUMNS)
                cells.append(
                    _Cell(column, colspan, cell_context.align, cell_buffer.finish())
                )
                end_row = len(grid) + _number(cell, "rowspan", 1)
                spanned_columns = range(
                    column, min(column + colspan, MAX_ALIGNED_COLUMNS)
                )
                rowspan_ends.update(dict.fromkeys(spanned_columns, end_row))
                column += colspan
            grid.append(cells)
        buffer.block_edge(False)
        buffer.write("\n".join(_aligned(grid)), preformatted=True)

    def _rows(
        self, element: Element, context: _RenderContext, buffer: _TextBuffer
    ) -> Iterator[tuple[Element, _RenderContext]]:
        """Yield displayed rows, with ``thead`` first and ``tfoot`` last.

        Captions and other content outside cells are written directly to the buffer.
        """
        child_tags = CELL_TAGS if element.tag == "tr" else ROW_GROUP_TAGS | {"tr"}
        other_nodes = [
            node
            for node in element.children
            if isinstance(node, str) or node.tag not in child_tags
        ]
        self.children(Element(element.tag, children=other_nodes), context, buffer)
        if element.tag == "tr":
            yield element, context
            return
        sort_order = {"thead": -1, "tfoot": 1}
        for child in sorted(
            _find_children_by_tag(element, child_tags),
            key=lambda group: sort_order.get(group.tag, 0),
        ):
            if child_context := self._context(child, context):
                yield from self._rows(child, child_context, buffer)


def _find_children_by_tag(
    parent: Element, tags: frozenset[str] | set[str]
) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _aligned(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding each column to the width of its widest cell."""
    offsets = [0]
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda c: c.column + c.span
    ):
        end = cell.column + cell.span
        offsets.extend([offsets[-1]] * (end + 1 - len(offsets)))
        if cell.lines and end <= MAX_ALIGNED_COLUMNS:
            width = min(max(map(len, cell.lines)), MAX_COLUMN_WIDTH)
            offsets[end] = max(offsets[end], offsets[cell.column] + width + COLUMN_GAP)
    for row in grid:
        line_index = 0
        while row := [cell for cell in row if line_index < len(cell.lines)]:
            parts, line_width = [], 0
            for cell in row:
                text = cell.lines[line_index]
                start = offsets[cell.column]
                padding = max(
                    0, offsets[cell.column + cell.span] - COLUMN_GAP - start - len(text)
                )
                start += {"right": padding, "center": padding // 2}.get(cell.align, 0)
                parts.append(
                    " " * max(start - line_width, COLUMN_GAP if parts else 0) + text
                )
                line_width += len(parts[-1])
            yield "".join(parts)
            line_index += 1
