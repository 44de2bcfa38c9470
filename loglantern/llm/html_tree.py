"""A lenient HTML tree builder that infers omitted tags.

Implements the rules of the HTML standard that determine text placement: raw-text and void
elements, implied end tags, implied table rows, and moving misplaced table content before its
table (foster parenting).
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field

# As in browsers, deeper elements become siblings. No text is lost, and tags stay cheap to match.
MAX_DEPTH = 128


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _names(
    "iframe noembed noframes noscript script style textarea title xmp"
)
METADATA_TAGS = _names("base link meta noscript script style template title")
FORMATTING_TAGS = _names("a b big code em font i nobr s small span strike strong tt u")
FOREIGN_TAGS = _names("math svg")
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _names("dir menu ol ul")
CELL_TAGS = _names("td th")
ROW_GROUP_TAGS = _names("tbody tfoot thead")
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _names(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp"
    )
)
SCOPE_TAGS = CELL_TAGS | _names("applet caption marquee object table template")

# A start tag closes an open element in the first set, unless one in the second lies in between.
_INLINE_BOUNDARY_TAGS = SCOPE_TAGS | BLOCK_TAGS
_LIST_ITEM_BOUNDARY_TAGS = _INLINE_BOUNDARY_TAGS - {"address", "div", "p"}
IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_BOUNDARY_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS),
    "a": ({"a"}, _INLINE_BOUNDARY_TAGS),
    "button": ({"button"}, SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
}

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with a tag, attributes and children (elements or decoded text)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(page: str) -> Element:
    """Parse HTML into an element tree. Malformed input never raises an error."""
    builder = _TreeBuilder()
    for token in _tokenize(page):
        match token:
            case Element():
                builder.start(token)
            case ("end", tag):
                builder.end(tag)
            case ("self-closed", tag):
                builder.self_close(tag)
            case text:
                builder.text(text)
    return builder.root


def _tokenize(page: str) -> Iterator[Element | tuple[str, str] | str]:
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            yield _decode_entities(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attribute_text = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            yield "end", tag
            continue
        attributes = (
            reversed(_ATTRIBUTE.findall(attribute_text)) if attribute_text else ()
        )
        yield Element(
            tag, {name.lower(): "".join(values) for name, *values in attributes}
        )
        if tag in RAW_TEXT_TAGS:
            end = _RAW_TEXT_ENDS[tag].search(page, position).start()
            raw_text, position = page[position:end], end
            yield (
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
        elif attribute_text.endswith("/"):
            yield "self-closed", tag
    if position < len(page):
        yield _decode_entities(page[position:])


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]
        self._counts = Counter()

    def text(self, text: str) -> None:
        if text.strip():
            self._leave_head()
        elif self._open[-1].tag in TABLE_STRUCTURE_TAGS:
            return
        self._insert(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag not in METADATA_TAGS:
            self._leave_head()
        if tag == "body":
            self.root.attributes = element.attributes | self.root.attributes
        if (
            tag in ("html", "body", "colgroup")
            or tag in TABLE_PART_TAGS
            and not self._enter_table(tag)
        ):
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._pop_to(len(self._open) - 1)
        if tag == "table" and self._open[-1].tag in TABLE_STRUCTURE_TAGS:
            self._close({"table"}, frozenset())
        self._push(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(Element("br"))
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in FORMATTING_TAGS:
            self._close({tag}, _INLINE_BOUNDARY_TAGS)
        elif (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS)
            and tag == "p"
        ):
            self._insert(Element("p"))

    def self_close(self, tag: str) -> None:
        """Handle a self-closing tag like ``<g/>``, which closes an element only in SVG and MathML."""
        if self._open[-1].tag == tag and any(
            self._counts[root] for root in FOREIGN_TAGS
        ):
            self._pop_to(len(self._open) - 1)

    def _leave_head(self) -> None:
        if self._open[-1].tag == "head":
            self._pop_to(len(self._open) - 1)

    def _enter_table(self, tag: str) -> bool:
        """Close the elements ended by a new table part and open an implied row if a cell needs one.

        Return False if no table is in scope.
        """
        parent_tags = (
            TABLE_STRUCTURE_TAGS - {tag}
            if tag in CELL_TAGS or tag == "tr"
            else {"table"}
        )
        depth = self._find(parent_tags, {"template"})
        if depth:
            self._pop_to(depth + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        return bool(depth)

    def _push(self, element: Element) -> None:
        if len(self._open) >= MAX_DEPTH:
            self._pop_to(MAX_DEPTH - 1)
        if element.tag in TABLE_PART_TAGS:
            self._open[-1].children.append(element)
        else:
            self._insert(element)
        if element.tag not in VOID_TAGS:
            self._open.append(element)
            self._counts[element.tag] += 1

    def _insert(self, node: Element | str) -> None:
        if self._open[-1].tag in TABLE_STRUCTURE_TAGS and (
            depth := self._find({"table"}, frozenset())
        ):
            # Content between cells is attached to the table element and rendered before the table.
            self._open[depth].children.append(node)
        else:
            self._open[-1].children.append(node)

    def _find(self, tags: Set[str], boundary_tags: Set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope.

        The search stops at the first element in ``boundary_tags``.
        """
        if any(map(self._counts.get, tags)):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    return depth
                if self._open[depth].tag in boundary_tags:
                    break
        return 0

    def _close(self, tags: Set[str], boundary_tags: Set[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._pop_to(depth)
        return bool(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._counts[self._open.pop().tag] -= 1
