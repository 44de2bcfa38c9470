"""Parse and apply the subset of CSS that controls text visibility and spacing.

Tag, class, id and attribute selectors are supported, with descendant and child combinators. Rules
with other selectors and conditional rules are ignored, which errs towards showing text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from loglantern.llm.html_tree import Element

LAYOUT_PROPERTIES = frozenset(
    "display list-style text-align visibility white-space".split()
)
SCREEN_MEDIA = frozenset({"", "all", "screen", "only screen"})

# A set of simple selectors for one element, such as {"p", ".note", "#top", "[lang=en]"}.
Names = frozenset[str]

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_NAME = re.compile(r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=(?:"[^"]*"|'[^']*'|[\w-]*+))?\]""")
_STEP = re.compile(rf"((?:{_NAME.pattern})++)(\s*+>\s*+|\s++|\Z)")
_SELECTOR = re.compile(rf"(?:{_STEP.pattern})+")


class _Rule(NamedTuple):
    """A CSS rule that sorts by cascade precedence.

    ``steps`` lists compound selectors from right to left, each with a flag for whether it must
    match the direct parent rather than any ancestor.
    """

    specificity: tuple[int, int, int]
    number: int
    steps: list[tuple[Names, bool]]
    usual: dict[str, str]
    important: dict[str, str]

    def matches(self, path: Sequence[Names]) -> bool:
        depths = [len(path)]
        for compound, is_direct in self.steps:
            candidates = (
                [depth - 1 for depth in depths if depth]
                if is_direct
                else range(depths[-1])
            )
            if not (
                depths := [depth for depth in candidates if compound <= path[depth]]
            ):
                return False
        return True


class StyleSheets:
    """A page's layout rules, each indexed by one simple selector of its target element."""

    def __init__(self) -> None:
        self._rules, self._count = defaultdict(list), 0

    def __bool__(self) -> bool:
        return self._count > 0

    def read(self, css: str, media: str = "") -> None:
        """Add a style sheet's rules if it applies to screen media."""
        for selectors, body in (
            _iter_rule_blocks(css) if _is_screen_media(media) else ()
        ):
            if any(declarations := _parse_declarations(body)):
                for steps in filter(None, map(_parse_selector, selectors.split(","))):
                    self._count += 1
                    index_key = min(steps[0][0], key=lambda name: (name == "*", name))
                    rule = _Rule(_specificity(steps), self._count, steps, *declarations)
                    self._rules[index_key].append(rule)

    def style(self, path: Sequence[Names], inline_style: str | None) -> dict[str, str]:
        """Resolve the cascaded style of the last element in a path from the root."""
        candidates = (
            (rule for name in path[-1] for rule in self._rules.get(name, ()))
            if path
            else ()
        )
        declarations = [
            (rule.usual, rule.important)
            for rule in sorted(candidates)
            if rule.matches(path)
        ]
        if inline_style:
            declarations.append(_parse_declarations(inline_style))
        return {
            name: block[name]
            for level in zip(*declarations)
            for block in level
            for name in block
        }


def get_simple_selectors(element: Element) -> Names:
    """Return every simple selector that matches the element."""
    attributes = element.attributes
    return frozenset(
        ["*", element.tag, f"#{attributes.get('id', '')}"]
        + [f".{name}" for name in attributes.get("class", "").split()]
        + [
            f"[{name}{suffix}]"
            for name, value in attributes.items()
            for suffix in ("", f"={value}")
        ]
    )


def _is_screen_media(media: str) -> bool:
    return not SCREEN_MEDIA.isdisjoint(map(str.strip, media.lower().split(",")))


def _iter_rule_blocks(css: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, body)`` for rules at the top level or nested only in screen ``@media``."""
    stack = [("", True)]
    parts = re.split(r"([{}])", _COMMENT.sub("", css))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_screen = prelude.startswith("@media") and _is_screen_media(
                prelude.removeprefix("@media")
            )
            stack.append((prelude, stack[-1][1] and is_screen))
        elif len(stack) > 1:
            prelude, _ = stack.pop()
            if stack[-1][1] and not prelude.startswith("@"):
                yield prelude, text


def _parse_declarations(body: str) -> tuple[dict[str, str], dict[str, str]]:
    """Parse layout properties into normal and ``!important`` declarations."""
    declarations = ({}, {})
    for declaration in body.lower().split(";"):
        name, _, value = declaration.partition(":")
        value, _, priority = value.partition("!")
        if (name := name.strip().removesuffix("-type")) in LAYOUT_PROPERTIES:
            declarations[priority.strip() == "important"][name] = value.strip()
    return declarations


def _parse_selector(selector: str) -> list[tuple[Names, bool]] | None:
    if not _SELECTOR.fullmatch(selector := selector.strip()) or selector.endswith(">"):
        return None
    return [
        (
            frozenset(map(_normalize_simple_selector, _NAME.findall(compound))),
            not combinator.isspace(),
        )
        for compound, combinator in reversed(_STEP.findall(selector))
    ]


def _normalize_simple_selector(name: str) -> str:
    return name.replace('"', "").replace("'", "") if name[0] in ".#[" else name.lower()


def _specificity(steps: list[tuple[Names, bool]]) -> tuple[int, int, int]:
    prefixes = [name[0] for compound, _ in steps for name in compound if name != "*"]
    id_count, class_count = prefixes.count("#"), prefixes.count(".") + prefixes.count(
        "["
    )
    return id_count, class_count, len(prefixes) - id_count - class_count
