"""A lenient, linear-time HTML parser that produces elements and text runs."""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

# Element categories, following the HTML standard's definitions and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("p", *HEADINGS), (tuple(HEADINGS), ())),
}

_MARKUP = re.compile(
    r"""<(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``parent`` and ``children`` are indices into ``Page.elements``."""

    tag: str
    attributes: dict[str, str]
    parent: int
    children: list[int] = field(default_factory=list)


class TextRun(NamedTuple):
    """Text between two tags. Runs with the same ``block`` number render as one paragraph or line."""

    element: int
    block: int
    text: str


class Page:
    """A parsed page, with ``elements`` and ``runs`` in document order. Element 0 is the body, even without a body tag.

    Missing end tags are inferred and unmatched ones ignored. Comments, scripts and styles are skipped.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", {}, -1)]
        self.runs = []
        self._open = [0]
        self._depths = defaultdict(list)
        self._block = 0
        pos = int(source.startswith("\ufeff"))
        while markup := _MARKUP.search(source, pos):
            self._add_text(source[pos : markup.start()])
            pos, (slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            self._block += tag in BLOCK_TAGS or tag == "br"
            if slash:
                self._end((tag,), () if tag in BLOCK_TAGS or tag == "a" else ("p",))
            elif tag in _RAW_TEXT_END:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(source, pos).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(source[pos:])

    @cached_property
    def own_chars(self) -> list[int]:
        """The character count of each element, excluding its descendants."""
        chars = [0] * len(self.elements)
        for run in self.runs:
            chars[run.element] += len(run.text.strip())
        return chars

    @cached_property
    def is_link(self) -> list[bool]:
        return [
            element.tag == "a" and "href" in element.attributes
            for element in self.elements
        ]

    @cached_property
    def in_link(self) -> list[bool]:
        return self.inherited(self.is_link)

    def tagged(self, *tags: str) -> list[bool]:
        return [element.tag in tags for element in self.elements]

    def inherited(self, flags: Sequence[bool]) -> list[bool]:
        """Return a copy of ``flags`` with each set flag propagated to the element's descendants."""
        flags = list(flags)
        for idx, element in enumerate(self.elements[1:], 1):
            flags[idx] = flags[idx] or flags[element.parent]
        return flags

    def totals(
        self, values: Sequence[int], excluded: Sequence[bool] | None = None
    ) -> list[int]:
        """Sum ``values`` over each element's subtree, skipping the elements flagged in ``excluded``."""
        totals = (
            [0 if skip else value for value, skip in zip(values, excluded)]
            if excluded
            else list(values)
        )
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def lines(self, included: Sequence[bool]) -> dict[int, str]:
        """Return the text of the ``included`` elements, keyed by block in document order.

        Whitespace is collapsed and empty lines are dropped.
        """
        blocks = defaultdict(list)
        for run in self.runs:
            if included[run.element]:
                blocks[run.block].append(run.text)
        return {
            block: line
            for block, texts in blocks.items()
            if (line := " ".join("".join(texts).split()))
        }

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self.runs.append(TextRun(self._open[-1], self._block, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end(("p",), ("button", "object", "template"))
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        values = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes)
            }
            if attributes
            else {}
        )
        self.elements[self._open[-1]].children.append(len(self.elements))
        self.elements.append(Element(tag, values, self._open[-1]))
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max([0, *[depths[-1] for tag in tags if (depths := self._depths[tag])]])

    def _end(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self.elements[self._open.pop()].tag].pop()
