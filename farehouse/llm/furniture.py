"""Detect boilerplate that can be mistaken for article text: notices, adverts, sidebars and user comments.

Most pages mark these with a tag, role or class. When the markup is uninformative, heuristics detect them by their
heading or label, by their form controls, or as repeated containers with bylines after the article text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

from farehouse.llm.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles and class or id words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright discussion disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Names that do not say what an element is: a state ("has-sidebar"), a topic ("tag-social") or a hash ("css-1ad4f").
_INCIDENTAL_NAME = re.compile(
    r"^(has|no|with|without|category|tag)[-_]|\d(?!x\d)[a-z]", re.I
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Comment and related-content headings, advert labels and comment bylines in English, German, French and Spanish.
_SECTION_HEADING = re.compile(
    r"[\W\d]*((reader |user )?comments?|replies|(?<=\d )responses?|leave a (comment|reply)|kommentare|commentaires"
    r"|comentarios|related (articles|posts|stories))[\W\d]*",
    re.I,
)
_ADVERT_LABEL = re.compile(
    r"\W*(advertisement|sponsored( content| links)?|anzeige|publicité|publicidad)\W*",
    re.I,
)
_COMMENT_BYLINE = re.compile(
    r"\b(says|wrote|ago|schrieb|a écrit|escribió)\b|\d{4}-\d\d-\d\d|\d:\d\d", re.I
)

_CONTAINER_TAGS = frozenset(("center", "div", "section"))
_POST_TAGS = _CONTAINER_TAGS | {"article", "li"}
_SUBHEADINGS = HEADINGS - {"h1"}
_LABEL_CHARS = 80


def _class_and_id_words(element: Element) -> set[str]:
    """Return the words in an element's class and id. Heading ids are skipped because they only repeat the text."""
    if not element.attributes:
        return set()
    element_id = "" if element.tag in HEADINGS else element.attributes.get("id", "")
    names = f"{element.attributes.get('class', '')} {element_id}".split()
    return {
        word.lower()
        for name in names
        if not _INCIDENTAL_NAME.search(name)
        for word in _NAME_WORD.findall(name)
    }


def _is_explicit_boilerplate(
    element: Element, words: set[str], in_article: bool
) -> bool:
    """Return whether the markup identifies an element as boilerplate. A header inside an article counts as content."""
    if element.tag in _BOILERPLATE_TAGS or (
        not in_article and (element.tag == "header" or "header" in words)
    ):
        return True
    if not (attributes := element.attributes):
        return False
    is_hidden = (
        "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
    )
    if is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    return attributes.get(
        "role", ""
    ).lower() in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)


def _flag_explicit_boilerplate(page: Page) -> list[bool]:
    """Flag the elements whose markup identifies them as boilerplate.

    Code is exempt, as are wrappers around ``main`` or around a headline, paragraphs and over a third of the text.
    """
    words = list(map(_class_and_id_words, page.elements))
    chars = page.totals(page.own_chars)
    article_signals = zip(page.tagged("article", "main"), words)
    in_article = page.inherited(
        [
            by_tag or not _ARTICLE_WORDS.isdisjoint(names)
            for by_tag, names in article_signals
        ]
    )
    in_code = page.inherited(page.tagged("pre", "code"))
    mains, headlines, paragraphs = (
        page.totals(page.tagged(tag)) for tag in ("main", "h1", "p")
    )
    return [
        _is_explicit_boilerplate(element, words[idx], in_article[idx])
        and not (
            in_code[idx]
            or mains[idx]
            or (headlines[idx] and paragraphs[idx] and 3 * chars[idx] > chars[0])
        )
        for idx, element in enumerate(page.elements)
    ]


class _Outline:
    """A page's text lines without explicit boilerplate, with structural heuristics to detect unmarked boilerplate."""

    def __init__(self, page: Page, excluded: list[bool]) -> None:
        self._elements = elements = page.elements
        self._lines = page.lines([not flag for flag in excluded])
        self._chars = page.totals(page.own_chars, excluded)
        self._paragraphs, self._landmarks, self._exhibits = (
            page.totals(page.tagged(*tags), excluded)
            for tags in (["p"], ["h1", "main"], ["pre", "table", "figure"])
        )
        self._stamps = page.totals(page.tagged("time", "footer"))
        self._children = [
            [idx for idx in element.children if self._chars[idx]]
            for element in elements
        ]

        # Record the first and last line of each element, and the element in which each line starts.
        self._first = [math.inf] * len(elements)
        self._last = [-1] * len(elements)
        self._opener = {}
        in_heading = page.inherited(page.tagged(*HEADINGS))
        self._headings = set()
        self._linked = set()
        for idx, line, text in page.runs:
            if not excluded[idx] and not text.isspace():
                self._first[idx], self._last[idx] = min(self._first[idx], line), line
                self._opener.setdefault(line, elements[idx])
                if in_heading[idx]:
                    self._headings.add(line)
                elif page.in_link[idx]:
                    self._linked.add(line)
        for idx in range(len(elements) - 1, 0, -1):
            parent = elements[idx].parent
            self._first[parent] = min(self._first[parent], self._first[idx])
            self._last[parent] = max(self._last[parent], self._last[idx])

        # Map each element to the outermost element below the body that starts on the same line.
        self._opened = list(range(len(elements)))
        for idx, element in enumerate(elements):
            if element.parent > 0 and self._first[element.parent] == self._first[idx]:
                self._opened[idx] = self._opened[element.parent]
        self._previous = {
            idx: prev
            for children in self._children
            for prev, idx in zip(children, children[1:])
        }
        starts = [
            (element, line)
            for element, line in zip(elements, self._first)
            if line in self._lines
        ]
        self._last_paragraph = {
            element.parent: line for element, line in starts if element.tag == "p"
        }
        headline = next((line for element, line in starts if element.tag == "h1"), -1)
        long_lines = (
            line for line in self._lines if line > headline and not self._is_short(line)
        )
        self._prose_start = next(long_lines, math.inf)

    def announced(self) -> Iterator[int]:
        """Yield the elements of sections with a boilerplate heading such as "Comments".

        A section is the container that starts with the heading, or else runs to the next same or higher-level heading.
        """
        for children in self._children:
            section_tag = None
            for idx in children:
                tag = self._elements[idx].tag
                line = self._first[idx]
                if tag in HEADINGS and (section_tag is None or tag <= section_tag):
                    is_match = (
                        tag != "h1"
                        and self._is_short(line)
                        and _SECTION_HEADING.fullmatch(self._lines[line])
                    )
                    section_tag = tag if is_match else None
                if section_tag and not self._landmarks[idx]:
                    use_container = (
                        line > self._prose_start
                        and not self._landmarks[self._opened[idx]]
                    )
                    yield self._opened[idx] if use_container else idx

    def prompts(self) -> Iterator[int]:
        """Yield small containers that are labelled as adverts or directly contain a button, form or input."""
        for idx, element in enumerate(self._elements):
            is_small = (
                0 < 3 * self._chars[idx] < self._chars[0] and self._paragraphs[idx] <= 2
            )
            if (
                is_small
                and element.tag in _CONTAINER_TAGS
                and not (self._landmarks[idx] or self._exhibits[idx])
            ):
                has_input = any(
                    self._elements[child].tag in ("button", "form", "input")
                    for child in element.children
                )
                line = self._first[idx]
                if has_input or (
                    self._is_short(line) and _ADVERT_LABEL.fullmatch(self._lines[line])
                ):
                    yield idx

    def threads(self) -> Iterator[int]:
        """Yield comment thread elements: similar siblings with bylines after the article text, plus their heading.

        A name-only byline could also be a term or a question, so it only counts outside the article's own container.
        """
        for posts in self._like_boxes():
            start, heading = self._opened[posts[0]], []
            if (prev := self._previous.get(start)) and self._elements[
                prev
            ].tag in _SUBHEADINGS:
                start, heading = self._opened[prev], [prev]
            parent = self._elements[start].parent
            last_paragraph = self._last_paragraph.get(parent, -1)
            if max(self._prose_start, last_paragraph) >= self._first[start]:
                continue
            outside_article = (
                last_paragraph < 0 and self._elements[parent].tag != "article"
            )
            if 4 * sum(
                self._is_signed(post, outside_article) for post in posts
            ) >= 3 * len(posts):
                yield from (*heading, *posts)

    def _like_boxes(self) -> Iterator[list[int]]:
        for children in self._children:
            groups = defaultdict(list)
            for idx in children:
                element = self._elements[idx]
                if element.tag in _POST_TAGS and not self._landmarks[idx]:
                    groups[
                        (element.tag, *element.attributes.get("class", "").split()[:1])
                    ].append(idx)
            yield from (group for group in groups.values() if len(group) > 1)

    def _is_signed(self, idx: int, allow_name_only: bool) -> bool:
        first, last = self._first[idx], self._last[idx]
        if self._stamps[idx] or first == last:
            return self._stamps[idx] > 0 and (first < last or self._paragraphs[idx] > 0)
        candidates = [
            line
            for line in (first, last)
            if self._is_short(line) and line not in self._headings
        ]
        bylines = [line for line in candidates if self._opener[line].tag != "p"]
        has_marker = any(
            line in self._linked or _COMMENT_BYLINE.search(self._lines[line])
            for line in bylines
        )
        return has_marker or (allow_name_only and first in bylines)

    def _is_short(self, line: int) -> bool:
        return len(self._lines[line]) <= _LABEL_CHARS


def flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element of a page that is boilerplate or is nested inside boilerplate."""
    explicit_flags = page.inherited(_flag_explicit_boilerplate(page))
    outline = _Outline(page, explicit_flags)
    inferred_indices = {*outline.announced(), *outline.prompts(), *outline.threads()}
    return page.inherited(
        [flag or idx in inferred_indices for idx, flag in enumerate(explicit_flags)]
    )
