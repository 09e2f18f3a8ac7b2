"""Extract a page's article by composite text density (Sun, Song and Liao, "DOM based content extraction").

Prose has many characters per tag and little link text. Each element gets a density score that measures this, and the
sum of its children's densities. The element with the highest sum is the article's main container. The minimum density
on the path from that container to the body is the threshold for including other parts of the page.

Density cannot distinguish an article from notices or user comments, which are also prose, so the boilerplate
detected by :mod:`furniture` is excluded first.
"""

import math
import string

import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.frames import with_arrow_columns
from farehouse.llm.furniture import flag_boilerplate
from farehouse.llm.html_tree import BLOCK_TAGS, HEADINGS, Element, Page
from farehouse.llm.words import text_bytes

_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)
# Generic (tag, class) signatures that are as common for layout columns as for article parts.
_PLAIN_CONTAINERS = (("div", ""), ("td", ""), ("tr", ""))
# Score multiplier applied for each signal that a container holds the article.
_ARTICLE_BOOST = 4
# Paragraph text up to this length under an h1 is treated as a site tagline rather than an article.
_TAGLINE_CHARS = 160


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted to favour elements with a low proportion of link text and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(links, 1))
        / math.log(base)
    )


class _DensityStats:
    """Per-element counts and text densities for a page, excluding boilerplate. Lists are indexed by element."""

    def __init__(self, page: Page) -> None:
        own_link_chars = [
            chars * in_link for chars, in_link in zip(page.own_chars, page.in_link)
        ]
        link_ratio = max(sum(own_link_chars), 1) / max(sum(page.own_chars), 1)

        self.set_aside = flag_boilerplate(page)
        self.chars, self.link_chars, self.links, self.headlines, subtree_sizes = (
            page.totals(values, self.set_aside)
            for values in (
                page.own_chars,
                own_link_chars,
                page.is_link,
                page.tagged("h1"),
                [1] * len(page.elements),
            )
        )
        tags = [max(size - 1, links) for size, links in zip(subtree_sizes, self.links)]
        self.density = [
            composite_density(*counts, link_ratio)
            for counts in zip(self.chars, self.link_chars, tags, self.links)
        ]
        self.density_sum = [
            composite_density(*own, 1, 0, link_ratio)
            for own in zip(page.own_chars, own_link_chars)
        ]
        for element, density in zip(page.elements[1:], self.density[1:]):
            self.density_sum[element.parent] += density

    def is_mostly_links(self, idx: int) -> bool:
        return self.link_chars[idx] > 0.6 * self.chars[idx]


def _select_body_parts(
    elements: list[Element], stats: _DensityStats, threshold: float
) -> set[int]:
    """Select the whole body if it is mostly plain paragraphs, otherwise only its prose and dense containers."""
    containers = {
        idx for idx in elements[0].children if elements[idx].tag not in _PROSE_TAGS
    }
    container_chars = sum(
        stats.chars[i]
        for i in containers
        if any(elements[child].tag in BLOCK_TAGS for child in elements[i].children)
    )
    if 2 * container_chars < stats.chars[0]:
        return {0}
    candidates = (
        idx
        for idx in elements[0].children
        if idx not in containers or stats.density[idx] >= threshold
    )
    return {idx for idx in candidates if not stats.is_mostly_links(idx)} or {0}


def _is_continuation(elements: list[Element], stats: _DensityStats, idx: int) -> bool:
    """Return whether a container looks like an article continuation: only prose, starting with ``p`` or ``h2``."""
    children = [child for child in elements[idx].children if stats.chars[child]]
    is_prose = all(
        elements[child].tag in _PROSE_TAGS and not stats.is_mostly_links(child)
        for child in children
    )
    return (
        is_prose
        and elements[idx].tag != "td"
        and any(elements[child].tag in ("p", "h2") for child in children[:1])
    )


def _flag_headlined_articles(
    elements: list[Element], stats: _DensityStats
) -> list[bool]:
    """Flag containers with a headline and enough direct paragraph text, plus the siblings that continue them."""
    flags = [False] * len(elements)
    for element in elements:
        in_article = False
        for idx in filter(stats.chars.__getitem__, element.children):
            if stats.headlines[idx]:
                paragraphs = (
                    child
                    for child in elements[idx].children
                    if elements[child].tag == "p"
                )
                in_article = (
                    sum(stats.chars[child] for child in paragraphs) > _TAGLINE_CHARS
                )
            else:
                in_article = in_article and _is_continuation(elements, stats, idx)
            flags[idx] = in_article
    return flags


def _element_signature(element: Element) -> tuple[str, str]:
    """Return the tag and class, stripping the class's trailing digits so that numbered article parts match."""
    return element.tag, element.attributes.get("class", "").rstrip(string.digits)


def _find_main_container(page: Page, stats: _DensityStats) -> int | None:
    """Return the container with the highest weighted density sum, or None if there are no candidates.

    Containers within ``article`` or ``main``, or within a headlined article, are boosted.
    """
    elements = page.elements
    containers = [
        idx
        for idx, element in enumerate(elements)
        if stats.chars[idx]
        and element.tag in BLOCK_TAGS
        and element.tag not in _PARAGRAPH_TAGS
        if not stats.is_mostly_links(idx)
        or any(elements[child].tag == "p" for child in element.children)
    ]
    is_tagged = page.inherited(page.tagged("article", "main"))
    is_headlined = page.inherited(_flag_headlined_articles(elements, stats))
    weights = [
        _ARTICLE_BOOST ** (tagged + headlined)
        for tagged, headlined in zip(is_tagged, is_headlined)
    ]
    return max(
        containers, key=lambda idx: stats.density_sum[idx] * weights[idx], default=None
    )


def _is_layout_container(
    elements: list[Element], stats: _DensityStats, idx: int
) -> bool:
    """Return whether an element is a page layout container rather than an article container."""
    children = elements[idx].children
    has_menu = any(
        stats.is_mostly_links(child) or elements[child].tag in ("nav", "aside")
        for child in children
    )
    return idx == 0 or (
        has_menu and all(elements[child].tag != "h1" for child in children)
    )


def _find_preceding_headline(
    elements: list[Element], stats: _DensityStats, idx: int
) -> set[int]:
    """For an element without a headline, select its previous sibling if that sibling is or contains one."""
    siblings = elements[elements[idx].parent].children
    candidates = [] if stats.headlines[idx] else siblings[: siblings.index(idx)][-1:]
    return {
        prev
        for prev in candidates
        if stats.headlines[prev] and not stats.is_mostly_links(prev)
    }


def _is_sibling_article_part(
    elements: list[Element],
    stats: _DensityStats,
    current: int,
    idx: int,
    in_layout: bool,
) -> bool:
    """Return whether a sibling has paragraphs and the same signature as ``current``.

    If the class is inconclusive, the content decides.
    """
    element = elements[current]
    sibling = elements[idx]
    if _element_signature(sibling) != _element_signature(element) or all(
        elements[child].tag != "p" for child in sibling.children
    ):
        return False
    if _element_signature(element) in _PLAIN_CONTAINERS:
        return not in_layout and (
            not stats.headlines[current] or _is_continuation(elements, stats, idx)
        )
    return sibling.attributes.get("class") == element.attributes.get(
        "class"
    ) or _is_continuation(elements, stats, idx)


def _find_article_parts(page: Page, stats: _DensityStats) -> set[int]:
    """Return the main container and the siblings along its path to the body that continue the article.

    Eligible siblings are prose, the headline, and containers with the same signature as the one on the path. Once the
    path reaches a layout container, all but the headline must also meet the density threshold.
    """
    elements = page.elements
    path = [_find_main_container(page, stats)]
    if not path[0]:
        return (
            set()
            if path[0] is None
            else _select_body_parts(elements, stats, stats.density[0])
        )
    while path[-1]:
        path.append(elements[path[-1]].parent)
    threshold = min(stats.density[idx] for idx in path)
    in_article = page.inherited(page.tagged("article"))
    is_untitled = (
        _is_continuation(elements, stats, path[0])
        and elements[path[0] + 1].tag not in HEADINGS
    )

    parts, in_layout = {path[0]}, False
    for current, parent in zip(path, path[1:]):
        if is_untitled:
            parts |= _find_preceding_headline(elements, stats, current)
        if elements[current].tag in ("article", "main"):
            break
        if in_article[parent]:
            parts.add(parent)
        in_layout = in_layout or _is_layout_container(elements, stats, parent)
        for idx in elements[parent].children:
            sibling = elements[idx]
            if idx == current or stats.is_mostly_links(idx):
                continue
            is_part = sibling.tag in _PROSE_TAGS or _is_sibling_article_part(
                elements, stats, current, idx, in_layout
            )
            if in_layout:
                is_part = (
                    is_part and stats.density[idx] >= threshold
                ) or sibling.tag == "h1"
            else:
                is_part = is_part or any(
                    elements[child].tag == "h1" for child in sibling.children
                )
            if is_part:
                parts.add(idx)
    return parts


def _is_link_block(element: Element, stats: _DensityStats, idx: int) -> bool:
    """Return whether a block is navigation. A paragraph, cell or headline that is a single link counts as content."""
    if (
        element.tag not in BLOCK_TAGS
        or element.tag in _PARAGRAPH_TAGS
        or not stats.is_mostly_links(idx)
    ):
        return False
    return stats.links[idx] > 1 or (
        element.tag in ("center", "div", "section") and not stats.headlines[idx]
    )


def main_text(source: str) -> str:
    """Return a page's article text, one line per block with whitespace collapsed. Empty if there is no article."""
    page = Page(source)
    stats = _DensityStats(page)
    parts = _find_article_parts(page, stats)
    included = [0 in parts]
    for idx, element in enumerate(page.elements[1:], 1):
        is_content = idx in parts or (
            included[element.parent] and not _is_link_block(element, stats, idx)
        )
        included.append(is_content and not stats.set_aside[idx])
    return "\n".join(page.lines(included).values())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, replacing any existing ``text`` column.

    The result is empty for null or empty HTML and for pages without an article. Malformed markup is parsed on a
    best-effort basis, with no limit on nesting depth. Rows are processed independently, with no shuffle.
    """

    def extract_batch(sources: pa.Array) -> tuple[list[str]]:
        return (
            [
                main_text(source.decode(errors="replace"))
                for source in text_bytes(sources)
            ],
        )

    return with_arrow_columns(pages, extract_batch, ["html"], "text string")
