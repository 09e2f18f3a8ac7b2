"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.main_text import composite_density, extract_main_text, main_text
from tests.llm.corpora import make_df, make_random_text, read_table_rows

ONE, TWO, THREE = (make_random_text(seed, 40) for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
STORY_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"


def test_links_and_tags_lower_the_density():
    baseline = composite_density(400, 0, 4, 0, 0.2)
    assert baseline > composite_density(400, 0, 40, 0, 0.2)
    assert (
        baseline
        > composite_density(400, 200, 4, 2, 0.2)
        > composite_density(400, 400, 4, 4, 0.2)
        == 0
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{STORY}",
        f"<div><ul>{LINKS}</ul></div><div>We use cookies here.</div><div>{STORY}</div>"
        "<div>© Site <a href=/>Home</a></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>Buy <a href=x>this</a> now</table>",
        f"<header><h1>Site</h1></header><main><article>{STORY}</article></main><aside>{THREE * 3}</aside>",
        f'<article>{STORY}<section id="comments">{f"<article><p>{THREE}</p></article>" * 9}</section></article>',
        f'<form><div class="has-sidebar"><div>{STORY}</div><div class="sidebar"><p>{THREE}</p></div></div></form>',
        f'<article>{STORY}<ul>{LINKS}</ul><div class="ad-slot">Buy</div><p hidden>x</p><form>Send</form></article>',
        f"<article><header><h1>Title</h1></header><p>{ONE}</p><div><p>Short.</p><p>{TWO}</p></div></article>",
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div></div>",
        f'<ul>{LINKS}</ul><div class="c"><h1>Title</h1><p>{ONE}</div><div>Buy</div>'
        f'<div class="c"><p>Short.<p>{TWO}</div>',
        f"<ul>{LINKS}</ul><div>Title<br>{ONE}<br><br>Short.<br>{TWO}</div>",
        f"<div><p>{THREE}</p></div><ul>{LINKS}</ul><div>{STORY}<div><h3>2 Comments</h3><p>{THREE * 3}</div></div>",
        f"<div><h1>Title</h1><section><p>{ONE}</section><section><p>Short.</section><section><p>{TWO}</section></div>",
        f'<div class="post"><header><h1>Title</h1></header><div><p>{ONE}<p>Short.<p>{TWO}</div></div>',
    ],
    ids=range(14),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == STORY_TEXT


MENU = f"<div><ul>{LINKS}</ul></div>"
DATED_POST = f'<div class="k9"><div><a href=/u>ann</a> <time>2 May</time></div><p>{THREE}</p><a href=#>Quote</a></div>'
NAMED_POST = f"<div><b>ann</b><p>{THREE}</p></div>"
BODY = STORY.removeprefix("<h1>Title</h1>")
OPENING = f"<h1>Title</h1><p>{ONE}"
REST = f"<p>Short.<p>{TWO}"
NON_SEMANTIC_PAGES = {
    "long thread": f"<div><div>{STORY}</div><div>{DATED_POST * 40}</div></div>",
    "thread of bare names": f"<main><div>{STORY}</div><div><h3>Voices</h3>{NAMED_POST * 30}</div></main>",
    "thread in the article": f"<article>{STORY}<h3>Voices</h3><section>{DATED_POST * 2}</section></article>",
    "nested articles": f"<article>{STORY}{f'<article><footer>ann</footer><p>{THREE}</article>' * 3}</article>",
    "comments without a box": f"<div>{STORY}<h3>Comments</h3><h4>Ann</h4><p>{THREE}<p>{THREE}</div>",
    "wrapped heading": f"<div>{STORY}<div><div><h3>3 Responses</h3></div><p>{THREE}</div></div>",
    "plain sidebar": f"<div><div>{STORY}</div><div><h3>About</h3><p>{THREE}</div></div>",
    "table columns": f"<table><tr><td>{STORY}<td><p>{THREE}</table>",
    "long notice": f"<div><p>{THREE * 2}<p>{THREE * 2}</p><button>Accept</button></div><div>{STORY}</div>",
    "prompt": f"<div>{STORY}<div><p>Get our letter.</p><input><button>Send</button></div></div>",
    "labelled advert": f"<div>{STORY}<div><small>Advertisement</small><p>Buy this now.</div></div>",
    "linked advert": f"<div>{STORY}<div><a href=/buy>Buy this now</a></div></div>",
    "camel case": f'<div>{STORY}<div class="userComments"><p>{THREE}</div><div ID="topAd">Buy</div></div>',
    "state and topic": f'<h1>Title</h1><div class="has-sidebar category-social css-1ad4f">{BODY}</div>',
    "numbered parts": f'<div><div class="p1">{OPENING}</div><aside>Buy</aside><div class="p2">{REST}</div></div>',
    "plain parts": f"<div><div>{OPENING}</div><div>{REST}</div></div>",
    "headline outside": f"<main><h1>Title</h1><article>{BODY}</article></main>",
}


@pytest.mark.parametrize("layout", NON_SEMANTIC_PAGES)
def test_removes_boilerplate_from_non_semantic_markup(layout):
    assert (
        main_text(
            f"{MENU}{NON_SEMANTIC_PAGES[layout]}<div><p>All rights reserved.</p></div>"
        )
        == STORY_TEXT
    )


@pytest.mark.parametrize(
    "ending",
    [
        f"<section><h2>Part</h2><p>{THREE}</p></section>" * 3,
        f"<div><b>Why?</b><p>{THREE}</p></div>" * 3,
        f"<div>{f'<div><time>1999</time><p>{THREE}</p></div>' * 3}</div><p>The end.</p>",
        f"<ul>{'<li><time>1999</time> A year.</li>' * 3}</ul>",
        f"<h2>Responses</h2><p>{THREE}</p>",
        "<table><tr><td><a href=/>Oslo</a></td><td>A long way north</td></tr></table>",
    ],
    ids=[
        "sections",
        "questions",
        "timeline",
        "dated list",
        "subheading",
        "linked cell",
    ],
)
def test_preserves_article_content_that_resembles_boilerplate(ending):
    lines = filter(
        None, re.split("<[^>]+>", re.sub("</?(a|b|time)\\b[^>]*>", "", ending))
    )
    assert main_text(f"{MENU}<div>{STORY}{ending}</div>") == "\n".join(
        [STORY_TEXT, *lines]
    )


def test_preserves_body_after_long_lead_paragraph():
    page = f'{MENU}<div class="top">{OPENING}</div><div class="text"><p>{TWO}<p>{THREE}</div>'
    assert main_text(page) == f"Title\n{ONE}\n{TWO}\n{THREE}"


def test_random_malformed_html_yields_trimmed_non_empty_lines():
    tags = "div p h1 h3 article li td a time form".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "Comments",
        "Anzeige",
        "\x1c",
        " ",
        ONE,
    ]
    for seed in range(2000):
        text = main_text("".join(random.Random(seed).choices(fragments, k=40)))
        assert all(line and line == line.strip() for line in text.splitlines())


def test_posts_are_main_text_when_no_article_precedes_them():
    assert (
        main_text(f"{MENU}<div><h1>Title</h1>{NAMED_POST * 2}</div>")
        == "Title" + f"\nann\n{THREE}" * 2
    )


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = """<title>t</title><script>a = "</p><p>" < 3</script><P title="a>b">x &lt; y &amp;amp; 1 < 2&#33;
        in<b>li</b>ne <a href=/>link</a><!-- <p>no</p> --><style>p {}</style>&nbsp;&#x1F642;<p>last"""
    assert main_text(page) == "x < y &amp; 1 < 2! inline link 🙂\nlast"


@pytest.mark.parametrize("noise", ["<div>", "</b>", "<b>", "<p><i>", "<li>"])
def test_deep_or_unbalanced_markup_takes_linear_time(noise):
    assert main_text(noise * 20_000 + "text<!-- never closed") == "text"


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, f"<ul>{LINKS}</ul><footer>end</footer>"),
        (3, "bare"),
        (3, "bare"),
        (None, "&#" + "9" * 5000),
    ]
    pages = make_df(spark, rows, "page_id long, html string").withColumn(
        "text", F.lit(1)
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        "",
        "bare",
        "bare",
        "\ufffd",
    ]


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = {}
    for page in read_table_rows(corpus_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected[page["page_id"]] = page["url"], text, len(text)
    assert {
        row[0]: row[1:] for row in queries.page_main_text(spark, corpus_dir).collect()
    } == expected
