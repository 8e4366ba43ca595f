"""Tests for main text extraction and boilerplate removal across page layouts. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetcarbon.llm.html_text import extract_main_text, parse_main_text
from tests.llm.corpus import BLANK_TEXTS, to_multiset, pages, prose

ONE, TWO, THREE = (f"{prose(seed, 20)}, {prose(-seed, 20)}." for seed in (1, 2, 3))
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
TEXT = f"Title {ONE} {TWO} {THREE}"
BOILERPLATE = "".join(
    f"<p>{prose(seed, 60, 'south')}, yes, no, maybe.</p>" for seed in range(8)
)
POSTS = "".join(
    f"<div><div>Reader {seed}, today</div><p>{prose(seed, 60)}, yes.</div>"
    for seed in range(8)
)
REPLIES = "".join(f"<article><p>{prose(seed, 60)}, yes.</article>" for seed in range(8))
DATED_POSTS = POSTS.replace("today", "<time>today</time>")
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{prose(seed, 9, "east")}</a>' for seed in range(30)
    )
    + "</ul>"
)
FRAGMENTS = [
    " ",
    *'< > </ <! <![ ]> <!-- --> <? & &# ; " = / p a div li td svg script x'.split(),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><aside>{BOILERPLATE}</aside>",
    "named divs": f"<div id=sideBar>{BOILERPLATE}</div><div class=post>{STORY}</div><div class=comments>{BOILERPLATE}</div>",
    "bare divs": f"<div>{LINKS}</div><div>Buy now</div><div>{STORY}</div><div>All rights reserved</div>",
    "unnamed comments": f"<div class=a>{STORY}</div><div class=b>{POSTS}</div>",
    "run-together names": f"<div id=mainnav>{BOILERPLATE}</div><div>{STORY}</div><ol class=commentlist>{BOILERPLATE}</ol>",
    "layout class": f'<div class="content sidebar-left">{STORY}<div class="sidebar">{BOILERPLATE}</div></div>',
    "named heading": STORY.replace(
        "<h1>", '<h1 class="section-header" id="related-work">'
    ),
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>Buy now<tr><td>All rights reserved</table>",
    "siblings": f'<h1>Title</h1><div class="x"><p>{ONE}<p>{TWO}</div><div>Buy</div><div class="x"><p>{THREE}</div>',
    "wrapped siblings": "<h1>Title</h1>"
    + "".join(f"<div><div><p>{text}</div></div>" for text in (ONE, TWO, THREE)),
    "sections": f"<article><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><section>{THREE}</section></article>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{ONE}<br><br>{TWO}<br/>{THREE}</div>",
    "furniture inside": (
        f'<article>{STORY}<div class="ad-slot">Buy</div><form><p>Sign up<button>Go</button></form>{LINKS}'
        f'<p hidden>Secret<p style="display: none">Secret<section id="comments"><article>{BOILERPLATE}</article></section>'
    ),
    "own header": f"<article><header><h1>Title</h1><p>By me</header><p>{ONE}<p>{TWO}<p>{THREE}<footer>Tags</footer>",
    "page-wide wrappers": f'<body class="sidebar"><form><div class="has-sidebar"><main>{STORY}</main></div></form>',
    "scripts": f'<title>Tab</title><script>s = "</p><p>no"</script><div>{STORY}<style>p {{}}</style><!-- no --></div>',
    "deep": "<div>" * 5000 + STORY,
    "nested articles": f"<article>{STORY}<section><h2>Your views</h2>{REPLIES}</section></article>",
    "article in a wrapper article": f"<article><article>{STORY}</article></article>",
    "state classes": f'<div>Buy now</div><div class="nav-closed"><article class="post comments-open">{STORY}</article>',
    "layout class and a stray link": f'<a href="#top">Skip</a><div class="content sidebar-left">{STORY}</div>',
    "microdata": f'<div itemprop="articleBody">{STORY}<div itemprop="comment">{BOILERPLATE}</div></div>',
    "hidden from readers": f'<article>{STORY}<div aria-hidden="true">{BOILERPLATE}</div></article>',
    "teasers and overlays": f"<main>{STORY}<div class=teasers>{BOILERPLATE}</div><div id=overlay>{BOILERPLATE}</div></main>",
    "behind a dialog": f'<div aria-hidden="true">{STORY}</div><div role="dialog">{BOILERPLATE}</div>',
    "menu left open": f"<header><nav>{LINKS}<article>{STORY}</article><footer>{BOILERPLATE}</footer>",
    "dated posts beside the story": f"<div>{STORY}<div><h2>Your views</h2>{DATED_POSTS}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert parse_main_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>A&amp;B &lt;i&gt;\n &#233;&eacute;&#xE9; un<b>bro</b>ken <a href=x>go</a> ",
            "A&B <i> ééé unbroken go",
        ),
        (
            "<article><p><b>Open<br><p>Next</p>loose<ul><li>a<li>b</ul></article>",
            "Open Next loose a b",
        ),
        (f"<div><p>{ONE}</div><article><p>Hi.</article>", "Hi."),
        (
            f'<nav>{LINKS}</nav><div class="cookie-notice">{ONE}</div><article></article><footer>{TWO}</footer>',
            "",
        ),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("<div><div><p>first</div>-</div><div><div><p>other</div>-</div>", "first"),
        (f"<p>a&#{'9' * 5000};b", "a�b"),
        ("<p>cut short " + "<a " * 100_000, "cut short"),
        (
            f"<article><p>{ONE}" + f"<div><div>Step</div><p>{TWO}</div>" * 2,
            f"{ONE} Step {TWO} Step {TWO}",
        ),
        (
            f"<article><h1>Live!</h1><article><p>{ONE}</article><article><p>{TWO}</article>",
            f"Live! {ONE} {TWO}",
        ),
        (
            f"<article><p>{ONE}<article><p>{TWO}<p>{THREE}</article>",
            f"{ONE} {TWO} {THREE}",
        ),
        (
            f"<aside><article>{BOILERPLATE}</article></aside><div id=comments><article>{BOILERPLATE}</article></div>",
            "",
        ),
    ],
    ids=range(12),
)
def test_parses_edge_cases(html, text):
    assert parse_main_text(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = parse_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row(spark):
    cases = [(STORY, TEXT), (STORY, TEXT), (STORY * 2000, " ".join([TEXT] * 2000))]
    cases += [(html, "") for html in BLANK_TEXTS]
    df = pages(spark, [(None, None, html) for html, _ in cases]).withColumnRenamed(
        "words", "text"
    )
    assert to_multiset(extract_main_text(df).select("html", "text")) == to_multiset(
        cases
    )
