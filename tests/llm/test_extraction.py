"""Test main text extraction on synthetic pages with known article content."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm import queries
from shoptide.llm.extraction import extract_main_text, main_text
from tests.llm.corpus import prose, stored
from tests.support import rows

ONE = prose(60, 1)
TWO = prose(60, 2)
OTHER = prose(70, 3)
BODY = f"<p>{ONE}</p><p>Short one.</p><p>{TWO}</p>"
ARTICLE = f"<h1>Big news</h1>{BODY}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/x'>All the other pages</a></ul>"
TITLE = "<title>Big news | The Site</title>"
H2_ARTICLE = f"<h2>Big news</h2>{BODY}"
COMMENTS = f"<div><b>A reader</b> wrote:<p>{OTHER}</div>" * 3
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>
        <section><p>{OTHER}</section></main><aside>{OTHER}</aside><footer>{OTHER}</footer>""",
    "named": f"""<div id=siteHeader>Site</div><div class='cookie-notice'>{OTHER}</div>
        <div class='page has-sidebar'><div>{ARTICLE}</div><div class=sidebar>{OTHER}</div></div>
        <div id=comments>{f"<p>{OTHER}</p>" * 9}</div>""",
    "nameless": f"<div>{OTHER}</div><div>{MENU}</div><div>{ARTICLE}</div><div><p>{OTHER}</div>© Us",
    "flat": f"Welcome{MENU}{ARTICLE}{MENU}<p>All rights reserved</p>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Buy now<tr><td>© Us</table>",
    "furniture inside": f"""<article><header><h1><a href=/>Big news</a></h1></header>
        <div class=ad>{OTHER}</div>{BODY}{MENU}<form><label>Your name</label><input></form>
        <article><p>{OTHER}</article><footer>Filed under news</footer></article>""",
    "headline above": f"<main><h1>Big news</h1><article>{BODY}</article><p>{OTHER}</main>",
    "own header": f"""<div class=header>Site</div><div><div class=post-header><h1>Big news</h1>
        </div><div>{BODY}</div></div><div>{OTHER}</div>""",
    "named content": f"{MENU}<div id=content><h2>Big news</h2>{BODY}</div><div>{OTHER}</div>",
    "line breaks": f"{MENU}<div>Big news<br><br>{ONE}<br><br>Short one.<br/><br/>{TWO}</div>© Us",
    "titled comments": f"<main>{ARTICLE}<section><h2>3 comments</h2><p>{OTHER}</section></main>",
    "comment count": f"<article><p><a href=#c>3 comments</a></p>{ARTICLE}</article><p>{OTHER}",
    "odd attributes": f"""<P title="a > b">x<svg/><ARTICLE data-x='</article>' it's>{ARTICLE}""",
    "teasers": f"<article><p>See also this</article><article>{ARTICLE}</article><article>{OTHER}",
    "whole page in a form": f"<form>{MENU}<div>{ARTICLE}</div><button>Send it</button></form>",
    "unseen": f"""<head><title>{OTHER}</title><style>p{{}}</style><script>a="</p>"</script>
        <body><!-- {OTHER} --><article>{ARTICLE}<p hidden>{OTHER}<p style='display: none'>{OTHER}
        <noscript><p>{OTHER}</p></noscript><svg><text>x</text></svg>""",
    "lesser headline": f"{TITLE}<div>{MENU}</div><div>{H2_ARTICLE}</div><div>{OTHER}</div>© Us",
    "site name as h1": f"""{TITLE}<div><div><h1>The Site</h1>{MENU}</div><div>{H2_ARTICLE}</div>
        <div><p>{OTHER}</div></div><div>© Us</div>""",
    "headline without a heading": f"""{TITLE}<table><tr><td>{MENU}<td><div><b>Big news</b></div>
        {BODY}<td>{OTHER}<tr><td>© Us</table>""",
    "title is the site": f"<title>Us</title><div><p>Us<p>{OTHER}</div><div>{ARTICLE}</div><p>Us",
    "title in a trail": f"{TITLE}<ol><li>Home<li>Big news</ol><div>{H2_ARTICLE}</div>{OTHER}",
    "article named like furniture": f"""{TITLE}<div class=header><h1>Site</h1></div>
        <article class='post comments-open'>{H2_ARTICLE}</article><div>{OTHER}</div>""",
    "wrapped lesser headline": f"""{TITLE}<div class=with-sidebar><div>{H2_ARTICLE}</div>
        <div class=sidebar>{OTHER}</div></div>© Us""",
    "lesser headline in a form": f"{TITLE}<p>Skip</p><form>{MENU}<div>{H2_ARTICLE}</div></form>",
    "comments as articles": f"{TITLE}<article>{H2_ARTICLE}</article><article>{OTHER}</article>",
    "loose comments": f"<article>{ARTICLE}<h3>Comments (2)</h3><p>{OTHER}<h4>Me</h4><p>{OTHER}",
    "reply box": f"<main>{ARTICLE}<div><h3>Leave a reply</h3><p>{OTHER}</div></main>",
    "comments with bylines": f"<main><div>{ARTICLE}</div><div>{COMMENTS}</div></main>",
    "advert label": f"<article><h1>Big news</h1><div>Advertisement</div>{BODY}</article>",
    "bare notices": f"<div>We use cookies {OTHER}</div>{ARTICLE}<div>Copyright 2020 {OTHER}</div>",
    "other names": f"""<main>{ARTICLE}<ol class=commentlist><li>{OTHER}</ol>
        <div itemprop=comment>{OTHER}</div><section aria-label=Related>{OTHER}</section></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Big news\n{ONE}\nShort one.\n{TWO}"


def test_ambiguous_blocks_are_classified_by_nearest_classified_neighbours():
    medium_text = prose(20, 4)
    keywords = "cheap flights hotels " * 20
    page = f"""<p>{medium_text}{MENU}<p>lost<p>{medium_text}<p>kept<p>{ONE}<p>lost too<p>{keywords}
        <h2>A heading</h2><p>{TWO}"""
    assert main_text(page).split("\n") == [medium_text, "kept", ONE, "A heading", TWO]


def test_keeps_article_content_that_resembles_boilerplate():
    page = f"""<article><h1>Big news</h1><p>The mayor wrote:</p><p class=commentary>{ONE}</p>
        <h2>Comments</h2><p>{OTHER}<h2>Update</h2><p>{TWO}<p>© 2020 The author</article>"""
    expected = ["Big news", "The mayor wrote:", ONE, "Update", TWO, "© 2020 The author"]
    assert main_text(page).split("\n") == expected


def test_decodes_entities_and_normalizes_whitespace():
    page = """<article><p> A&amp;B &lt;i&gt; caf&eacute;&#x21;&nbsp;un<b>bro</b>ken\t
        <a href=x>link</a><br>next<br> <br>block<ul><li>one<li>two</ul>
        <pre><span class=comment>x  = 1</span></pre>日本語"""
    expected = [
        "A&B <i> café! unbroken link next",
        "block",
        "one",
        "two",
        "x = 1",
        "日本語",
    ]
    assert main_text(page).split("\n") == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <article> </article> <h1> <li> <td> <br> <nav> <form> <header> </div> <div>
            <title> </title> <h2> Comments <svg> <script>
            <![ <!-- <? < > &# &#x110000; & word""".split()
            + [" ", "\n", "<a href=x>", ONE]
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("opening", ["<a ", "<!--", '<a b="', "<script>"])
def test_parses_unclosed_markup_in_linear_time(opening):
    assert main_text(f"<article>{ONE}{opening * 200_000}") == ONE


def test_handles_edge_case_rows(table):
    schema = "page_id long, html string, text int"
    nested_html = "<article>" + f"<div><b>{ONE}" * 5000 + f"&#{'9' * 5000};"
    pages = [
        (None, None, 1),
        (1, "", 1),
        (2, MENU, None),
        (3, ONE, 1),
        (3, ONE, 1),
        (4, nested_html, 1),
    ]
    texts = [row.text for row in extract_main_text(table(pages, schema)).collect()]
    assert texts == [
        "",
        "",
        "",
        ONE,
        ONE,
        "\n".join([ONE] * 5000) + "\N{REPLACEMENT CHARACTER}",
    ]
    assert extract_main_text(table([], schema)).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = sorted(stored(sample_data, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.page_texts(spark, sample_data)) == expected
