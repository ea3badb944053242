"""Main text of hand-written pages, and of pages whose article is known."""

from __future__ import annotations

import re
from html import unescape

import pytest

from reelhouse.llm.html_text import extracted_text, main_text

RUN = "This is a long paragraph about the history of the town and of the people who were living in it for many years. "


def test_parts_of_a_page():
    page = f"""<html><head><title>No</title><script>var t = "</p><p>no";</script></head><body>
    <nav><a href="/">Home</a></nav><header class="top"><p>Site name</p></header><div class='cookie-notice'><p>{RUN}</p></div>
    <main><h1>Title &amp; more</h1><p>{RUN}<b>bold<br>next</b>&nbsp;x</p><p>Be.</p><div id="comments"><p>{RUN}</p></div></main>
    <form><p>{RUN}</p></form><aside>{RUN}</aside><!-- <p>{RUN}</p> --><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"Title & more\n{RUN}bold next x\nBe."


def test_pages_without_an_article_element():
    page = f"""<div><a href=1>One</a> <a href=2>Two</a></div><h2>Heading</h2><p>{RUN}</p><p>Short one.</p><p>{RUN * 2}</p>
    <p><a href=3>{RUN}</a></p><p>© notice</p>"""
    assert main_text(page) == "\n".join(["Heading", RUN.strip(), "Short one.", (RUN * 2).strip()])


def test_text_outside_a_teaser_article():
    page = f"""<div><h1>Title</h1><p>{RUN * 3}</p><p>{RUN * 2}</p></div>
    <article><h3><a href=1>Another story</a></h3><p>Soon here.</p></article>"""
    assert main_text(page) == "\n".join(["Title", (RUN * 3).strip(), (RUN * 2).strip()])


def test_running_text_beside_the_article():
    page = f"<article><p>{RUN * 2}</p><p>Zażółć gęślą jaźń.</p></article><div><p>{RUN}</p><p><a href=1>{RUN}</a></p></div>"
    assert main_text(page) == "\n".join([(RUN * 2).strip(), "Zażółć gęślą jaźń.", RUN.strip()])


@pytest.mark.parametrize("names", ["content with-sidebar", "site-content no-sidebar", "page-wrap sticky-footer",
                                   "elementor-widget elementor-widget-text-editor", "right-sidebar"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_named_after_other_parts(names, tag):
    page = f"""<div class="{names}"><{tag}><p>{RUN}</p></{tag}><div class="sidebar-left widget-area"><a href=1>{RUN}</a></div>
    </div><div class="site-footer"><p>Us</p></div>"""
    assert main_text(page) == RUN.strip()


def test_comments_in_article_elements():
    page = f"""<div class="right-sidebar"><main><p>{RUN * 2}</p><ol class="comment-list"><li><article>{RUN}</article></li></ol></main></div>
    <p>Us</p>"""
    assert main_text(page).startswith((RUN * 2).strip()) and main_text(page).count("history") == 2


def test_link_targets_and_formulas_in_an_article():
    page = f"""<article><h2 id="search">Search</h2><p>{RUN}</p><section id="related"><p>Related work where <math><mi>a</mi><mo>=</mo>
    <mi>b</mi><annotation>a=b</annotation></math> holds.</p></section><section class="related"><p>{RUN}</p></section></article>"""
    assert main_text(page) == f"Search\n{RUN.strip()}\nRelated work where a= b holds."


def test_elements_without_end_tags():
    page = f"""<article><p class="share">Tell all<p>{RUN}<ul><li>First<li class="share">Send<li>Second<ul><li class=ads>Buy<li>Inner</ul>
    <li>Third</ul><dl><dt class="promo">Now<dd>Meaning</dl><table><tr class=ads><td>Buy<tr><td>1<td>2</table></article>"""
    assert main_text(page) == "\n".join([RUN.strip(), "First", "Second", "Inner", "Third", "Meaning", "1 2"])


def test_other_languages_and_lists_without_an_article_element():
    japanese = "この町の歴史は古く、川のほとりに最初の家が建てられたのは千年以上前のことである。"
    assert main_text(f"<ul><li><a href=1>ホーム</a></ul><h1>町</h1><p>{japanese * 4}</p><p>{japanese}</p><p>© 町</p>") == "\n".join(
        ["町", japanese * 4, japanese])
    items = [f"{k}00 g flour, sifted" for k in range(1, 15)]
    assert main_text("<nav>Home</nav><ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>") == "\n".join(items)


def test_copyright_line_after_a_short_paragraph():
    assert main_text(f"<p>{RUN}</p><p>The end.</p><p>© 2020 Us</p><p>Copyright 2020 Us. All rights reserved.</p>") == f"{RUN.strip()}\nThe end."


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p>"), (3, "u", "<article><p>a < b & c <i>d</article>"),
            (3, "u", "<article><p>a < b & c <i>d</article>"), (4, "u", "<article>" + "<p>word" * 30_000), (5, "u", '<a "' * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as n_chars")
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in extracted_text(pages).collect()}
    assert got[1, "u"] == got[2, None] == got[None, "u"] == ("", 0)
    assert got[3, "u"] == ("a < b & c d", 11)
    assert got[4, "u"][0] == "\n".join(["word"] * 30_000)
    assert extracted_text(pages.limit(0)).collect() == []


def test_known_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for row in extracted_text(pages).collect():
        article = re.search(r"<article>(.*)</article>", html[row.page_id], re.DOTALL)[1]
        parts = [" ".join(unescape(re.sub(r"<[^>]+>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert row.text == "\n".join(x for x in parts if x)
