"""Main text of made-up pages, with templates that only counting can find."""

from __future__ import annotations

import time

from tabula.llm import html_text
from tests.conftest import data_root

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld&nbsp;word &lt;p&gt;<br>next<p>Second
  part<script>var x="</p>";</script><div class="box">Read our magazine</div><section id="comments"><p>Nice!</section></article>
<aside>More</aside><footer>&copy; site</footer></body></html>"""


def test_one_page():
    text = html_text.parse(PAGE).text()
    assert text == "A & B First bold word <p> next Second part Read our magazine"


def test_broken_markup_and_plain_text():
    assert html_text.parse("<p>one<div>two</p></section>three < four <b>fi</b>ve").text() == "one two three < four five"
    assert html_text.parse("<main>kept <a title='a > b'>link</a><nav>gone").text() == "kept link"
    assert html_text.parse("<!-- open").text() == "" == html_text.parse("").text()
    assert html_text.parse('<p title="open>text</p>' + "<i>" * 3000).text() == "text"


def test_names_do_not_drop_the_main_text():
    side = '<div class="sidebar">More</div>'
    assert html_text.parse(f'<div class="content-sidebar-wrap"><main>Story</main>{side}</div>').text() == "Story"
    assert html_text.parse(f'<div class="widget"><article>Story</article></div>{side}').text() == "Story"
    assert html_text.parse(f'<div class="elementor-widget">Short</div><p>Long story</p>{side}').text() == "Short Long story"
    assert html_text.parse(f'<form id="page"><div id="widget">A long story of its own</div></form>{side}').text() == "A long story of its own"
    assert html_text.parse('<main>A long story<div id="comments"><article class="comment-body">Nice</article></div></main>').text() == "A long story"


def test_missing_end_tags_do_not_swallow_the_page():
    assert html_text.parse("<html><head><title>T</title><meta charset=utf-8><body><p>Story").text() == "Story"
    assert html_text.parse("<head><style>p{}</style><p>Story").text() == "Story"
    assert html_text.parse('<article>One<svg width="1"/> two<math/> three<svg><text>no</text></svg></article>').text() == "One two three"
    assert html_text.parse("<p>One<noscript> two<object> three" + "<object>" * 3000).text() == "One two three"


def test_noise_on_any_element():
    page = """<article><p class="notice">Sale<p>A long story <span class="ad">Buy <span>now</span> here</span>goes on
      <ul><li class=promo>Offer<li>and on</ul><blockquote class="comment"><p>Nice</blockquote><img class="ad"> to its end</article>"""
    assert html_text.parse(page).text() == "A long story goes on and on to its end"


def test_adverts_and_comments_go_however_long(spark):
    comment = "<p>" + "I disagree with all of it. " * 20
    for page in (
        f'<article><p>Story<div class="comments">{comment}</div></article>',
        f'<p>Story<section id="comments">{comment}<article>{comment}</article></section>',
        f'<p>Story<div class="ad">{comment}</div>',
    ):
        assert html_text.parse(page).text() == "Story"


def test_repeated_sentences_stay_in_articles_only(spark):
    def page(i):
        recipe = f"<article><h1>Soup {i}</h1><h2>Ingredients</h2><ul><li>salt<li>leek {i}</ul><p>Serve warm.</article>"
        return i, f"https://a.example/{i}", f"{recipe}<p>Call us"

    pages = spark.createDataFrame([page(i) for i in range(9)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {i: f"Soup {i} Ingredients salt leek {i} Serve warm." for i in range(9)}
    plain = pages.selectExpr("page_id", "url", "concat('<p>Story ', page_id, '<p>Call us') AS html")
    assert {r.text for r in html_text.extract_text(plain).collect()} == {f"Story {i}" for i in range(9)}


def test_very_many_open_tags_take_seconds():
    n = 100_000
    began = time.monotonic()
    assert html_text.parse("a <b " * n).text().startswith("a <b a")
    assert html_text.parse("<div>x" * n).text() == " ".join(["x"] * n)
    assert html_text.parse("<p><div>" + "<i>y</p>" * n).text() == " ".join(["y"] * n)
    assert html_text.parse('<div class="ad">x' * n).text({1}) == ""
    assert time.monotonic() - began < 60


def test_templates_are_found_by_host(spark):
    def page(i, host, body):
        return i, f"https://{host}/{i}?q", f"<body><div class=a>Call us today</div><p>Story {body}</p></body>", "x"

    rows = [page(i, "big.example", i) for i in range(20)] + [page(50, "small.example", 50)]
    same = "<article><div><p>The very same story</p></div></article>"
    rows += [(100 + i, "http://copies.example/", same, "x") for i in range(30)]
    rows += [(200, None, None, None), (201, "no url", "", None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i}" for i in range(20))
    assert got[50] == "Call us today Story 50"
    assert all(got[100 + i] == "The very same story" for i in range(30))
    assert got[200] == got[201] == ""
    assert html_text.extract_text(pages).count() == len(rows)
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_templates_do_not_depend_on_the_size_of_a_host(spark):
    def page(i):
        notice = "<div>Sale ends soon</div>" if i < 6 else "<div>Rare</div>" if i < 10 else ""
        return i, f"https://big.example/{i}", f"<article><p>Story {i}</p>{notice}</article>"

    pages = spark.createDataFrame([page(i) for i in range(200)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got == {i: f"Story {i} Rare" if 6 <= i < 10 else f"Story {i}" for i in range(200)}


def test_stored_pages(spark):
    tables = f"{data_root()}/sf0.1"
    got = html_text.page_texts(spark, tables)
    rows = got.join(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html"), "page_id").collect()
    assert all(r.n_chars == len(r.text) for r in rows) and rows
    for r in rows:
        article = r.html.split("<article>")[1].split("</article>")[0]
        assert r.text == " ".join(html_text.unescape(html_text.re.sub("<[^>]*>", " ", article)).split())
