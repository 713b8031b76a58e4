"""Main texts of made-up pages, and of the sample pages, whose articles are marked."""

from __future__ import annotations

import re
import time
from html import unescape

from tidewater.llm import html_text
from tidewater.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
ARTICLE = "<h1>High&nbsp;water &amp; wind</h1><p>The r<b>iv</b>er rose\n  two metres.<br>It fell again.<ul><li>One</li><li>Two</li></ul>"
TEXT = "High water & wind The river rose two metres. It fell again. One Two"


def test_made_up_pages(spark):
    pages = {
        1: f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy boats now today</div><article>{ARTICLE}</article><footer>F</footer>",
        2: f"<body><header><h1>Site name</h1></header><div class='cookie-notice'>We use cookies on all of these pages</div><main>{ARTICLE}"
           "<aside>Other news of the day</aside><form>Mail <input name=x></form></main><section id=comments><div>Nice words by a reader</div></section></body>",
        3: f"<script>if (a < b) {{ '<p>x y z</p>' }}</script><!-- <p>old words</p> --><article>{ARTICLE}<div class=\"ad\">Buy boats</div></article",
        4: None, 5: "", 6: "<nav>Only a menu</nav>", 7: "plain words &lt;b&gt;", 8: "<p>" + "word " * 100_000,
    }
    expected = {1: TEXT, 2: TEXT, 3: TEXT, 4: "", 5: "", 6: "", 7: "plain words <b>", 8: ("word " * 100_000).strip()}
    frame = spark.createDataFrame([(i, None, html, "x", None) for i, html in pages.items()] + [(1, "u", pages[1], None, None)], SCHEMA)
    rows = html_text.extract_text(frame, html_text.tag_costs(frame)).collect()
    assert len(rows) == 9
    for r in rows:
        assert (r.text, r.n_chars) == (expected[r.page_id], len(expected[r.page_id])), r.page_id


def test_short_text_around_elements_inside_an_article(spark):
    # Made-up pages; most have adverts, scripts and styles only outside their article.
    page = "<html><head><style>p{{}}</style><script>track()</script></head><body><div class='ad'>Buy boats now</div><article>{}</article><footer>F</footer>"
    inside = ["<div class='ad'>Buy boats</div>", "<script>track()</script>", "<style>p{}</style>", "<div>Two metres.</div>"]
    pages = [page.format(f"<h1>High water {i}</h1><p>{'The river rose. ' * 30}</p>") for i in range(200)]
    long = "The river rose again and again. " * 20
    odd = [page.format(f"<h1>High water</h1><p>A short lead.</p>{x}<p>{long}</p>{x}<p>A short end.</p>") for x in inside]
    frame = spark.createDataFrame([(i, None, html, None, None) for i, html in enumerate(odd + pages)], SCHEMA)
    texts = {r.page_id: r.text for r in html_text.extract_text(frame, html_text.tag_costs(frame)).collect()}
    for i, kept in enumerate(["", "", "", "Two metres. "]):
        assert texts[i] == f"High water A short lead. {kept}{long}{kept}A short end.", inside[i]


def test_names_that_are_about_something_keep_their_text():
    kept = ['<h2 id="related-work">', '<section id="search-for-a-cause">', '<table class="social-history">', "<p title=it's>", '<h2 id=search>', '<p data-id="ad">']
    left_out = ['<div class="post ad-slot">', "<section id=comments-area>", '<ul class="related-posts">', "<div role='navigation'>", '<div class="side-bar left">', '<div id="ad_2">']
    for tag in kept + left_out:
        name = tag[1:].split()[0]
        page = f"<article><p>One two three.</p>{tag}Four five.</{name}><p>Six seven.</p></article>"
        assert html_text.main_text(page, {}) == "One two three. " + ("Four five. " if tag in kept else "") + "Six seven.", tag


def test_the_scan_leaves_out_what_has_no_telling_name():
    # Made-up page: link lists without names stand before and after the article.
    links = "<ul>" + "<li><a href=/x>Go</a></li>" * 30 + "</ul>"
    page = f"<body>{links}<article><h1>High water</h1><p>{'The river rose. ' * 20}</p></article>{links}</body>"
    costs = {"li": 1.0, "/li": 1.0, "a": 0.5, "/a": 0.5}
    assert html_text.main_text(page, costs) == "High water " + ("The river rose. " * 20).strip()
    assert html_text.main_text(page, dict.fromkeys(costs, 0.0)).startswith("Go Go")


def test_time_grows_in_proportion_to_broken_pages():
    for broken in ("<div class='ad'>x", "<a b='", '<a href="x', "<p title=it's ", "<!-- ", "<script>", "<div><", "</p>"):
        times = []
        for n in (20_000, 80_000):
            start = time.process_time()
            html_text.main_text(broken * n, {})
            times.append(time.process_time() - start)
        assert times[1] < 10 * times[0] + 0.5, broken


def test_sample_pages(spark, small_dir):
    source = {r.page_id: r.html for r in read_table(spark, small_dir, "pages").collect()}
    rows = html_text.page_texts(spark, small_dir).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", source[r.page_id], re.S)[1]
        article = re.sub(r"</?b>", "", article)
        assert r.text == " ".join(unescape(re.sub(r"<[^>]*>", " ", article)).split())


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert html_text.extract_text(frame, html_text.tag_costs(frame)).count() == 0
