"""Articles of pages made up for the test, with their surroundings."""

from __future__ import annotations

import time

import pytest

from logstats.llm.html_text import add_main_text, main_text

STORY = "The river rose in the night, and by morning the lower fields, the road and the mill stood under water."
MORE = "Nobody was hurt, said the mayor, but the bridge will stay closed until the engineers have seen it."

PAGES = [
    (f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class=content><h1>Flood</h1><p>{STORY}</p>"
     f"<p>{MORE}</div><div class='side-bar sidebar'><p>{STORY}</div><footer>&copy; 2020</footer>", f"Flood {STORY} {MORE}"),
    (f"<body><div id=page><h1>Flood &amp; <i>fi</i>re</h1><div><p>{STORY}<br>End.</p><section><p>{MORE}</p></section></div>"
     f"<section id='comments'><article><p>{STORY * 3}</p></article></section></div>", f"Flood & fire {STORY} End. {MORE}"),
    (f"<article><p><b>{STORY}<p>{MORE}</p><ul><li>one<li>two</ul><form><input value='<p>x</p>'>Send</form></article>"
     "<script>var t='<p>no</p>'</script><!-- <p>no</p> -->", f"{STORY} {MORE} one two"),
    (f"<table><tr><td><a href=x>{STORY}</a></td></tr></table><table><tr><td>{STORY}\n\t&nbsp; {MORE}</td></tr></table>",
     f"{STORY} {MORE}"),
    (f'<div class="cookie-notice">We use cookies, all of them.</div><main><div hidden>secret</div><p>{STORY}</p></main>', STORY),
    ("<p>a &lt; b</p>", "a < b"), ("", ""), ("<div><nav>menu</nav></div>", ""), ("plain text, no tags", "plain text, no tags"),
    (f"<p>{STORY}</p><p unclosed", f"{STORY} <p unclosed"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_article_only(html, text):
    assert main_text(html) == text


def test_long_and_broken_pages_take_little_time():
    assert main_text("<a \"' " * 20_000 + "<p>x") != ""
    assert main_text("<div>" * 3_000 + STORY) == STORY
    assert main_text("<p>" + "word " * 300_000).count("word") == 300_000


def test_tables(spark):
    rows = [(1, PAGES[0][0], "old"), (1, PAGES[0][0], "old"), (None, None, None)]
    got = add_main_text(spark.createDataFrame(rows, "page_id bigint, html string, TEXT string"))
    assert got.columns == ["page_id", "html", "text", "n_chars"]
    assert sorted(r.n_chars for r in got.collect()) == [0, len(PAGES[0][1]), len(PAGES[0][1])]
    assert add_main_text(got.limit(0)).count() == 0


def test_deeply_nested_pages():
    article = "<p>" + "A sentence of the article, which goes on. " * 5 + "</p>"
    for opened in ("<div>", "<b>", "<ul><li>", "<a href=x><div>"):
        began = time.monotonic()
        text = main_text("<body><nav>menu</nav>" + (opened + "x ") * 40_000 + article + "</div>" * 10 + "<footer>end</footer>")
        assert "A sentence of the article" in text or "<a" in opened
        assert time.monotonic() - began < 20
    assert main_text("<div>" * 300 + article + "</div>" * 300 + "<footer>end</footer>") == main_text(article)
