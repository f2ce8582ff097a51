"""Main texts of small pages made up here: awkward tags, topic words, deep nesting, odd rows."""

import time

import pytest

from starmart.llm import html_text

FIRST = "The committee met on Monday, and it agreed to the plan. Members said that work would start soon, in spring."
LAST = "Nobody objected, though some had doubts. A second meeting will follow in March, the chair said."


def page(inside):
    return (f"<html><body><nav><a href='/'>Home</a></nav><article><p>{FIRST}</p>{inside}<p>{LAST}</p></article>"
            "<footer>Contact us</footer></body></html>")


@pytest.mark.parametrize("inside,text", [
    ('<div class="a"">A stray quote ends no text.</div>', "A stray quote ends no text."),
    ("<div title=it's>Nor does an apostrophe.</div>", "Nor does an apostrophe."),
    ('<p title="a > b" class = \'x\'>Signs in quotes are no end.</p>', "Signs in quotes are no end."),
    ('<h2 id="search">Search</h2>', "Search"),
    ('<h2 class="share">Share</h2>', "Share"),
    ('<section id="login"><p>Logging in is easy, they said, once you know how.</p></section>',
     "Logging in is easy, they said, once you know how."),
    ('<section class="market share"><p>Its market share rose to ten per cent, the firm said, after a slow year.</p></section>',
     "Its market share rose to ten per cent, the firm said, after a slow year."),
    ('<div class="share"><a>Facebook</a> <a>Mail</a></div>', None),
    ('<div class="comments"><p>Great read, thank you. I liked every word of it, honestly.</p></div>', None),
    ('<div class="cookie-notice"><p>We use cookies, as everybody does. Accept them, please.</p></div>', None)])
def test_article_is_whole_and_alone(inside, text):
    assert html_text.main_text(page(inside)) == "\n".join([FIRST, *([text] if text else []), LAST])


@pytest.mark.parametrize("tag", ["div", "ul", "b", "center", "p", "li", "div class=ad", "form"])
def test_thousands_of_open_elements_take_no_longer_than_flat_ones(tag):
    start = time.process_time()
    text = html_text.main_text(f"<article><p>{FIRST}</p>" + f"<{tag}>" * 20_000)
    assert text == FIRST and time.process_time() - start < 3


def test_rows_keep_their_columns_and_odd_pages_are_empty(spark):
    rows = [(1, page(""), "old", 5), (1, page(""), "old", 5), (2, None, None, None), (None, "", "x", 0), (4, "<p>  ", "x", 0),
            (5, f"<article><p>{'Long, but whole. ' * 20_000}</p></article>", "x", 0)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string, n_chars long")
    got = html_text.extract(pages).collect()
    assert [tuple(r) for r in got[:5]] == [(1, f"{FIRST}\n{LAST}", len(FIRST) + len(LAST) + 1)] * 2 + [(2, "", 0), (None, "", 0), (4, "", 0)]
    assert got[5].text == ("Long, but whole. " * 20_000).strip()
    assert html_text.extract(pages.limit(0)).collect() == []
    assert html_text.extract(pages.withColumnRenamed("text", "Text")).columns == ["page_id", "text", "n_chars"]
