"""Main texts of pages that are made up for these tests."""

from __future__ import annotations

import pytest

from plancast.llm import pages

ARTICLE = """<h1>A title &amp; more</h1><p>First <b>para</b>graph of
  the   text, with a <a href="/x">link</a>.<p>Second one:<ul><li>one item<li>and another</ul>
  <div class="ad-slot">Buy this now, it is very cheap and very good for you</div><p>x &lt; y &copy; caf&eacute;<br>end.</p><p>Short.</p>"""
TEXT = "A title & more\n\nFirst paragraph of the text, with a link.\n\nSecond one:\n\none item\n\nand another\n\nx < y © café end.\n\nShort."
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>if (a<b) "</p>";</script></head><body class="has-sidebar">
<header><h2>Site name</h2><p>The news of the day from all over the world and beyond</p></header>
<nav class="main-menu"><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and all others</div><!-- <p>hidden</p> -->
%s
<section id="comments"><h3>Comments</h3><p>I liked this text a lot, it has many words and is long enough to be one</p></section>
<aside><p>Other texts that you may like to read after this one</p></aside><form><label>Your name</label><button>Send</button></form>
<footer>&copy; 2020 All rights reserved by the owners of this page</footer></body></html>"""


@pytest.fixture(scope="module")
def crawl(spark):
    rows = [(1, AROUND % f"<article>{ARTICLE}</article>"), (2, AROUND % f'<div class="post">{ARTICLE}</div>'), (3, None), (4, ""), (5, "just words < and & signs")]
    rows += [(6, "<p>never ends <a href='"), (7, AROUND % ""), (8, "<article><p>" + "long text. " * 200_000), (9, "<div>" * 50_000 + "deep" + "<!--" * 50_000), (10, None)]
    return spark.createDataFrame([(i, f"http://e/{i}", page, "x") for i, page in rows], "page_id long, url string, html string, text string").repartition(3)


def test_articles_are_found_with_and_without_their_mark(crawl):
    for weights in (pages.learn_weights(crawl), pages.Weights({})):
        found = {r.page_id: r for r in pages.extract_text(crawl, weights).collect()}
        assert found[1].text == found[2].text == TEXT and found[1].n_chars == len(TEXT) and found[1].url == "http://e/1"
        assert [found[i].text for i in (3, 4, 5, 7, 9, 10)] == ["", "", "just words < and & signs", "", "deep", ""]
        assert found[6].text.startswith("never ends") and found[8].n_chars == 11 * 200_000 - 1


def test_no_pages(crawl):
    assert pages.learn_weights(crawl.limit(0)).counts == {} and pages.extract_text(crawl.limit(0), pages.Weights({})).count() == 0


def test_scan_equals_all_stretches():
    weights = pages.Weights({})
    page = "<p>a b c</p><div><div>d</div></div><p>e f</p><table><tr><td>g</table><p>h i j k l m</p>"
    blocks = pages.blocks_of(page)
    cost = [sum(weights.tag(t) for t, _ in b[0]) for b in blocks]
    gain = [weights.word("unmarked") * len(b[1].split()) for b in blocks]
    best = max(((sum(gain[i:j]) - sum(cost[i + 1 : j]), i, j) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1)))
    assert pages.main_text(page, weights) == "\n\n".join(b[1] for b in blocks[best[1] : best[2]])
