"""Main text of made-up web pages whose articles are known."""

from __future__ import annotations

import random
import time

import pytest

from presswork.llm.html_blocks import read_page
from presswork.llm.main_text import extract_main_text, node_importance

SCHEMA = "page_id long, url string, html string, text string, host string"


def _texts(spark, rows, **settings):
    df = spark.createDataFrame([(i, *r, "own", "own") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = extract_main_text(df, **settings)
    assert got.columns == ["page_id", "url", "text", "host", "_text"]
    return {r.page_id: r["_text"] for r in got.collect()}


def _blocks(source):
    return [text for _, text in read_page(source).blocks]


def _site(host, number, rnd):
    """Pages whose menu, notice and advert have names that say nothing, with their articles."""
    adverts = ["Buy one now", "Sale ends today", "Our best price"]
    for i in range(number):
        paragraphs = [" ".join(rnd.choices("abcdefghijklmnop", k=12)) for _ in range(rnd.randint(1, 5))]
        body = "".join(f"<p>{p}" for p in paragraphs)
        page = (
            f"<html><body><div class='x{i}'><ul><li>Home</li><li>News</li></ul></div><div class=q>{rnd.choice(adverts)}</div>"
            f"<div class=z><h2>Summary</h2>{body}<div class=k><span>Read</span> on</div></div><div>All rights kept</div></body></html>"
        )
        yield (f"https://www.{host}/{i}", page), "\n\n".join(["Summary", *paragraphs])


def test_what_repeats_on_a_site_is_cut_out(spark):
    rnd = random.Random(1)
    pages, wanted = zip(*_site("news.example.com", 40, rnd))
    assert _texts(spark, pages) == dict(enumerate(wanted))
    # Too few pages of one site tell nothing, unless others look the same.
    few, wanted = zip(*(page for n in range(20) for page in _site(f"s{n}.example.com", 2, rnd)))
    assert _texts(spark, few) == dict(enumerate(wanted))
    alone = _texts(spark, few[:1])[0]
    assert alone.startswith("Home\n\nNews\n\n") and alone.endswith("All rights kept")


def test_copies_of_one_article_do_not_remove_it(spark):
    (page, wanted), = _site("copies.example.com", 1, random.Random(2))
    source = page[1].replace("<div class=z>", "<article>")
    assert all(wanted in text for text in _texts(spark, [(page[0], source)] * 30).values())


@pytest.mark.parametrize("source, blocks", [
    ("<p>a &amp; b&nbsp;c<br>d\n e<p>x<b>y</b>z", ["a & b c d e", "xyz"]),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>Text</article><footer>End", ["Title", "Text"]),
    ('<script>var t="</p><p>no";</script><style>p{}</style><title>no</title><p>yes</p><!-- <p>no -->', ["yes"]),
    ('<div class="post-comments"><p>First!</p></div><div id="sidebar">x</div><div class="has-sidebar"><p>yes</div>', ["yes"]),
    ('<form><p>Name</p></form><div role="navigation">x</div><div class="cookieNotice">x</div>yes', ["yes"]),
    ("<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>a<td>b<tr><td>c</table>", ["one", "two", "three", "a", "b", "c"]),
    ("</div></p>text</b> 1 < 2 <", ["text 1 < 2 <"]),
    ("<p title='a > b' class=x>in<p title=\"open>out", ["in", "out"]),
    ("<p>cut off &am", ["cut off &am"]),
    ("<script>never closed <p>x", []),
    ("", []),
])
def test_blocks_of_odd_markup(source, blocks):
    assert _blocks(source) == blocks


@pytest.mark.parametrize("source, length", [
    ("<div>" * 100_000 + "deep", 4),
    ("<p>word" * 200_000, 800_000),
    ("<a" * 100_000, 200_000),
    ("<a" * 100_000 + ">", 0),
    ("<script>" + "</script" * 100_000, 0),
    ("<!-- x " * 100_000 + ">", 0),
    ("<p title=\"it's>x" * 50_000, None),
], ids=range(7))
def test_very_long_pages_are_read_whole_in_linear_time(source, length):
    start = time.process_time()
    for everything in (False, True):
        found = sum(len(text) for _, text in read_page(source, everything=everything).blocks)
        assert length is None or found == length
    assert time.process_time() - start < 30


def test_pages_without_text_or_host(spark):
    rows = [(None, "<p>a"), ("not a url", "<p>b"), ("http://h.example", None), ("http://h.example", ""), ("HTTP://H.example:80/?a", "<nav>x")]
    assert _texts(spark, rows) == {0: "a", 1: "b", 2: "", 3: "", 4: ""}
    assert _texts(spark, []) == {}


def test_importance_is_the_entropy_of_what_a_node_holds(spark, tmp_path):
    pages = spark.createDataFrame([("h", f"<div>same</div><p>{i}</p>") for i in range(4)], "host string, html string")
    got = {r.importance for r in node_importance(pages, str(tmp_path)).where("host = 'h'").collect()}
    assert got == {0.0, 1.0}
