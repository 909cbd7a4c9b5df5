"""Main texts of made-up pages."""

from __future__ import annotations

import time

import pytest

from quayside.llm.main_text import main_text, read_page


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain  &amp; text", "plain & text"), ("<p>a<p>b</p>c", "a\nb\nc"),
    ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div>"
     "<article><h1>One &eacute;</h1><p><b>Two\n  three<br><p>fo<i>ur</i></p><aside>x</aside><div id=comments><p>me too</div>"
     "<SCRIPT>var t='</p>';</SCRIPT><p>five &lt;b&gt;</article><footer>&copy;</footer></body></html>",
     "One é\nTwo three\nfour\nfive <b>"),
    ("<header>site</header><main><header><h1>Title</h1></header><ul><li>a<li>b<ul><li>c</ul></ul></main><!-- <p>no", "Title\na\nb\nc"),
    ("<table><tr><td>a<td>b<tr><td>c</table><form>q</form><p hidden>h</p><p style='display: none'>i</p>1 < 2", "a\nb\nc\n1 < 2"),
    ("<body class='no-sidebar with-ads'><div class='has-sidebar'><p title='a > b'>kept</p></div></body>", "kept"),
    ("<article><p>open <script>never closed", "open"),
    ("<form><nav><a>menu</a></nav><div class='left-sidebar-layout'><p>A long story here.</p><div class=sidebar>news</div></div></form>",
     "A long story here."),
    ("<div class='elementor-widget top'><h1>Title</h1></div><div class=elementor-widget><p>The text of the page.</div><footer>end</footer>",
     "Title\nThe text of the page."),
    ("<p>One <span class=share>send</span>two.</p>", "One two."),
    ("<p>Short.</p><div id=comments>A remark that is much longer than the text.</div>", "Short."),
    ("<div><p>The main text stands in a plain branch.</div><article>teaser one</article><article>teaser two</article>",
     "The main text stands in a plain branch."),
    ("""<p class="a"">Hello</p><p title='b>there</p><p>you""", "Hello\nthere\nyou"),
    ("<p>The text of it.</p><p class=disclaimer>No advice.</p><section id=discussion><p>I disagree.</section>", "The text of it."),
    ("<p>One</p><a href='x", "One"),
])
def test_pages(page, text):
    assert read_page(page)[0] == text


@pytest.mark.parametrize("part, after", [("<a ", ""), ("<div>", "x"), ("</p></b>", "x"), ("<a b='", ">x"), ("<b>", "x"), ("<! ", ""), ("<ul><li>", "x"),
                                         ("<p =" + " " * 50, "><p>x"), ("&", "x"), ("<!--", ""), ("<b><h2></b>", "x")])
def test_broken_pages_take_seconds(part, after):
    """A million characters of one made-up fault."""
    began = time.process_time()
    text, _ = read_page("<p>start</p>" + part * (1_000_000 // len(part)) + after)
    assert text.startswith("start") and text.endswith(after[-1:]) and time.process_time() - began < 30


def test_plain_notices_that_a_site_repeats_go(spark):
    """Notices stand at changing places among the article's own paragraphs; some headings recur on a few pages."""
    own = lambda k: [f"Story {k}", f"Text {k}", *(["Summary"] if k % 10 == 0 else []), f"More {k}"]
    page = lambda k: "<article><h1>{}</h1>{}</article>".format(own(k)[0], "".join(
        f"<p>{x}" for x in [*own(k)[1:1 + k % 2], "All opinions are our own.", *own(k)[1 + k % 2:]]))
    pages = spark.createDataFrame([(k, "http://site.example/", page(k)) for k in range(40)], "page_id long, url string, html string")
    assert {r.page_id: r.text.split("\n") for r in main_text(pages).collect()} == {k: own(k) for k in range(40)}


def test_branches_that_repeat_across_a_site_go(spark):
    page = lambda k: (f"<body><div class=x1><p>Welcome to our site</div><div class=post><h2>Story {k}</h2><p>Text {k} of it.</div>"
                      f"<div class=x2>All rights {k % 2}</div></body>")
    rows = [(k, f"https://Site.example/{k}", page(k), "x") for k in range(40)]
    copies = [(100 + k, "http://copies.example/", "<div class=post><p>The same story</div>", "x") for k in range(20)]
    odd = [(200, None, None, "x"), (201, "no host", "", "x"), (202, None, "<div><p>alone</div>", "x"), rows[0]]
    pages = spark.createDataFrame(rows + copies + odd, "page_id long, url string, html string, text string")
    got = main_text(pages).collect()
    assert len(got) == len(rows + copies + odd)
    for r in got:
        expected = (f"Story {r.page_id}\nText {r.page_id} of it." if r.page_id < 100 else
                    "The same story" if r.page_id < 200 else "alone" if r.page_id == 202 else "")
        assert r.text == expected
    assert main_text(pages.limit(0)).collect() == []


def test_pages_are_taken_apart_once_for_the_tree_and_once_for_their_text(spark):
    pages = spark.createDataFrame([(k, "http://site.example/", f"<p>Text {k}") for k in range(3)], "page_id long, url string, html string")
    texts = main_text(pages)
    # What the tree tells of the site is there already, so the plan reads pages for their text alone.
    assert texts._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(r.text for r in texts.collect()) == ["Text 0", "Text 1", "Text 2"]
