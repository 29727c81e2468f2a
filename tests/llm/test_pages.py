import pytest

from tallyho.llm.html_text import main_text, page_texts
from tallyho.llm.url_blocks import url_verdicts

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, a lot of them, really many.</div>
{body}<aside>More to read</aside><div id="comments"><p>First! What a long comment this is, longer than the article.</p></div>
<form>Search <input></form><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Sun &amp; rain</h1><p><b>One\n  two.<br><p>Three</p></article>", "Sun & rain\nOne two.\nThree"),
    ("<article><header><h1>Title</h1></header><section><p>a</p><p>b</p></section><p>c</p></article>", "Title\na\nb\nc"),
    ("<div><div><p>A first long paragraph of text.</p><p>And a second one.</p></div></div>",
     "A first long paragraph of text.\nAnd a second one."),
    ("<article><ul><li>x<li>y</ul><pre> z </pre><!-- no --></article>", "x\ny\nz"),
    ("<article></article>", ""),
    ("<div class='layout with-sidebar'><article><p>One.</p><p>Two.</p></article><div class=sidebar>Ads</div></div>", "One.\nTwo."),
    ("<div class='layout with-sidebar'><div><p>A first paragraph, longer than any notice.</p><p>A second one.</p></div>"
     "<div class=sidebar>Ads</div></div>", "A first paragraph, longer than any notice.\nA second one."),
    ("<form action=/><div><h1>Title</h1><p>A long first paragraph.</p><p>A second one.</p></div><input></form>",
     "Title\nA long first paragraph.\nA second one."),
    ("<article><p class='market share'>Its share rose.</p><p class=ad>Buy!</p><p>Then it fell.</p></article>",
     "Its share rose.\nThen it fell."),
    ("<main><h1>Title</h1><article><p>Some text.</p><ul><li><a href=/s>A source</a></ul></article>"
     "<ul><li><a href=/1>Another story</a><li><a href=/2>One more story</a></ul></main>", "Title\nSome text.\nA source"),
    ("<article><p>Text.</p><article class='comment odd'><p>A reader's view.</p></article></article>", "Text."),
    ("<article><p>Text.</p><div class=related><article><h1>Other</h1></article></div></article>", "Text."),
])
def test_main_text(body, text):
    assert main_text(PAGE.format(body=body)) == text


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", None, "t"), (2, None, "", "t"), (3, "u", "plain <b>text", "t"), (3, "u", "<p" * 9 + "</div>" * 500, "t")],
        "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text) for r in page_texts(pages).collect())[:2] == [(1, ""), (2, "")]
    assert "plain text" in [r.text for r in page_texts(pages).collect()]
    assert page_texts(pages.limit(0)).count() == 0


def test_deep_nesting():
    assert main_text("<div>" * 20_000 + "x") == "x"


RULES = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/"), ("block", "net", "/es/")]


def test_rules_and_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'.format
    rows = [
        (1, "https://WWW.Bad.com/en/x?q", None), (2, "http://m.bad.com/en/", None), (3, "http://notbad.com/en/", None),
        (4, "http://bad.com", None), (5, None, None), (6, "no scheme", "x"), (7, "http://a.net/es/1", None),
        (8, "http://b.org/1", canonical("http://a.net/es/1/")), (9, "http://c.org/1#top", '<meta http-equiv="refresh" content="0; url=http://b.org/1">'),
        (10, "http://d.org/1", canonical("http://a.net/es/2")), (11, "http://a.net/es/2", canonical("http://e.com/")),
        (12, "http://f.org/", None), (13, "https://b.org/1?utm=1", None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(pages, RULES).collect()}
    assert got == {
        1: ("www.bad.com", "/en/x", "www.bad.com/en/", "allow"), 2: ("m.bad.com", "/en/", "bad.com/en/", "block"),
        3: ("notbad.com", "/en/", "com/", "allow"), 4: ("bad.com", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("a.net", "/es/1", "net/es/", "block"), 8: ("b.org", "/1", None, "block"),
        9: ("c.org", "/1", None, "block"), 10: ("d.org", "/1", None, "block"), 11: ("a.net", "/es/2", "net/es/", "block"),
        12: ("f.org", "/", None, "allow"), 13: ("b.org", "/1", None, "block")}
    assert url_verdicts(pages.limit(0), RULES).count() == 0


def test_links_resolve_and_query_strings_stay_apart(spark):
    canonical = '<link rel=canonical href="{}">'.format
    rows = [
        (1, "http://a.org/view?t=1", canonical("http://x.net/es/unseen")), (2, "http://a.org/view?t=2", None),
        (3, "https://a.org/view?utm_source=x&t=1#top", None), (4, "http://b.org/dir/page", canonical("../bad?a=1&amp;b=2")),
        (5, "http://b.org/bad?a=1&b=2", canonical("//y.net/es/")), (6, "http://b.org/bad?a=1", None),
        (7, "http://c.org/d/e", canonical("f")), (8, "http://c.org/d/f", canonical("http://x.net/es/unseen")),
        (9, "http://c.org/f", canonical("mailto:x")), (10, "http://d.org/p", canonical("?q=1")),
        (11, "http://d.org/p?q=1", canonical("http://x.net/es/other")), (12, "http://e.org/", canonical("http://fine.com/")),
        (12, "http://e.org/", canonical("http://fine.com/"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_verdicts(pages, RULES).collect()
    assert len(got) == len(rows)
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 3, 4, 5, 7, 8, 10, 11}
