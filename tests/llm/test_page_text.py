"""Main text of made-up pages: site templates, side parts, copies and broken markup."""

import pytest

from clickstat.llm import page_text

SITE = "<div class=x1><a href=/>Start</a> <a href=/all>All of it</a></div>"


def page(number, body):
    return f"<html><head><title>Page {number}</title><script>if (a<b) x='</p>'</script></head><body>{SITE}<div>{body}</div><div>Made by us</div></body></html>"


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, f"http://One.example:80/{i}", page(i, f"<p>Story {i} told &amp; told</p>"), "t") for i in range(8)]
    # Copies of one page without an article element are one page, so nothing of it is a template.
    rows += [(100 + i, f"https://two.example/{i}", page("same", "<p>A text with many copies that stands on one host only</p>"), "t") for i in range(20)]
    # A paragraph shared by all articles of a host stays.
    rows += [(200 + i, "http://me@three.example", page(i, f"<article><header><h1>Title {i}</h1></header><p>Shared notice<p>Own {i}</article>"), "t") for i in range(8)]
    rows += [(300, None, None, "t"), (301, "", "", None), (302, "no address", "plain &lt;b&gt; text\n with  lines", "t"), (302, None, "<p", "t")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, codes string")
    found = page_text.with_main_text(pages, "url", "html")
    assert found.columns == ["page_id", "url", "html", "codes", "main_text"] and found.count() == len(rows)
    assert page_text.with_main_text(pages.where("false"), "url", "html", "codes").count() == 0
    return {(r.page_id, r.html): r.main_text for r in found.collect()}


def test_what_a_site_repeats_goes(texts):
    by_id = {key[0]: text for key, text in texts.items()}
    assert [by_id[i] for i in range(8)] == [f"Story {i} told & told" for i in range(8)]
    assert by_id[100] == "Start All of it\nA text with many copies that stands on one host only\nMade by us"
    assert [by_id[200 + i] for i in range(8)] == [f"Title {i}\nShared notice\nOwn {i}" for i in range(8)]


def test_empty_and_plain_pages(texts):
    assert texts[300, None] == texts[301, ""] == ""
    assert texts[302, "plain &lt;b&gt; text\n with  lines"] == "plain <b> text with lines"
    assert texts[302, "<p"] == "<p"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<body class='no-sidebar'><div class='has-menu main'>kept</div><div class='site-footer'>gone</div>", "kept"),
        ("<form><article>all <b>bold<p>two</b> words</article><input></form><aside>gone</aside>", "all bold\ntwo words"),
        ("<article>story<article class=comment>reader</article><footer>by</footer></article>", "story"),
        ("<nav><ul><li>a<li>b</ul></nav><p>x<br>y&nbsp;&#10;z<!-- <p>no --><p>q", "x y z\nq"),
        ("<ul><li>one<li>two<ul><li>in</ul><li>three</ul>", "one\ntwo\nin\nthree"),
        ("<style>p{}</style><p title='a>b'>t</p></div></p><script>never ended", "t"),
        ("<div>" * 5000 + "deep", "deep"),
        ("a < b and <3", "a < b and <3"),
    ],
)
def test_markup(html, text):
    assert page_text.Page(html).text(frozenset()) == text
