"""Web pages: text extraction, archives and URL filter. All pages are made up for the tests."""

import hashlib

import pytest

from clinrisk.llm import wrappers
from clinrisk.llm.extraction import extract_text, infer_wrappers, main_text
from clinrisk.llm.url_filter import filter_urls
from clinrisk.llm.warc import read_warc, warc_files, write_warc

PAGES = "page_id long, url string, html string, text string, host string"


def page(body, title="T"):
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var a='</p><article>x</article>';</script></head>"
            f"<body class='has-sidebar'><header>Site</header><nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
            f"<div class='cookie-notice'>We use cookies</div><aside>More</aside>{body}<form><p>Search</p></form>"
            "<section id=comments><p>First!</p></section><footer>&copy; us</footer></body></html>")


def test_main_text():
    body = "<article><header><h1>Big &amp; small</h1></header><p>One\n <b>two</b>three<br>four<p>Five&nbsp;six<div class=ad>Buy</div></article>"
    assert main_text(page(body), set()) == "Big & small One twothree four Five six"
    assert main_text(page("<div><p>No article</p><p>here</div>"), set()) == "No article here"
    assert main_text("<article><p>cut off <b>in the mid", set()) == "cut off in the mid"
    assert main_text("a < b and </p> <!-- c", set()) == "a < b and"
    assert main_text("", set()) == ""


def test_deep_nesting_keeps_the_article_open():
    deep = "<div>" * 60 + "deep<nav>menu</nav>" + "</div>" * 60
    assert main_text(f"<div><article><p>one</p>{deep}<p>two</p></article></div><p>outside</p>", set()) == "one deep two"
    assert main_text("<div>" * 60 + "<article><p>in</p></article><p>out</p>", set()) == "in"


def test_wrappers_find_template_text(table):
    rows = [(i, "http://News.example/x?y", page(f"<article><h1>Title {i}</h1><p>Text {i}</p><p>more {i}</p><h4>Thanks for reading</h4></article>"), "old", "old")
            for i in range(6)]
    rows += [(10, None, page("<main><p>alone</p></main>"), "", ""), (11, "http://b.example", None, "", ""), (12, "no scheme", "", "", "")]
    got = extract_text(table(rows, PAGES))
    assert got.columns == ["page_id", "url", "host", "text"]
    assert {r.page_id: r.text for r in got.collect()} == {
        **{i: f"Title {i} Text {i} more {i} Thanks for reading" for i in range(6)}, 10: "alone", 11: "", 12: ""}
    wrapper = infer_wrappers(table(rows, PAGES)).where("host = 'news.example'").first()
    assert wrapper.pages == 6 and "<article><h1>#</>(<p>#</>)+<h4>#</></>" in wrapper.wrapper
    assert extract_text(table([], PAGES)).count() == 0


def test_hand_marked_pages(table):
    """What a reader would call the article, marked by hand with *: fixed headings stay, template text around it goes."""
    recipe = "<article><h1>*Cake {i}*</h1><h2>*Ingredients*</h2><ul><li>*flour {i}*<li>*eggs*</ul><section class='social-policy'>*Share it {i}*</section><div id=search-results>*Found {i}*</div><div class='ad-box'>Buy</div></article>"
    post = "<div class=post><p>*First {i}*</p><h3>*Notes*</h3><p>*Second {i}*</p>{more}<p>Subscribe now and save</p></div><div><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></div>"
    rows, expected = [], {}
    for host, body in (("recipes.example", recipe), ("posts.example", post)):
        for i in range(7):
            html = body.replace("{more}", "<blockquote>*Quote*</blockquote><p>*Third {i}*</p>" if i % 3 == 0 else "").replace("{i}", str(i))
            expected[len(rows)] = " ".join(html.split("*")[1::2])
            rows.append((len(rows), f"http://{host}/{i}", page(html.replace("*", "")), "", ""))
    # the same page over and over is no template
    rows += [(100 + i, "http://copies.example/", page("<div><p>Only this</p></div>"), "", "") for i in range(9)]
    expected |= {100 + i: "Only this" for i in range(9)}
    assert {r.page_id: r.text for r in extract_text(table(rows, PAGES).repartition(5)).collect()} == expected


def test_alignment_by_hand():
    def of(*words, own=0):
        """A page of elements, each with a text; the one after = is the same on every page."""
        return wrappers.of_page([((w.strip("="),), (k,), len(w) if "=" in w else 100 * own + k, 1, 0) for k, w in enumerate(words)])

    assert wrappers.write(wrappers.align(of("=h", "p", "p", "f"), of("=h", "p", "x", "f", own=1))) == "<h>=</>(<p>#</>)+(<x>#</>)?<f>#</>"
    assert wrappers.write(wrappers.align(of("h", "p"), of("h", own=1))) == "<h>#</>(<p>#</>)?"
    group = wrappers.align(of("h", "p", "h", "p", "h", "p"), of("h", "p", "h", "p", own=1))
    assert wrappers.write(group) == "(<h>#</><p>#</>)+"
    ends = wrappers.align(of("p", "q", "p", "==p"), of("p", "q", "p", "b", "p", "==p", own=1))
    assert wrappers.write(ends) == "<p>#</><q>#</>(<p>#</>)?(<b>#</>)?(<p>=</>)+" and ends[-1].parts[0].texts == {3}
    wide = of(*[f"t{k}" for k in range(100)])
    assert len(wide) == 1 and wide[0].repeated and len(wide[0].parts) == 100


@pytest.mark.parametrize("split", [16 << 20, 300, 37])
def test_archives_round_trip(spark, table, split, tmp_path):
    big = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000))
    rows = [(3, "http://a/\r\nX: y", "é" * 80, "", ""), (1, None, "é" * 80, "", ""), (2, "http://b", "short", "", ""), (4, "http://c", "short", "", ""),
            (5, "http://d", None, "", ""), (6, "http://e", big, "", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 9, "", "")]
    folder = f"{tmp_path}/archive"
    files = write_warc(table(rows, PAGES), folder)
    got = {r.record_id: r for r in read_warc(files, split).collect()}
    assert len(got) == len(rows) == read_warc(warc_files(spark, folder), split).count()
    for i, _, html, _, _ in rows:
        r = got[f"<urn:page:{i}>"]
        assert r.payload_digest == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()
        if i == 3:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", "<urn:page:1>", b"")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, (html or "").encode())


def test_empty_archive(spark, table, tmp_path):
    assert read_warc(write_warc(table([], PAGES), f"{tmp_path}/archive")).count() == 0


def test_url_rules_and_trees(table):
    schema = "page_id long, url string, verdict string, features int"
    known = [(f"http://good{i}.org/story/{i}", 0) for i in range(40)] + [(f"http://x{i}{i}.biz/?a={i}&b=1&c=2&d=3", 1) for i in range(40)]
    known += [(None, 1), ("http://good1.org/story/1", None)]
    labelled = table(known, "url string, blocked int")
    urls = table([(1, "HTTP://WWW.Example.com/en/a?b", "", 0), (2, "http://a.example.com/en/", "", 0), (3, "http://notexample.com/en/", "", 0),
                  (4, "http://x99.biz/?a=5&b=1&c=2&d=3", "", 0), (5, "http://good77.org/story/7", "", 0), (6, None, "", 0), (7, "no", "", 0),
                  (8, "http://example.com", "", 0)], schema)
    got = filter_urls(urls, labelled, ["com/", "www.example.com/en/"], ["example.com/en/"])
    assert got.columns == ["page_id", "url", "features", "host", "path", "rule", "verdict"]
    rows = {r.page_id: tuple(r)[3:] for r in got.collect()}
    assert rows[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert rows[2] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert rows[3] == ("notexample.com", "/en/", "com/", "allow")
    assert rows[4][2:] == (None, "block") and rows[5][2:] == (None, "allow")
    assert rows[6][:3] == rows[7][:3] == ("", "", None) and rows[8][:3] == ("example.com", "", None)
    none = filter_urls(urls, labelled.where("false"), [], ["com/"]).where("page_id = 5").first()
    assert none.verdict == "allow"
