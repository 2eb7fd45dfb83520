"""Main text of made-up pages."""

import time

from sitepulse.llm.page_text import main_text, with_main_text


def test_parts_around_the_article_go():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></ul></nav><!-- ad --><div class="ad">Buy</div><div id="cookie-notice">We use cookies</div>
    <article><h1>Head &amp;  line</h1><p><b>Bold text<br><p>caf&eacute;\n &#8364; 5 &lt;b&gt;</p><ul><li>one<li>two</ul><form>Mail</form><aside>x</aside></article>
    <section class="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "Head & line\nBold text\ncafé € 5 <b>\none\ntwo"


def test_names_that_only_contain_such_words_stay():
    assert main_text("<div class='has-sidebar'><h2 class='section-header'>Head</h2><p>Text</p></div>") == "Head\nText"
    article = """<article><header><h1>Title</h1></header><section id="related-work"><h2 class="header">Related</h2>Work</section><div class="notice">Note</div>
    <figure><table><tr><td>1</table><figcaption>Caption</figcaption></figure><div class="ads">Buy</div><div id="comments">First!</div><form>Mail</form></article>"""
    text = "Title\nRelated\nWork\nNote\n1\nCaption"
    assert main_text(article) == text
    for tag in ("div class='sidebar'", "form", "header"):
        assert main_text(f"<{tag}><p>Menu</p>{article}</{tag.split()[0]}><p>Other</p>") == text
    assert main_text("<div class='sidebar'><article>Teaser</article></div><article>Story</article>") == "Story"
    assert main_text("<div class='sidebar'>Links</div><div class='site-header'>Shop</div><p>Story <span class='search'>found</span></p>") == "Story found"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> <br>&nbsp;</p></div>") == ""
    assert main_text("just text < 5 & more") == "just text < 5 & more"
    assert main_text("<div>a<div>b</div>c</div><script>never closed") == "a\nb\nc"
    assert main_text("<p>one</b> two</p>" + "<div>" * 3000 + "deep") == "one two\ndeep"


def test_what_a_site_repeats_goes(spark):
    rows = [(i, f"http://s.example/{i}", f"<div class='top'>Welcome to our site</div><div class='body'><p>Story {i}</p></div>") for i in range(20)]
    rows += [(100, "http://other.example/", "<div class='top'>Welcome to our site</div>"), (101, None, "<p>x"), (102, "http://s.example/n", None), (103, "nowhere", "")]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(20)} | {100: "Welcome to our site", 101: "x", 102: "", 103: ""}


def test_importance_of_layout_and_content_decides(spark):
    """Made-up shop: fixed links beside a counter go; few words that each page arranges differently stay; so do articles, but for one that every page has."""
    links = "<ul>" + "".join(f"<li>Link {k}</li>" for k in range(9)) + "<li>Visitor {0}</li></ul>"
    rows = [(i, f"http://shop.example/{i}", f"<div class='x'>{links.format(i)}</div><dl>{''.join('<dt>Red' if i >> k & 1 else '<dd>Red' for k in range(6))}</dl>") for i in range(1, 63)]
    rows += [(100 + i, f"http://two.example/{i}", f"<div><article>Join our club</article><p>Story {i}</p></div>") for i in range(2)]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Visitor {i}" + "\nRed" * 6 for i in range(1, 63)} | {100: "Story 0", 101: "Story 1"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><div class='body'><p>{}</p></div></body></html>"
    rows = [(i, f"http://few.example/{i}", page.format("Copy" if i else "Original")) for i in range(8)]
    rows += [(100 + i, f"http://many.example/{i}", page.format(f"Text {i % 8}")) for i in range(400)]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "Copy" if i else "Original" for i in range(8)} | {100 + i: f"Text {i % 8}" for i in range(400)}


def test_articles_keep_what_recurs_in_them(spark):
    page = "<div class='page'><div class='top'>Welcome</div><{0}><h2>Ingredients</h2><p>{1} eggs</p><h2>Method</h2><p>Stir.</p></{0}></div>"
    rows = [(i, f"http://{tag}.example/{i}", page.format(tag, i)) for tag in ("article", "main") for i in range(60)]
    got = with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 120 and all(r.text == f"Ingredients\n{r.page_id} eggs\nMethod\nStir." for r in got)


def test_empty_table(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_broken_markup_takes_no_longer():
    """Made-up pages of tags that never end."""
    start = time.monotonic()
    assert main_text("<p>Text</p>" + "<b" * 50_000) == "Text\n" + "<b" * 50_000
    assert main_text("<" + "a" * 100_000) == "<" + "a" * 100_000
    assert main_text("<p>Text</p><!-- not closed " + "<b " * 50_000) == "Text"
    assert time.monotonic() - start < 2
