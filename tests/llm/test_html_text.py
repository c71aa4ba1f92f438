from __future__ import annotations

import time

from fleetshift.llm import html_text
from fleetshift.llm.html_text import main_text

STORY = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><a href=x>Menu</a></nav><!-- note --><div class="ad">Buy</div>
<article><h1>Head &amp;  line</h1><p>First <b>bold</b>,<br>next<p>Open &lt;b&gt; &eacute;
<div class="share-box">Share this</div><form>Your mail</form></article>
<section id="comments"><p>Nice post</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""


def plain_page(i):
    """A made-up page without telling element names."""
    return (f"<body><div><a href=a>Home</a> <a href=b>News {i % 3}</a></div><div><p>We never sleep.</p></div>"
            f"<div><p>Story {i} begins.</p><p>It ends with {i * 7}.</p></div><div>All rights ours</div>")


def test_story_without_its_frame(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", STORY), (2, None, None), (3, "x", ""), (4, "", "no markup")],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert found == {1: "Head & line\n\nFirst bold, next\n\nOpen <b> é", 2: "", 3: "", 4: "no markup"}


def test_template_of_a_host_is_taken_away(spark):
    rows = [(i, f"https://site.example/{i}", plain_page(i), "x") for i in range(12)]
    pages = spark.createDataFrame(rows * 2, "page_id long, url string, html string, text string")
    rows = main_text(pages).collect()
    assert len(rows) == 24
    assert {r["text"] for r in rows} == {f"Story {i} begins.\n\nIt ends with {i * 7}." for i in range(12)}
    assert main_text(pages.limit(0)).collect() == []


def texts(spark, pages, host="made-up.example"):
    rows = [(i, f"https://{host}/{i}", p) for i, p in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_template_decides_inside_and_outside_an_article(spark):
    pages = [f"<body><article><h1>Title {i}</h1><p>Read this in our app.</p></article><div><p>Story {i} goes on here.</p>"
             f"</div><div><p><a href=x>Another story {i}</a></p></div></body>" for i in range(8)]
    assert texts(spark, pages) == [f"Title {i}\n\nStory {i} goes on here." for i in range(8)]


def test_names_of_an_element_around_the_story_do_not_count(spark):
    story = "<p>A story that is long enough to be most of it.</p>"
    ad = '<div class="ad">Buy this</div>'
    told = "A story that is long enough to be most of it."
    comments = '<div id="comments">' + '<div class="comment">I think that this is a very long story.</div>' * 9 + "</div>"
    assert texts(spark, [
        f'<div class="layout has-sidebar"><article>{story}{ad}</article></div>',
        f'<div class="elementor-widget">{story}{ad}</div>',
        f'<form id="search-page"><main><div class="content-widget">{story}</div>{ad}</main></form>']) == [told] * 3
    assert texts(spark, [f'<div class="post comments-open">{story}{comments}</div>']) == [told]


def test_copies_of_a_page_are_no_template(spark):
    copy = "<body><div>Menu 0</div><p>One story.</p><p>In two parts.</p></body>"
    other = [f"<body><div>Menu {i}</div><p>Other {i}.</p><p>Its end {i}.</p></body>" for i in range(1, 5)]
    found = texts(spark, [copy] * 6 + other)
    assert found[:6] == ["Menu 0\n\nOne story.\n\nIn two parts."] * 6
    assert found[6] == "Menu 1\n\nOther 1.\n\nIts end 1."


def test_headings_stay_whatever_their_ids(spark):
    ids = ["share-prices", "ad-revenue", "comments-from-the-minister", "social-history"]
    page = "<article>" + "".join(f'<h2 id="{i}">{i}</h2><p class="notice">About {i}.</p>' for i in ids)
    page += '<section id="notice-to-all-our-readers"><p>Last words.</p></section></article>'
    assert texts(spark, [page]) == ["\n\n".join(x for i in ids for x in (i, f"About {i}.")) + "\n\nLast words."]


def test_unclosed_tags_take_no_long_time():
    start = time.time()
    assert list(html_text.blocks("<a" * 200_000))
    assert time.time() - start < 5


def test_large_frames_are_dealt_out(spark, monkeypatch):
    pages = [plain_page(i) for i in range(12)]
    small = texts(spark, pages)
    deal = html_text.with_frames
    monkeypatch.setattr(html_text, "with_frames", lambda p, f: deal(p, f, most_tokens=0, parts=3))
    assert texts(spark, pages) == small
