"""Main texts of made-up pages: marked articles, unmarked ones told by the host's
template, and broken markup."""

import time

import pytest

from cafebook.llm.pages import blocks_of, main_text

SCHEMA = "page_id long, url string, html string, text string, slots int"


def texts(spark, pages):
    rows = [(i, url, html, "x", 1) for i, (url, html) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert all(r["n_chars"] == len(r["text"]) and r["slots"] == 1 for r in found)
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


FRAME = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>"<p>no</p>"</script></head>
<body class="has-sidebar"><div class="site-header">Our site</div><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><form id=page><input><label>Name</label><button>Send</button>
<{tag}><header><h1>{title}</h1></header>{body}<aside>See also</aside><div class="post-comments">Nice!</div></{tag}></form>
<div id="sidebar2">Side</div><!-- <p>no</p> --><footer>&copy; us</footer></body></html>"""


def test_marked_articles(spark):
    bodies = ["<p>One&nbsp;&amp;\n two<br>three <b>fo</b>ur.<p>F&#105;ve", "<p>a &lt; b</p><ul><li>x</li><li><a href=y>y</a></li></ul>"]
    pages = [("http://a.example/1", FRAME.format(tag=tag, title="T", body=body)) for body in bodies for tag in ("article", "main")]
    assert texts(spark, pages) == ["T One & two three four. Five"] * 2 + ["T a < b x y"] * 2
    # Copies of one article on a host are no template.
    assert texts(spark, pages[:1] * 5) == ["T One & two three four. Five"] * 5


def test_unmarked_pages_of_a_host(spark):
    page = ("<body><div class=x1>Welcome to our café</div><div class=x2><a href=a>News {0}</a> <a href=b>Events {0}</a></div>"
            "<div class=x3><h2>Story {0}</h2><p>It was day {0} of the trip.</p><p>Read on</p></div></body>")
    hosted = [("https://b.example/%d" % i, page.format(i)) for i in range(40)]
    assert texts(spark, hosted) == [f"Story {i} It was day {i} of the trip." for i in range(40)]
    # One page alone tells nothing about its host's template.
    assert texts(spark, [(None, page.format(7))]) == ["Welcome to our café Story 7 It was day 7 of the trip. Read on"]


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("no address", "plain text"), ("http://c.example", "<p>open <b>tags<div>end"),
             ("http://c.example", "<!-- never closed <p>x"), ("http://c.example", "a < b <3 </ > c<p title='>'>d"),
             ("http://c.example", "<script>x"), ("http://c.example", "<p title=\"never closed>x")]
    assert texts(spark, pages) == ["", "", "plain text", "open tags end", "", "a < b <3 c d", "", ""]
    assert main_text(spark.createDataFrame([], SCHEMA)).columns == ["page_id", "url", "text", "slots", "n_chars"]


@pytest.mark.parametrize("piece", ["<", "<!", "<!--", "<a =\"", "<div>", "</div>", "<div></p>", "&", "<script>", "<p x='", " \n", "<a href"])
def test_time_grows_with_the_text(piece):
    start = time.process_time()
    list(blocks_of(piece * (1_000_000 // len(piece))))
    assert time.process_time() - start < 20
