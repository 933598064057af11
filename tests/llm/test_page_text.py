"""Main text of pages, all made up for the tests, written by hand or put together from known parts."""

from tests.llm.rows import prose
from tillsight.llm.page_text import main_text, read_page

SCHEMA = "page_id long, url string, html string, text string, host string, templates string"


def texts(spark, pages, **limits):
    df = spark.createDataFrame([(*p, "x", "x", "x") for p in pages], SCHEMA)
    return {r["page_id"]: r["text"] for r in main_text(df, **limits).collect()}


def test_article_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="no-sidebar">
    <header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
    <article class="post tag-comment"><header><h1>Rain &amp;
       wind</h1></header><p>First <b>bold</b>,<br>second&nbsp;&#233;.<p>Next<script>var a = "</p>";</script> one
    <!-- a > b --><div id="share">Share</div><ul><li>a<li>b</ul><form>Name <input></form>
    <table><tr><td>1<td>2</table>3 < 4 <button>Go</button></article>
    <section id="comments"><p>Nice!</p></section><aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert read_page(page)[0] == ["Rain & wind", "First bold, second é.", "Next one", "a", "b", "1 2", "3 < 4"]


def test_broken_pages_do_not_end_the_text():
    assert read_page("a<p>b</div>c</p></p>d<b <i>e")[0] == ["a", "bc", "de"]
    assert read_page("x<!-- y")[0] == ["x"]
    assert read_page("x<script>y")[0] == ["x"]
    assert read_page("x <button>y" + "<button>" * 3)[0] == ["x y"]
    assert read_page("<div>" * 3000 + "deep")[0] == ["deep"]


def test_parts_that_recur_on_a_host_go(spark):
    own = lambda k: f"<div class=x1>{prose(k, 40)}</div>"
    page = lambda k, frame: f"<body><div>{frame}</div>{own(k)}<table><tr><td>{frame} &copy;</table></body>"
    pages = [(k, "https://a.example.org/%d" % k, page(k, "All of Site A")) for k in range(12)]
    pages += [(20 + k, "https://b.example.org:80/%d" % k, page(20, "Copies")) for k in range(12)]  # one page many times
    pages += [(40 + k, f"https://c{k}.example.org/", page(40, "Alone")) for k in range(12)]
    pages += [(60, None, page(60, "No host")), (61, "no address", page(61, "No host")), (62, "https://a.example.org/", None), (63, "https://a.example.org/", "")]
    got = texts(spark, pages)
    for k in range(12):
        assert got[k] == prose(k, 40)
        assert got[20 + k] == f"Copies\n\n{prose(20, 40)}\n\nCopies ©"
        assert got[40 + k] == f"Alone\n\n{prose(40, 40)}\n\nAlone ©"
    assert got[60].startswith("No host") and got[61].startswith("No host")
    assert got[62] == got[63] == ""


def test_paragraphs_that_articles_share_stay(spark):
    shared = "<p>This sentence stands in every article.</p>"
    box = "<div><p>Follow us everywhere.</p></div>"
    pages = [(k, "http://a.example.org/", f"<article>{shared}<p>{prose(k, 30)}</p>{box}</article>") for k in range(9)]
    got = texts(spark, pages)
    assert all(got[k] == f"This sentence stands in every article.\n\n{prose(k, 30)}" for k in range(9))


def test_empty_table(spark):
    assert texts(spark, []) == {}
