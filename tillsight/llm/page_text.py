"""Main text of web pages, without what their site repeats around it.

Parts that a site's pages share are its template. Every page's block elements are hashed with all
they hold, the hashes are counted per host, and elements that recur on many pages of their host
are deleted, whatever their tags. Elements that say themselves that they are menus, footers,
adverts and the like go on every page, also on sites too small to count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_and_read

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset("br td th img".split())  # part the words on both sides, but not the block
UNREAD = frozenset("script style head title noscript template textarea select button iframe object svg video audio canvas".split())
ASIDES = frozenset("aside dialog footer form menu nav".split())
# Words of class, id and role names that say that an element is not the page's own text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal newsletter subscribe signup login sidebar related recommended share sharing social breadcrumb breadcrumbs "
    "menu navbar nav navigation footer pagination pager toolbar widget comment comments disqus search complementary contentinfo "
    "dialog alert".split()
)
# Elements that end an open one of their kind, up to the list or table that holds both.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}
HOLDERS = frozenset("ul ol dl table menu article main section div body".split())
# Within an article only these can be a template; authors' own paragraphs may well recur.
FRAMES = frozenset("div section ul ol dl table details".split())
OWN_TEXT = frozenset("html body main article".split())

_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[/!?a-zA-Z][^>]*>)""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def names_an_aside(tag: str, attributes: str) -> bool:
    for value in _NAMES.findall(attributes) if "=" in attributes else ():
        for name in value.strip("\"'").lower().split():
            words = re.split(r"[^a-z0-9]+", name)
            # `has-sidebar` tells of the page's layout; an article's names also tell of its topics.
            ends = (name,) if tag == "article" else (words[0], words[-1])
            if words[0] not in ("has", "no", "with", "without") and not ASIDE_NAMES.isdisjoint(ends):
                return True
    return False


class _Element:
    __slots__ = ("tag", "first", "parts", "aside", "scope")

    def __init__(self, tag: str, first: int, aside: bool, scope: int):
        self.tag, self.first, self.aside, self.scope, self.parts = tag, first, aside, scope, []


def read_page(page: str, templates: frozenset = frozenset()) -> tuple[list[str], set[int]]:
    """The blocks of the page's main text, and the hashes of the elements that may belong to a template.

    Elements whose hash is in ``templates`` are left out. The main text is what stands in articles;
    without any, in the main element; without that, in the body. Tags left open end where HTML ends them.
    """
    blocks: list[tuple[int, str]] = []
    hashes: set[int] = set()
    stack = [_Element("", 0, False, 0)]
    line: list[str] = []
    never_closed: set[str] = set()

    def end_block() -> None:
        if line and (text := " ".join(html.unescape("".join(line)).split())):
            blocks.append((stack[-1].scope, text))
            stack[-1].parts.append(text)
        line.clear()

    def close(depth: int) -> None:
        end_block()
        while len(stack) > depth:
            e = stack.pop()
            if e.parts:
                digest = xxhash.xxh64_intdigest("\0".join([e.tag, *e.parts])) >> 1
                if e.tag not in OWN_TEXT and (e.scope < 2 or e.tag in FRAMES):
                    hashes.add(digest)
                    if digest in templates:
                        del blocks[e.first :]
                stack[-1].parts.append(str(digest))

    at, end = 0, len(page)
    while at < end:
        m = _TAG.search(page, at)
        if not stack[-1].aside:
            line.append(page[at : m.start() if m else end])
        if not m:
            break
        at = m.end()
        closing, tag = m[1], (m[2] or "").lower()
        if m[0] == "<!--":
            at = (page.find("-->", at) + 3) if page.find("-->", at) >= 0 else end
        elif tag in UNREAD:
            if not closing and tag not in never_closed:
                over = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
                if over:
                    at = over.end()
                elif tag in ("script", "style"):
                    at = end
                else:
                    never_closed.add(tag)
        elif tag in SPACES:
            line.append(" ")
        elif tag in BLOCKS and closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
        elif tag in BLOCKS:
            end_block()
            ended = ("p", *SIBLINGS.get(tag, ()))
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in ended:
                    close(k)
                elif stack[k].tag in HOLDERS:
                    break
            above = stack[-1]
            scope = max(above.scope, {"article": 2, "main": 1}.get(tag, 0))
            aside = above.aside or tag not in ("html", "body", "main") and (
                tag in ASIDES or tag == "header" and not above.scope or names_an_aside(tag, m[3])
            )
            if tag != "hr":
                stack.append(_Element(tag, len(blocks), aside, scope))
    close(1)
    main = max((scope for scope, _ in blocks), default=0)
    return [text for scope, text in blocks if scope == main], hashes


def host_of(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, least_pages: int, least_share: float) -> DataFrame:
    """``host, templates``: hashes of the elements on at least so many and such a share of a host's pages
    (columns ``host, html``). Pages with the same main text count once, so copies of a page make no template.

    A host's list is bounded: a page's elements over ``least_share``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_page(page) for page in batch.column(1).to_pylist()]
            texts = pa.array([xxhash.xxh64_intdigest("\n".join(blocks)) >> 1 for blocks, _ in read], pa.int64())
            found = pa.array([[-1, *hashes] for _, hashes in read], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, found], names=["host", "main", "found"])

    read = pages.where("host <> ''").select("host", "html").mapInArrow(run, "host string, main bigint, found array<bigint>")
    counts = (
        read.dropDuplicates(["host", "main"])
        .select("host", F.explode("found").alias("element"))
        .groupBy("host", "element")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= least_pages)
    )
    counts = write_and_read(counts, "element-counts")
    totals = counts.where("element = -1").select("host", F.col("pages").alias("all"))  # -1 stands for the page itself
    common = counts.where("element <> -1").join(totals, "host").where(F.col("pages") >= least_share * F.col("all"))
    return write_and_read(common.groupBy("host").agg(F.collect_list("element").alias("templates")), "site-templates")


def main_text(
    df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_pages: int = 5,
    least_share: float = 0.02,
) -> DataFrame:
    """``page_id, url, text`` of every row: the blocks of the page's main text with blank lines between.

    Character references are decoded and white space within a block becomes one space. A null, empty
    or text-free page gives empty text. Pages without a host in their URL have no site, so only
    named parts go. Repeated rows each give a row; an empty table gives an empty result.
    """
    pages = df.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host_of(url_col).alias("host")
    )
    # The templates' table is written, so Spark knows its size and sends it to all tasks only if it is small.
    with_site = pages.join(site_templates(pages, least_pages, least_share), "host", "left")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())
            texts = ["\n\n".join(read_page(page, frozenset(gone or ()))[0]) for page, gone in both]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return with_site.select("page_id", "url", "html", "templates").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )
