"""Main text of web pages, without the templates of their sites.

Elements that hold menus, adverts and the like by their tag or name are left out. Most names alone may
mislead, so an element with an article or with most of the page's text stays; adverts and reader comments
never do. What is left of a site's template is found by counting: the text of every block element is hashed,
and elements that recur on many different pages of one host are deleted from all of its pages. Inside an
article only containers count, as its sentences, headings and list items may well recur.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import attach_groups, map_batches, read_table
from tabula.session import cut_lineage

#: A container is part of a template when it is on this many different pages of a host, however many the host has.
MIN_PAGES = 5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements whose content is no text of the page. Without an end tag, only code goes on to the end of the page.
CODE = {"script", "style"}
SKIPPED = {"noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "title"} | CODE
ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in SKIPPED}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
MAIN = {"article", "main"}
LEFT_OUT = {"nav", "aside", "footer", "button", "dialog", "menu"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "figure", "header", "details", "center", "form"} | MAIN | LEFT_OUT
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text may belong to a template.
BLOCKS = CONTAINERS - MAIN | set("p li dt dd h1 h2 h3 h4 h5 h6 blockquote pre address".split())
#: Elements that an element's start tag ends, besides a paragraph.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Classes, ids and roles of adverts and reader comments, which are left out however long they are.
UNWANTED = set(
    "ad ads adsbox advert adverts advertisement advertising comment comments disqus respond sponsor sponsored "
    "ad-container ad-slot ad-wrapper comment-body comment-list comment-respond comments-area".split()
)
#: Those of other elements that hold no main text.
NOISE = set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related search share sharing sidebar signup social subscribe toolbar widget "
    "breadcrumb-trail cookie-banner cookie-bar cookie-consent cookie-notice main-menu main-navigation nav-menu newsletter-signup "
    "post-navigation related-articles related-posts search-form share-buttons sharing-buttons site-footer site-navigation "
    "social-links social-share widget-area".split()
)
#: The same as the latter, outside of articles.
HEADERS = {"header", "site-header", "masthead"}
HASH_PRIME = (1 << 89) - 1
HASH_BASE = 0x9E3779B97F4A7C15F39CC0


@dataclass
class Page:
    """Pieces of text in page order, and the containers among them that may belong to a template."""

    pieces: list[str] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    containers: list[tuple[int, int, int]] = field(default_factory=list)

    def text(self, templates: set[int] | frozenset[int] = frozenset()) -> str:
        edges = [0] * (len(self.pieces) + 1)
        for start, end, key in self.containers:
            if key in templates:
                edges[start] += 1
                edges[end] -= 1
        gone = accumulate(edges)
        chosen = self.main if any(m and p.strip() for m, p in zip(self.main, self.pieces)) else [True] * len(self.pieces)
        return " ".join("".join(" " if g else p for p, m, g in zip(self.pieces, chosen, gone) if m).split())


@dataclass
class Element:
    """An open element: its first piece, and whether it is left out, noise by its name, unwanted, or in the main text."""

    name: str
    start: int
    out: bool = False
    noise: bool = False
    unwanted: bool = False
    main: bool = False
    starts_main: bool = False
    holds_main: bool = False


def _without_noise(page: Page, noise: list[tuple[int, int, bool]]) -> None:
    """Blank the ranges of pieces that names call noise; the last value is true for those that most of the text saves."""
    sizes = [0, *accumulate(sum(map(len, piece.split())) for piece in page.pieces)]
    edges = [0] * (len(page.pieces) + 1)
    for start, end, may_stay in noise:
        if not may_stay or 2 * (sizes[end] - sizes[start]) <= sizes[-1]:
            edges[start] += 1
            edges[end] -= 1
    page.pieces[:] = [" " if blank else piece for piece, blank in zip(page.pieces, accumulate(edges))]


def _hashed_ranges(pieces: list[str], ranges: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """Each range of pieces that has text, with a hash of its element's name and text, in constant time for each."""
    sums, powers, filled = [0], [1], [0]
    for piece in pieces:
        if words := piece.split():
            own = int.from_bytes(blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "little")
            sums.append((sums[-1] * HASH_BASE + own + 1) % HASH_PRIME)
            powers.append(powers[-1] * HASH_BASE % HASH_PRIME)
        filled.append(len(sums) - 1)
    out = []
    for name, start, end in ranges:
        first, last = filled[start], filled[end]
        if last > first:
            text = (sums[last] - sums[first] * powers[last - first]) % HASH_PRIME
            key = blake2b(f"{name} {text}".encode(), digest_size=8).digest()
            out.append((start, end, int.from_bytes(key, "little", signed=True)))
    return out


def parse(html: str) -> Page:
    """Read a page that may have unclosed or misplaced tags."""
    page = Page()
    body = Element("", 0)
    open_elements: list[Element] = []
    closed: list[tuple[str, int, int]] = []
    noise: list[tuple[int, int, bool]] = []
    n_open: Counter[str] = Counter()
    since_container: list[Counter[str]] = [Counter()]

    def add(text: str) -> None:
        around = open_elements[-1] if open_elements else body
        if not around.out:
            page.pieces.append(text)
            page.main.append(around.main)

    def close() -> None:
        last = open_elements.pop()
        n_open[last.name] -= 1
        n_open["unwanted"] -= last.unwanted
        if last.name in CONTAINERS:
            since_container.pop()
        since_container[-1][last.name] -= 1
        (open_elements[-1] if open_elements else body).holds_main |= last.holds_main or last.starts_main
        if not last.out and not last.holds_main:
            if last.noise or last.unwanted:
                noise.append((last.start, len(page.pieces), not last.unwanted))
            if last.name in (CONTAINERS if last.main else BLOCKS) - MAIN:
                closed.append((last.name, last.start, len(page.pieces)))

    def close_within(names: set[str]) -> None:
        """Close the innermost element of these names, unless a container lies between."""
        if any(since_container[-1][name] for name in names):
            while open_elements[-1].name not in names:
                close()
            close()

    at = 0
    unclosed: set[str] = set()
    last_end = html.rfind(">")
    while at <= last_end and (token := TOKEN.search(html, at)):
        if token.start() > at:
            add(unescape(html[at : token.start()]))
        at = token.end()
        name = (token[2] or "").lower()
        if name in SKIPPED and not token[1] and name not in unclosed:
            if name in ("svg", "math") and token[3].endswith("/>"):
                continue
            if end := ENDS[name].search(html, at):
                at = end.end()
            elif name in CODE:
                at = len(html)
            else:
                unclosed.add(name)
            continue
        if not name or name in SKIPPED:
            continue
        if name not in INLINE:
            add(" ")
        if name in VOID:
            continue
        if token[1]:
            if name not in CONTAINERS:
                close_within({name})
            elif n_open[name]:
                while open_elements[-1].name != name:
                    close()
                close()
            continue
        if name not in INLINE:
            close_within({"p"})
        if name in ENDED:
            close_within(ENDED[name])
        names = {w for value in NAMES.findall(token[3]) for w in "".join(value).lower().split()}
        around = open_elements[-1] if open_elements else body
        own = Element(name, len(page.pieces), around.out or name in LEFT_OUT, main=around.main)
        own.unwanted = not names.isdisjoint(UNWANTED)
        own.noise = name == "form" or not names.isdisjoint(NOISE) or not own.main and (name == "header" or not names.isdisjoint(HEADERS))
        # Comments may be articles of their own.
        in_comments = name == "article" and n_open["unwanted"]
        own.starts_main = name in MAIN and not (own.out or own.noise or own.unwanted or in_comments)
        own.main |= own.starts_main
        open_elements.append(own)
        n_open[name] += 1
        n_open["unwanted"] += own.unwanted
        since_container[-1][name] += 1
        if name in CONTAINERS:
            since_container.append(Counter())
    if at < len(html):
        add(unescape(html[at:].partition("<!--")[0]))
    while open_elements:
        close()
    _without_noise(page, noise)
    page.containers = _hashed_ranges(page.pieces, closed)
    return page


def _containers(batch: pa.RecordBatch) -> dict:
    page_keys, keys = [], []
    for html in batch["html"]:
        page = parse(html.as_py() or "")
        own = blake2b("".join(page.pieces).encode("utf-8", "replace"), digest_size=8).digest()
        page_keys.append(int.from_bytes(own, "little", signed=True))
        keys.append(sorted({key for *_, key in page.containers}))
    return {"host": batch["host"], "copy": batch["copy"], "page_key": page_keys, "keys": keys}


def page_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``copy``, which equal pages of a host share: its number of rows and the hashes of its template's containers.

    A container must be on ``min_pages`` different pages of the host; pages with equal text count once.
    """
    schema = "host string, copy long, page_key long, keys array<long>"
    found = cut_lineage(map_batches(pages.select("host", "copy", "html"), schema, _containers))
    own = F.xxhash64("host", "key").alias("host_key")
    different = found.groupBy("host", "page_key").agg(F.first("keys").alias("keys"))
    counts = different.select("host", F.explode("keys").alias("key")).groupBy(own).agg(F.count("*").alias("n"))
    common = cut_lineage(counts.filter(F.col("n") >= min_pages))
    copies = found.groupBy("copy").agg(F.count("*").alias("n_rows"), F.first("host").alias("host"), F.first("keys").alias("keys"))
    holders = copies.select("copy", "host", F.explode("keys").alias("key")).select("copy", "key", own)
    lists = attach_groups(holders, common, "host_key", "n").groupBy("copy").agg(F.collect_list("key").alias("templates"))
    return copies.select("copy", "n_rows").join(lists, "copy", "left")


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. The text of
    ``article`` and ``main`` elements is taken where a page has any, else that of the whole body.
    Character references are decoded, white space becomes single spaces, and blocks are joined by a
    space. A null or empty page has an empty text; pages without a host count as one host. Every
    input row gives one row: ``page_id``, ``url``, ``text``, ``n_chars``.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host")).withColumn("copy", F.xxhash64("host", "html"))
    templates = cut_lineage(page_templates(rows, min_pages))

    def texts(batch: pa.RecordBatch) -> dict:
        found = [
            parse(html.as_py() or "").text(frozenset(keys.as_py() or ())) for html, keys in zip(batch["html"], batch["templates"])
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": found, "n_chars": [len(t) for t in found]}

    return map_batches(attach_groups(rows, templates, "copy", "n_rows"), "page_id long, url string, text string, n_chars long", texts)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
