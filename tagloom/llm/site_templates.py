"""Main text of web pages, without what a site repeats around it.

Menus, notices and boxes recur on many pages of a host while articles differ.
Every container element is hashed with all it holds, hashes are counted per
host, and subtrees found on many different pages are removed. On hosts with
too few pages to tell, the names of elements, roles and classes decide.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.operators.joins import estimated_bytes
from tagloom.session import configure, work_dir

#: Different pages of a host on which a subtree must recur: a share of all of them, within these
#: bounds. The upper one lets boxes of single sections go from hosts of any size.
MIN_PAGES = 5
MIN_SHARE = 0.01
ENOUGH_PAGES = 50
#: Removals up to this stored size are sent to all executors instead of shuffling the pages to them.
BROADCAST_BYTES = 10 << 20

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text. All others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr br img".split()
)
CONTAINERS = set("aside details div dl fieldset figure footer form header menu nav ol section table ul".split())
MAIN = {"article", "main"}
#: Elements that aren't text of the line they stand in, which goes on behind them.
HIDDEN = set("button canvas iframe noscript object script select style svg template textarea".split())
#: Elements that never hold main text.
NOISE = set("aside dialog footer head menu nav".split())
#: Elements that hold no main text unless they wrap most of the page.
WRAPPERS = {"fieldset", "form"}
NOISE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark something else than main text.
NOISE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe subscription widget".split()
)
#: What a noise word may be followed by in a name, as in ``comments-section``.
PARTS = set(
    "area articles bar block box button buttons container content form inner item items links list message notice panel "
    "posts row section slot stories text thread unit wrap wrapper".split()
)
#: Beginnings of names that tell what an element has, not what it is.
STATES = {"has", "hide", "is", "no", "with", "without"}
#: An element that starts closes an open one of these, unless a container lies between.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    noise: bool
    main: bool
    #: Blocks and articles that came before it.
    blocks: int
    articles: int


def is_noise(tag: str, named: dict[str, str], inside: bool) -> bool:
    """Whether an element's kind, role or names mark it as something else than main text.

    Within an article the noise word must be what the name is about:
    ``related-posts`` is noise there, a section on ``related-work`` isn't.
    """
    if tag in ("html", "body") or tag in MAIN:
        return False
    if tag in NOISE or named.get("role", "").lower() in NOISE_ROLES or (tag == "header" and not inside):
        return True
    for name in f"{named.get('class', '')} {named.get('id', '')}".lower().split():
        words = _WORDS.findall(name)
        if not words or words[0] in STATES:
            continue
        if inside:
            while len(words) > 1 and words[-1] in PARTS:
                words.pop()
            words = words[-1:]
        if NOISE_WORDS.intersection(words) or (not inside and "header" in words):
            return True
    return False


@dataclass
class Page(HTMLParser):
    """Blocks of text of a page, and its container subtrees."""

    #: Text, and whether it is inside an article.
    blocks: list[tuple[str, bool]] = field(default_factory=list)
    #: Hash of each container, and the range of blocks it holds.
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)
    #: Ranges of blocks without main text, and of those that have none unless they are most of the page.
    noise: list[tuple[int, int]] = field(default_factory=list)
    wrapped: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self):
        HTMLParser.__init__(self, convert_charrefs=True)
        self.open: list[Element] = []
        self.line: list[str] = []
        self.articles = self.hidden = 0
        # One for each open container: it takes the digests of those within it.
        self.hashes = [hashlib.blake2b(digest_size=8)]

    def saw(self, what: str) -> None:
        self.hashes[-1].update(what.encode(errors="replace"))

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append((text, bool(self.open and self.open[-1].main)))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        within = tag in INLINE or tag in HIDDEN
        if not within and not self.hidden:
            self.end_block()
        elif tag == "br":
            self.line.append(" ")
        closed = _CLOSES.get(tag, () if within else {"p"})
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in closed:
                self.close_to(at)
                break
            if self.open[at].tag not in INLINE:
                break
        self.saw(f"<{tag}>")
        if tag in VOID:
            return
        inside = bool(self.open and self.open[-1].main)
        noise = is_noise(tag, {k: v or "" for k, v in attrs}, inside)
        self.open.append(Element(tag, noise, inside or tag in MAIN, len(self.blocks), self.articles))
        self.articles += tag in MAIN
        self.hidden += tag in HIDDEN
        if tag in CONTAINERS:
            self.hashes.append(hashlib.blake2b(tag.encode(), digest_size=8))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.close_to(at)
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.line.append(data)
        self.saw(data)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open[-1].tag
            if tag in HIDDEN:
                self.hidden -= 1
            elif tag not in INLINE and not self.hidden:
                self.end_block()
            element, end = self.open.pop(), len(self.blocks)
            if end > element.blocks and self.articles == element.articles:
                if element.noise:
                    self.noise.append((element.blocks, end))
                elif tag in WRAPPERS:
                    self.wrapped.append((element.blocks, end))
            if tag in CONTAINERS:
                digest = self.hashes.pop().digest()
                self.hashes[-1].update(digest)
                self.subtrees.append((int.from_bytes(digest, "big", signed=True), element.blocks, end))


def parse(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    page.close_to(0)
    return page


def text_sizes(page: Page) -> list[int]:
    """Characters before each block, and of all."""
    return list(accumulate((len(text) for text, _ in page.blocks), initial=0))


def subtrees(page: Page) -> list[dict]:
    """Hashes of the containers with text, and whether the page counts for them as templates.

    It does for those with at most half of its text, since others may be its article.
    """
    sizes = text_sizes(page)
    held = {h: sizes[b] - sizes[a] for h, a, b in page.subtrees}
    return [{"subtree": h, "counts": 2 * size <= sizes[-1]} for h, size in sorted(held.items()) if size]


def main_text(page: Page, templates: set[int]) -> str:
    """The page's blocks outside templates and noise, of its articles only if it has any."""
    sizes = text_sizes(page)
    gone = [(a, b) for digest, a, b in page.subtrees if digest in templates] + page.noise
    gone += [(a, b) for a, b in page.wrapped if 2 * (sizes[b] - sizes[a]) <= sizes[-1]]
    # How many of these ranges each block lies in.
    steps = [0] * (len(page.blocks) + 1)
    for a, b in gone:
        steps[a] += 1
        steps[b] -= 1
    kept = [block for block, depth in zip(page.blocks, accumulate(steps)) if not depth]
    articles = any(inside for _, inside in kept)
    return "\n".join(text for text, inside in kept if inside or not articles)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, ...) with ``text``, the main text of the whole page.

    White space within a block becomes one space; blocks are joined by a line
    break. A null or empty page, or one without main text, has an empty text.
    A null or odd ``url`` belongs to a host of its own kind. Repeated pages
    count once when subtrees are counted. Elements may lie in each other however
    deep. An empty table gives no rows. Further columns stay; ``text``, ``host``,
    ``page_hash`` and ``templates`` are replaced or dropped.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "site-templates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def fingerprint():
        def compute(batch: pa.RecordBatch) -> list:
            parsed = [parse(h) for h in texts(batch, "html")]
            whole = ["\n".join(t for t, _ in p.blocks).encode(errors="replace") for p in parsed]
            digests = [hashlib.blake2b(w, digest_size=8).digest() for w in whole]
            return [[int.from_bytes(d, "big", signed=True) for d in digests], [subtrees(p) for p in parsed]]

        return compute

    keyed = pages.withColumn("page_hash", F.xxhash64("page_id", "html", "url")).drop("templates")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit("")).alias("host")
    added = "content bigint, subtrees array<struct<subtree: bigint, counts: boolean>>"
    found = add_columns(keyed.select("page_hash", host, "html"), added, fingerprint, keep=["page_hash", "host"])
    found = written(found, "subtrees")

    sizes = found.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    listed = found.select("page_hash", "host", "content", F.inline("subtrees"))
    times = listed.where("counts").select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("times"))
    many = F.least(F.greatest(F.lit(MIN_PAGES), F.col("pages") * MIN_SHARE), F.lit(ENOUGH_PAGES))
    templates = times.where(F.col("times") >= MIN_PAGES).join(sizes, "host").where(F.col("times") >= many)
    removed = listed.join(templates.select("host", "subtree"), ["host", "subtree"])
    removed = written(removed.groupBy("page_hash").agg(F.collect_set("subtree").alias("templates")), "removed")

    def extract():
        def compute(batch: pa.RecordBatch) -> list:
            rows = zip(texts(batch, "html"), texts(batch, "templates"), strict=True)
            return [[main_text(parse(html), set(templates or ())) for html, templates in rows]]

        return compute

    small = estimated_bytes(removed) <= BROADCAST_BYTES
    joined = keyed.join(F.broadcast(removed) if small else removed, "page_hash", "left")
    return add_columns(joined, "text string", extract, keep=[c for c in pages.columns if c.lower() != "templates"])


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Main text of every stored page."""
    configure(spark)
    pages = spark.read.parquet(f"{data}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
