"""Main text of web pages, without what a site repeats on its pages.

Menus, footers and the like are known by their elements and names. Other
boilerplate shows by repetition: every element's subtree is hashed, subtrees
are counted per host, and those that recur there much more than on other hosts
are removed. Copies of a page count once, so that an article is not taken for
boilerplate, and neither is a sentence that is as common everywhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir, scratch_path

#: A subtree of a site's template is on this many different pages of the host,
MIN_PAGES = 20
#: or, on small hosts, on this share of them, but never on fewer than the floor.
MIN_SHARE = 0.5
FLOOR = 3
#: Unless it is on that share anyway, its share is at least this, and so many times the share of other hosts' pages with it.
LEAST_SHARE = 0.02
TIMES_ELSEWHERE = 2.0

#: Elements that never hold the article.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas nav header footer aside form button "
                    "select textarea dialog menu".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adsense banner sponsor sponsored promo menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice alert popup modal newsletter "
    "subscribe subscription social share sharing related recommended comment comments disqus replies respond "
    "pagination pager toolbar widget contentinfo complementary search".split())
RAW = frozenset(("script", "style", "textarea", "title"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var".split())
ARTICLES = frozenset(("article", "main"))
#: A new paragraph or list item ends an open one only within these.
SCOPES = frozenset("ul ol div article section td main blockquote body".split())

#: A quote opens a value only after an equals sign. Every branch runs to its end or that of the page, so no text is read twice.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++ | [^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z) | [^\s>]*+))?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _is_skipped(tag: str, attributes: str) -> bool:
    if tag in SKIPPED:
        return True
    if tag in ("html", "body") or not attributes:
        return False
    names = " ".join("".join(found) for found in _NAME.findall(attributes)).lower()
    return any(name in SKIPPED_NAMES for name in re.split(r"[^a-z]+", names))


class Element:
    """An element of a page: what it stands in, and a hash of its name, text and child elements."""

    __slots__ = ("tag", "parent", "skipped", "article", "paragraph", "item", "content", "hash", "removed")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False):
        self.tag, self.parent, self.content, self.hash, self.removed = tag, parent, [tag.encode()], 0, None
        self.skipped = skipped or parent is not None and parent.skipped
        self.article = tag in ARTICLES or parent is not None and parent.article
        # The open paragraph and list item that a new one would end.
        inside = parent is not None and tag not in SCOPES
        self.paragraph = self if tag == "p" else parent.paragraph if inside else None
        self.item = self if tag == "li" else parent.item if inside else None

    def is_part(self) -> bool:
        """Whether the element may belong to a template: the article itself does not, however often a site repeats it."""
        return bool(self.tag) and self.tag not in INLINE and self.tag not in ARTICLES and self.tag not in ("html", "body")

    def is_removed(self, removed: frozenset[int]) -> bool:
        """Whether the element or one around it is among the removed subtrees."""
        path, element = [], self
        while element is not None and element.removed is None:
            path.append(element)
            element = element.parent
        gone = element is not None and element.removed
        for element in reversed(path):
            gone = element.removed = gone or element.is_part() and element.hash in removed
        return gone


def page_blocks(source: str) -> list[tuple[str, Element]]:
    """Blocks of the article in page order: text, and the element that each stands in.

    The article is what ``article`` or ``main`` elements hold; without text in
    one, the whole body counts. Character references are decoded and white
    space becomes one space. The time grows with the length of the page,
    however broken or deeply nested it is.
    """
    blocks: list[tuple[str, Element]] = []
    pieces: list[str] = []
    top, names, place = Element("", None), Counter(), 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not top.skipped:
            blocks.append((text, top))

    def close() -> None:
        nonlocal top
        digest = blake2b(b"\0".join(top.content), digest_size=8).digest()
        top.hash, top.content = int.from_bytes(digest, "little", signed=True), None
        names[top.tag] -= 1
        top = top.parent
        top.content.append(digest)

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            top.content.append(text.encode("utf-8", "replace"))

    while found := _TAG.search(source, place):
        add(source[place:found.start()])
        place = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            pieces.append(" ")
        if tag in VOID and tag != "hr":
            continue
        skipped = _is_skipped(tag, found[3])
        if tag not in INLINE or skipped:
            end_block()
        if tag == "hr":
            continue
        if found[1]:
            if names[tag] > 0:
                if top.skipped:
                    end_block()
                while top.tag != tag:
                    close()
                close()
            continue
        if tag in RAW:
            ending = re.compile(rf"</{tag}[^>]*+(?:>|\Z)", re.I).search(source, place)
            place = ending.end() if ending else len(source)
            continue
        ended = top.item if tag == "li" else top.paragraph if tag not in INLINE else None
        while ended is not None and ended.content is not None:
            close()
        top = Element(tag, top, skipped)
        names[tag] += 1
    add(source[place:])
    end_block()
    while top.parent is not None:
        close()
    return [block for block in blocks if block[1].article] or blocks


def page_subtrees(blocks: list[tuple[str, Element]]) -> list[int]:
    """Hashes of all elements around the blocks that may belong to a template."""
    seen, hashes = set(), set()
    for _, element in blocks:
        while element is not None and id(element) not in seen:
            seen.add(id(element))
            if element.is_part():
                hashes.add(element.hash)
            element = element.parent
    return list(hashes)


def recurring_subtrees(subtrees: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES, floor: int = FLOOR,
                       least_share: float = LEAST_SHARE, times_elsewhere: float = TIMES_ELSEWHERE) -> DataFrame:
    """``host`` and ``subtree`` of site templates, from the ``host``, ``body`` and ``subtrees`` of pages."""
    pages = subtrees.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    everywhere = pages.agg(F.sum("pages").alias("all_pages"))
    counts = subtrees.select("host", "body", F.explode("subtrees").alias("subtree")).distinct().groupBy("host", "subtree").agg(
        F.count("*").alias("n"))
    common = counts.where(F.col("n") >= min(floor, min_pages)).join(pages, "host").where(
        F.col("n") >= F.least(F.lit(min_pages), F.greatest(F.lit(floor), F.ceil(min_share * F.col("pages")))))
    totals = counts.groupBy("subtree").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("pages")
    elsewhere = (F.col("total") - F.col("n")) / F.greatest(F.col("all_pages") - F.col("pages"), F.lit(1))
    return common.join(totals, "subtree").crossJoin(F.broadcast(everywhere)).where(
        (share >= min_share) | (share >= least_share) & (share >= times_elsewhere * elsewhere)).select("host", "subtree")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", **rule) -> DataFrame:
    """The article of every page as plain text: id, url and ``text`` (empty if there is none).

    Pages are read twice: first for the hashes of their subtrees, then for the
    text without those that recur (``recurring_subtrees``, which takes
    ``rule``). Pages with the same text count as one. Pages without a host are
    only cleaned by element. Ids must be unique, or the copies of a row appear
    several times; rows without an id keep their recurring parts. Null pages
    are empty.
    """
    spark, kind = pages.sparkSession, pages.schema[id_col].dataType.simpleString()
    picked = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, subtrees = [], []
            for source in batch.column(2):
                blocks = page_blocks(source.as_py() or "")
                text = "\n".join(text for text, _ in blocks).encode("utf-8", "replace")
                bodies.append(int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True))
                subtrees.append(page_subtrees(blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bodies, pa.int64()),
                                              pa.array(subtrees, pa.list_(pa.int64()))], names=["id", "host", "body", "subtrees"])

    def stored(table: DataFrame, name: str) -> DataFrame:
        """A small table has a known size once it is written, so Spark can send it to all tasks instead of moving pages."""
        path = scratch_path(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    subtrees = stored(picked.withColumn("host", host).where("host != '' and id is not null").select("id", "host", "html").mapInArrow(
        scan, f"id {kind}, host string, body bigint, subtrees array<bigint>"), "subtrees")
    recurring = stored(recurring_subtrees(subtrees, **rule), "templates")
    removed = stored(subtrees.select("id", "host", F.explode("subtrees").alias("subtree")).join(recurring, ["host", "subtree"])
                     .groupBy("id").agg(F.collect_set("subtree").alias("removed")), "removed")  # bounded by the page

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, gone in zip(batch.column(2), batch.column(3)):
                blocks = page_blocks(source.as_py() or "")
                if gone.is_valid:
                    hashes = frozenset(gone.as_py())
                    blocks = [block for block in blocks if not block[1].is_removed(hashes)]
                texts.append(" ".join(text for text, _ in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=[id_col, url_col, "text"])

    return picked.join(removed, "id", "left").select("id", "url", "html", "removed").mapInArrow(
        read, f"`{id_col}` {kind}, `{url_col}` string, text string")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page and its length in characters."""
    ensure_checkpoint_dir(spark)
    return main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
