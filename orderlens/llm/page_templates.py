"""Main text of web pages through the templates that the pages of a host share.

Container elements that occur on the same pages of a host, once on each, form
an equivalence class.  The classes that most pages of the host share are its
template.  Each container of the template is a slot: its text either repeats
from page to page (a notice, a menu) or varies (the article).  Extraction
keeps what stands in the host's main slot.
"""

from __future__ import annotations

import html as markup
import re
import zlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

#: Elements that can hold a slot.
CONTAINERS = frozenset(
    "article aside blockquote body button details dialog div dl fieldset figure footer form head header "
    "label main menu nav ol search section select table textarea ul".split())
#: Other elements that start a new block of text.
BLOCKS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html legend li option p pre summary tbody td tfoot th "
    "thead title tr".split())
#: Containers that never belong to an article.
ASIDES = frozenset("aside button dialog footer form head label menu nav search select textarea".split())
#: Classes, ids and roles that mark a container as no part of an article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside such a name in one of several parts, as in ``comment-list`` or ``site-footer``.
PLAIN_PARTS = frozenset(
    "area bar block body box container content count global inner item items line link links list outer page panel reader row "
    "section site slot thread title user wrap wrapper".split())
#: Elements of a page's head; any other one ends a head that was left open.
HEAD_PARTS = ("head", "title")
#: Containers within each other that are told apart; those further inside count as part of the last of them.
DEEPEST = 100
#: Containers that hold an article by their meaning.
ARTICLES = ("article", "main")
#: Least share of the pages' text that the main slot holds.
MAIN_SHARE = 0.6

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMING = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

Block = tuple[tuple[str, ...], str]


def _marker(tag: str, attributes: str) -> str:
    """An element's name with its classes, or its id or role if it has none, such as ``div.ad``."""
    named = {k.lower(): v.strip("\"'") for k, v in NAMING.findall(attributes)}
    words = (named.get("class") or named.get("id") or named.get("role") or "").lower().split()
    return ".".join([tag, *sorted(set(words))])


@lru_cache(maxsize=10_000)
def names_aside(name: str) -> bool:
    """Whether a class, id or role says that its element is no part of an article, such as ``ad`` or ``comment-list``."""
    parts = {part for part in re.split(r"[-_\d]+", name) if part}
    return not ASIDE_NAMES.isdisjoint(parts) and parts <= ASIDE_NAMES | PLAIN_PARTS


def is_aside(marker: str) -> bool:
    """Whether an element's tag or one of its names marks it as no part of an article."""
    tag, *names = marker.split(".")
    return tag in ASIDES or (tag not in ("body", *ARTICLES) and any(map(names_aside, names)))


def _lengths(found: list[Block]) -> dict[str, int]:
    """The length of the text in each container, and under '' that of all text."""
    lengths = {"": 0}
    for path, text in found:
        for marker in {"", *path}:
            lengths[marker] = lengths.get(marker, 0) + len(text)
    return lengths


def _asides(found: list[Block]) -> set[str]:
    """The page's asides; neither a name nor being a form counts on a container that holds most of the text."""
    lengths = _lengths(found)
    sure = ASIDES - {"form"}
    return {m for m, n in lengths.items() if is_aside(m) and (m.split(".")[0] in sure or 2 * n <= lengths[""])}


def blocks(page: str | None) -> tuple[list[Block], dict[str, int]]:
    """The page's blocks of text, each with the markers of the containers around it, and each marker's count.

    Character references are decoded and white space is collapsed.  Unclosed and stray tags are tolerated; a tag
    that the page breaks off in is no text.
    """
    found: list[Block] = []
    counts: dict[str, int] = {}
    around: list[tuple[str, str]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    deeper = 0

    def flush() -> None:
        if text := " ".join(markup.unescape("".join(parts)).split()):
            found.append((path, text))
        parts.clear()

    at, page = 0, page or ""
    for tag in TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if around and around[-1][0] == "head" and name in CONTAINERS | BLOCKS and name not in HEAD_PARTS:
            flush()
            around.pop()
            path = path[:-1]
        if name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
        elif name in CONTAINERS:
            flush()
            if not tag[2]:
                marker = _marker(name, tag[4])
                counts[marker] = counts.get(marker, 0) + 1
                if len(around) < DEEPEST:
                    around.append((name, marker))
                else:
                    deeper += 1
            elif deeper:
                deeper -= 1
            elif any(n == name for n, _ in around):
                while around.pop()[0] != name:
                    pass
            path = tuple(m for _, m in around)
    parts.append(page[at:])
    flush()
    return found, counts


def _slots(page: str | None) -> list[tuple[str, int, float, int, int]]:
    """Per marker: its count, its share of the page's text outside of asides, and a checksum of its text.

    Each also has the checksum of the page's main part, the smallest container that holds most of that text.
    """
    found, counts = blocks(page)
    asides = _asides(found)
    texts: dict[str, list[str]] = {m: [] for m in counts}
    total = 0
    for path, text in found:
        if asides.isdisjoint(path):
            total += len(text)
        for marker in set(path):
            texts[marker].append(text)
    shares = {m: 0.0 if is_aside(m) else min(1.0, sum(map(len, texts[m])) / max(1, total)) for m in counts}
    sums = {m: zlib.crc32("\n".join(texts[m]).encode("utf-8", "replace")) for m in counts}
    main = min((m for m in counts if shares[m] >= MAIN_SHARE), key=shares.__getitem__, default=None)
    main_sum = sums[main] if main else zlib.crc32("\n".join(t for _, t in found).encode("utf-8", "replace"))
    return [(m, n, shares[m], sums[m], main_sum) for m, n in counts.items()] + [("", 1, 1.0, 0, main_sum)]


def main_text(page: str | None, slot: str | None, fixed: list[str] | None, templated: bool | None = False) -> str:
    """The text inside ``slot`` without asides and ``fixed`` containers.

    Unless the slot is ``templated``, found on enough pages, the page's article elements go before it.  Without
    either, the whole page counts.  A fixed container that holds most of the slot's text stays.
    Blocks are joined by line breaks in page order.  A ``header`` belongs to the article it stands in.
    """
    found, counts = blocks(page)
    asides = _asides(found)
    slots = {m for m in counts if m.split(".")[0] in ARTICLES and m not in asides}
    if slot in counts and (templated or not slots):
        slots = {slot}
    lengths = _lengths([(path, text) for path, text in found if not slots or not slots.isdisjoint(path)])
    skipped = asides | {m for m in fixed or () if 2 * lengths.get(m, 0) <= lengths[""]}

    def belongs(path: tuple[str, ...]) -> bool:
        start = next((i + 1 for i, m in enumerate(path) if m in slots), 0)
        if slots and not start:
            return False
        return not any(m in skipped or (m.startswith("header") and not slots) for m in path[start:])

    return "\n".join(text for path, text in found if belongs(path))


def host_of(url: str | Column) -> Column:
    """The lower-case host of a URL column; empty for a null or one without a scheme."""
    url = F.col(url) if isinstance(url, str) else url
    return F.lower(F.coalesce(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Per host its main slot, its fixed containers and whether it has ``min_pages`` pages (host, slot, fixed, templated).

    ``pages`` has host, page_id and html.  A class of markers is valid when it has at least two members,
    each once a page, and stands on half of the host's pages.  The main slot is the
    smallest one that holds most of the pages' text.  A container is fixed when its text is the same on
    all of at least ``min_pages`` pages while their main parts differ.
    """
    slots = F.udf(_slots, "array<struct<marker:string,n:int,share:double,text:long,main:long>>", useArrow=True)
    seen = pages.select("host", "page_id", F.explode(slots("html")).alias("s")).select("host", "page_id", "s.*")
    markers = tables.stored(seen.groupBy("host", "marker").agg(
        F.count("*").alias("pages"),
        F.sum(F.xxhash64("page_id", "n").cast("decimal(20,0)")).alias("occurrence"),
        F.max("n").alias("most"),
        F.avg("share").alias("share"),
        ((F.min("text") == F.max("text")) & (F.min("main") != F.max("main"))).alias("same"),
    ))
    sizes = markers.where("marker = ''").select("host", F.col("pages").alias("host_pages"))
    classes = (
        markers.where("most = 1")
        .groupBy("host", "occurrence", "pages")
        .agg(F.collect_list(F.struct("marker", "share", "same")).alias("members"))
        .join(sizes, "host")
        .where((F.size("members") > 1) & (2 * F.col("pages") >= F.col("host_pages")))
    )
    members = classes.select("host", "pages", "host_pages", F.explode("members").alias("m")).select(
        "host", "pages", "host_pages", "m.*")
    return members.where("marker <> ''").groupBy("host").agg(
        F.min_by("marker", F.when(F.col("share") >= MAIN_SHARE, F.col("share"))).alias("slot"),
        F.collect_set(F.when(F.col("same") & (F.col("pages") >= min_pages), F.col("marker"))).alias("fixed"),
        (F.max("host_pages") >= min_pages).alias("templated"),
    )


def with_main_text(pages: DataFrame, text_col: str = "text") -> DataFrame:
    """``pages`` (page_id, url, html and any others) with the main text of each; empty if there is none.

    A column named ``text_col`` is replaced.
    """
    host = tables.free_name(pages, "_host")
    keyed = pages.withColumn(host, host_of("url"))
    found = templates(keyed.select(F.col(host).alias("host"), "page_id", "html"))
    # Stored, so that Spark can split the pages of a frequent host between tasks when it joins them.
    found = tables.stored(found.select(F.col("host").alias(host), F.struct("slot", "fixed", "templated").alias(host + "t")))
    extract = F.udf(main_text, "string", useArrow=True)
    return (
        keyed.join(found, host, "left")
        .withColumn(text_col, extract("html", *[F.col(f"{host}t.{c}") for c in ("slot", "fixed", "templated")]))
        .drop(host, host + "t")
    )


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = tables.read(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
