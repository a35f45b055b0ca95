"""The main text of web pages, told from the template that pages of a host share.

Elements and texts are the tokens of a page. Tokens with the same occurrence
vector - as often on the same pages of a host - form a class. A text that is of the
same class as the element around it belongs to the template, as the element
never comes without it; classes nest as their elements do. What varies inside an
element is a slot. For each host, its slots are judged by all their texts and by
the element's name; the article is what the page holds in the slots that pass.

A vector is kept as its number of pages and a sum of hashes, one for each page and
count, so it has a fixed size and is added up before it is sent. Hosts with
very many pages are dealt over several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ..sources.storage import saved
from .batches import map_texts, read_documents, with_own_columns

#: A comment, a declaration, or a tag with its name and attributes. Each is read once,
#: also if its end is missing.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?![A-Za-z]))[^>]*+(?:>|\Z)|"""
    r"""(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)"""
    r"""(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(?:>|\Z))""", re.S)
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++)""", re.I)
#: Their content is no markup and never shown as text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p
    pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that a page is built from; texts belong to the innermost one.
FRAMES = set("""article aside blockquote body button datalist details dialog div dl fieldset figure footer form head
    header main menu nav object ol search section select svg table template ul""".split())
#: Parts that hold no article, and class words that say the same of a `div`.
APART = {"aside", "button", "datalist", "dialog", "footer", "head", "menu", "nav", "object", "search", "select", "svg",
         "template"}
APART_WORDS = re.compile(
    r"(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?(?!-open|-closed)|commentlist|respond|"
    r"disqus|replies|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|pagination|pager|footer|related|recommended|share|sharing|social|toolbar|widget|complementary|"
    r"contentinfo)(?![a-z])")
#: Not the article, but an article inside still counts, as these may surround a whole page.
WRAPPERS = {"form", "header", "fieldset"}
WRAPPER_WORDS = re.compile(r"(?<![a-z])(?<!with-)(?<!has-)(?<!no-)(?:header|masthead|topbar)(?![a-z])")
MAIN_WORDS = re.compile(r"(?<![a-z])(?:main|articlebody)(?![a-z-])")

OPEN, ARTICLE, WRAPPED, SHUT = range(4)
#: Pages that a token must be on to tell a template.
SUPPORT = 3
#: A slot of a host is kept in its template if one page in so many has it; others are judged by their page.
RARE = 100


@lru_cache(1 << 14)
def entered(role: int, state: int, name: str, labels: str) -> tuple[int, int]:
    """Role and state of an element that is inside one with the given role and state."""
    role = int.from_bytes(blake2b(f"{role} {name} {labels}".encode(), digest_size=8).digest(), signed=True)
    if state == SHUT or name in APART or name != "body" and APART_WORDS.search(labels):
        return role, SHUT
    if name in ("article", "main") or state == OPEN and MAIN_WORDS.search(labels):
        return role, ARTICLE
    if name == "form" or state != ARTICLE and (name in WRAPPERS or name != "body" and WRAPPER_WORDS.search(labels)):
        return role, WRAPPED
    return role, state


def blocks_of(html: str) -> Iterator[tuple[int, int, int, int, str]]:
    """The blocks of text that may belong to the article: the number of the element
    on the page, its role and state, how many characters are links, and the text."""
    stack, opened, elements = [("", 0, 0, OPEN)], Counter(), 0
    words, linked, in_link, at = [], 0, False, 0

    def block() -> Iterator[tuple[int, int, int, int, str]]:
        nonlocal words, linked
        text = " ".join("".join(words).split())
        if text:
            yield *stack[-1][1:], min(linked, len(text)), text
        words, linked = [], 0

    while at < len(html):
        tag = MARKUP.search(html, at)
        start = tag.start() if tag else len(html)
        if start > at and stack[-1][3] in (OPEN, ARTICLE):
            words.append(unescape(html[at:start]))
            linked += len(words[-1]) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS or name in FRAMES:
            yield from block()
        if name == "a":
            in_link = not tag["end"]
        elif name in RAW and not tag["end"]:
            end = RAW_ENDS[name].search(html, at)
            at = end.start() if end else len(html)
        elif name in FRAMES and not tag["end"]:
            labels = re.sub(r"(?<=[-_])\d+", "", " ".join(x.strip("\"'") for x in LABEL.findall(tag["rest"]))).lower()
            elements += 1
            stack.append((name, elements, *entered(*stack[-1][2:], name, labels)))
            opened[name] += 1
        elif name in FRAMES and opened[name]:
            while stack[-1][0] != name:
                opened[stack.pop()[0]] -= 1
            opened[stack.pop()[0]] -= 1
    yield from block()


def tokens_of(html: str) -> list[dict]:
    """The tokens of a page with the number of elements they occur in, their
    characters and how many of these are links: each role (`text` null), and each text in
    it. Texts of marked articles are none: copies of an article, and lines that
    many articles share, still belong to it."""
    found: dict[tuple, list] = {}
    for element, role, state, linked, text in blocks_of(html):
        for token in [(role, state, None), (role, state, text)][:1 if state == ARTICLE else 2]:
            held = found.setdefault(token, [set(), 0, 0])
            held[0].add(element)
            held[1] += len(text)
            held[2] += linked
    return [{"role": role, "state": state, "text": text, "n": len(elements), "chars": chars, "linked": linked}
            for (role, state, text), (elements, chars, linked) in found.items()]


def article_blocks(html: str) -> list[dict]:
    return [{"role": role, "state": state, "linked": linked, "text": text}
            for _, role, state, linked, text in blocks_of(html)]


def parsed(pages: DataFrame, read: Callable[[str], list[dict]], fields: str) -> DataFrame:
    """The pages with `found`, what `read` gives for their html, in its place."""
    schema = StructType.fromDDL(f"found array<struct<{fields}>>")
    kind = to_arrow_type(schema["found"].dataType)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        return lambda batch: [pa.array([read(html or "") for html in batch.column("html").to_pylist()], kind)]

    return map_texts(pages, start, f"found array<struct<{fields}>>", [c for c in pages.columns if c != "html"], ["html"])


def passing(state: Column, chars: Column, linked: Column) -> Column:
    """Whether a slot can hold the article: it is marked as such, or at least not
    mostly links."""
    return (state == ARTICLE) | (2 * linked < chars)


def templates(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """The template of each host: `slots`, whether the slot of a role `passes` and the
    `fixed` texts beside it."""
    token = F.explode("found").alias("t")
    tokens = (parsed(pages, tokens_of, "role bigint, state int, text string, n int, chars bigint, linked bigint")
              .select("host", "page", token).select("host", "page", "t.*"))
    # The sum of 64-bit hashes, as a decimal, cannot overflow.
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)"))
    sums = (tokens.groupBy("host", "role", "state", F.xxhash64("text").alias("key"), F.isnull("text").alias("whole"))
            .agg(F.count("*").alias("pages"), vector.alias("vector"), F.sum("chars").alias("chars"),
                 F.sum("linked").alias("linked")))
    # A class has at most as many tokens as one page, since all of them are on the same pages.
    classes = (sums.where(F.col("pages") >= SUPPORT).groupBy("host", "role", "state", "pages", "vector")
               .agg(F.bool_or("whole").alias("framed"), F.collect_list(F.when(~F.col("whole"), F.col("key"))).alias("fixed"),
                    *[F.sum(F.when(F.col("whole"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("chars", "linked")]))
    slots = classes.where("framed").join(hosts, "host").where(F.col("pages") * RARE >= F.col("n_pages"))
    slot = F.struct(passing(F.col("state"), F.col("chars"), F.col("linked")).alias("passes"), "fixed")
    return slots.groupBy("host", "parts").agg(F.map_from_entries(F.collect_list(F.struct("role", slot))).alias("slots"))


def main_text(pages: DataFrame) -> DataFrame:
    """The pages with `text`, their article, and `n_chars`, its code points, in place of
    `html` and columns of these names; all others stay.

    Menus, headers, footers, side bars, notices, adverts, forms, comments and texts of the
    host's template are left out. If a page marks an article (`article`, `main` or
    a class that says so), only that counts. White space becomes one space, also between
    blocks. Pages without host, and those of hosts with under three pages, are judged on
    their own. A null html is empty, and has an empty text."""
    found = with_own_columns(pages.drop("text", "n_chars"), extracted, ("url", "html"))
    return found.withColumnRenamed("html", "text").withColumn("n_chars", F.length("text").cast("bigint"))


def extracted(pages: DataFrame) -> DataFrame:
    spark = pages.sparkSession
    host = F.regexp_extract(F.lower(F.col("url")), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    named = pages.withColumn("host", F.nullif(host, F.lit(""))).withColumn("page", F.xxhash64("url", "_others"))
    counts = named.where("host is not null").groupBy("host").agg(F.count("*").alias("n_pages"))
    share = (counts.agg(F.sum("n_pages")).first()[0] or 0) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts = saved(counts.withColumn("parts", F.ceil(F.col("n_pages") / max(share, 1.0)).cast("int")), "hosts")
    found = saved(templates(named, hosts), "templates")
    # No more hosts than shuffle partitions can have more than an even share of the pages.
    large = F.broadcast(hosts.where("parts > 1").select("host", F.col("parts").alias("over")))
    dealt = (parsed(named, article_blocks, "role bigint, state int, linked int, text string").join(large, "host", "left")
             .withColumn("part", F.pmod("page", F.coalesce("over", F.lit(1))).cast("int")))
    copies = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    marked = F.exists("found", lambda b: b["state"] == ARTICLE)

    def belongs(block: Column) -> Column:
        slot = F.element_at("slots", block["role"])
        alone = passing(block["state"], F.length(block["text"]), block["linked"])
        return (F.coalesce(slot["passes"] & ~F.array_contains(slot["fixed"], F.xxhash64(block["text"])), alone)
                & (~F.col("marked") | (block["state"] == ARTICLE)))

    return (dealt.join(copies, ["host", "part"], "left").withColumn("marked", marked)
            .withColumn("html", F.array_join(F.transform(F.filter("found", belongs), lambda b: b["text"]), " ")))


def main_text_table(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(read_documents(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
