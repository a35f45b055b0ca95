"""Markup over page collections: entity decoding, tokens, link inventory and
tag usage.

Tokenizing is done with native array expressions per page: an unclosed '<'
drops the rest of the page, then `regexp_extract_all` splits the page into
text runs and tags, and each tag is classified with string functions.
Exploding tokens is a narrow step, so pages never move between tasks; how many
tasks share a table is set where it is read, by spark.sql.files.maxPartitionBytes.

Tokens follow the site's rules: a tag runs from '<' to the next '>', even
inside quotes; a close tag starts with '/'; a final '/' or the name BR makes a
tag self-closing; tag names are upper-cased; only double-quoted attributes are
seen, their names lower-cased, values entity-decoded, the last duplicate
winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS, decode_entities, js_trim
from ..functions.urls import is_link_url, url_scheme

ALLOWED_TAGS = ["STRONG", "EM", "B", "I", "S", "BR", "SPAN", "A"]
VOID_TAGS = ["BR"]

TOKEN = r"<[^>]*>|[^<]+"
# A name is looked for once, from its first letter on.
ATTR = rf'(?<![A-Za-z_])([A-Za-z_][\w-]*+){WS}*+={WS}*+"([^"]*)"'


def once(value: Column, use) -> Column:
    """use(value), with value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _attribute_map(names: Column, values: Column) -> Column:
    """Names with their values; of equal names, next to each other once sorted,
    the last one counts."""
    in_order = F.array_sort(F.transform(names, lambda k, i: F.struct(
        k.alias("k"), i.alias("i"), F.get(values, i).alias("v"))))
    last_only = once(in_order, lambda found: F.transform(
        F.filter(found, lambda e, i: ~F.get(found, i + 1)["k"].eqNullSafe(e["k"])),
        lambda e: F.struct(e["k"], e["v"])))
    return F.when(F.size(names) == F.size(F.array_distinct(names)), F.map_from_arrays(names, values)) \
        .otherwise(F.map_from_entries(last_only))


def _attrs(rest: Column) -> Column:
    """name="value" pairs as a map: names lower-cased, values entity-decoded.
    Tags without '=' skip the array work."""
    pairs = once(rest, lambda r: F.struct(
        F.transform(F.regexp_extract_all(r, F.lit(ATTR), 1), F.lower).alias("names"),
        F.transform(F.regexp_extract_all(r, F.lit(ATTR), 2), decode_entities).alias("values")))
    return F.when(F.instr(rest, "=") > 0,
                  once(pairs, lambda p: _attribute_map(p["names"], p["values"]))) \
        .otherwise(F.create_map().cast("map<string,string>"))


def classified(tokens: DataFrame, *keep: str) -> DataFrame:
    """The `keep` columns with type, name, value, attrs and self_close of each raw
    token `_t`: a text run or a whole tag from '<' to '>'.

    What several columns need is computed in steps before, which also keeps the
    generated code small enough to be compiled."""
    inside, body, parts = F.col("_inside"), F.col("_body"), F.col("_parts")
    ends_slash = F.endswith(inside, F.lit("/"))
    steps = (tokens
             .withColumn("_inside", F.when(F.startswith("_t", F.lit("<")), js_trim(
                 F.substring(F.col("_t"), 2, F.length("_t") - F.lit(2)))))
             .withColumn("_body", F.when(~F.startswith(inside, F.lit("/")), F.when(ends_slash, js_trim(
                 F.substring(inside, 1, F.length(inside) - 1))).otherwise(inside)))
             .withColumn("_parts", F.split(body, WS, 2)))
    name = F.upper(parts[0])
    return steps.select(
        *keep,
        F.when(inside.isNull(), F.lit("text")).when(body.isNull(), F.lit("close")).otherwise(F.lit("open"))
        .alias("type"),
        F.when(body.isNotNull(), name).when(inside.isNotNull(), F.upper(js_trim(F.substring(inside, 2, 1 << 30))))
        .alias("name"),
        F.when(inside.isNull(), F.col("_t")).alias("value"),
        F.when(body.isNotNull(), _attrs(F.coalesce(F.get(parts, 1), F.lit("")))).alias("attrs"),
        F.when(body.isNotNull(), ends_slash | name.isin(*VOID_TAGS)).alias("self_close"))


def raw_tokens(html: Column) -> Column:
    """The page split into text runs and tags; an unclosed '<' drops the rest;
    null html gives an empty array."""
    # Only a '<' after the last '>' can be unclosed.
    tail = F.substring_index(html, ">", -1)
    closed = F.when(F.contains(tail, F.lit("<")), F.left(
        html, F.length(html) - F.length(tail) + F.instr(tail, "<") - 1)).otherwise(html)
    return F.regexp_extract_all(F.coalesce(closed, F.lit("")), F.lit(TOKEN), 0)


def markup_tokens(pages: DataFrame) -> DataFrame:
    """One row per token. Tokens are exploded first, so their classification
    runs as ordinary generated code rather than per-element array lambdas."""
    t = pages.select("page_id", F.posexplode(raw_tokens(F.col("html"))).alias("pos", "_t"))
    return classified(t.withColumn("pos", F.col("pos").cast("int")), "page_id", "pos")


def link_inventory(pages: DataFrame) -> DataFrame:
    t = markup_tokens(pages)
    a = t.where((F.col("type") == "open") & (F.col("name") == "A")
                & F.map_contains_key("attrs", "href"))
    href = F.col("attrs")["href"]
    return a.select("page_id", "pos", href.alias("href"), is_link_url(href).alias("safe"),
                    url_scheme(href).alias("scheme"))


def tag_usage(pages: DataFrame) -> DataFrame:
    """Open-tag counts per name over the corpus, with the pages holding one
    and whether rich text keeps the tag."""
    t = markup_tokens(pages).where(F.col("type") == "open")
    g = t.groupBy("name").agg(F.count(F.lit(1)).alias("opens"),
                              F.count_distinct("page_id").alias("pages"))
    return g.withColumn("allowed", F.col("name").isin(*ALLOWED_TAGS))


def decode_pages(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", decode_entities("html").alias("text"))
