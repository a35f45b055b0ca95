"""Allowlist sanitizing of rich text: clean markup and plain text of each page.

Only strong, em, b, i, s, br, span and a survive, with class and id, and on
links href, target and rel; an href outside the link allowlist is removed. The
text inside any other tag stays. A close tag ends the innermost tag still open,
whatever its name, and tags left open are closed at the end of the page.

Tokens are classified and rendered as ordinary rows. Those of a page stay next to
each other in the task that read it, so a small function in Python puts them
together again without a shuffle, keeping the tags still open on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import decode_entities, escape_attr, escape_html
from ..functions.urls import is_link_url
from .markup import ALLOWED_TAGS, VOID_TAGS, classified, raw_tokens

LINK_ATTRIBUTES = ["href", "target", "rel"]
COMMON_ATTRIBUTES = ["class", "id"]


def joined(tokens: Iterator[tuple[int, str, str, str]]) -> tuple[str, str]:
    """Markup and text of a page from its tokens (step, markup, text, end). The step
    is 1 for a tag that opens, -1 for a close tag, else 0; `end` is the markup that
    ends an open tag. A close tag with nothing open is dropped."""
    markup, text, still_open = [], [], []
    for step, start, words, end in tokens:
        markup.append(start)
        text.append(words)
        if step > 0:
            still_open.append(end)
        elif step < 0 and still_open:
            markup.append(still_open.pop())
    return "".join(markup + still_open[::-1]), "".join(text)


def _attributes() -> Column:
    """The allowed attributes of a tag as markup."""
    names = F.array(*map(F.lit, LINK_ATTRIBUTES + COMMON_ATTRIBUTES))
    link = F.col("name") == "A"
    kept = F.filter(names, lambda a: F.map_contains_key("attrs", a) & (link | a.isin(*COMMON_ATTRIBUTES))
                    & ((a != "href") | is_link_url(F.element_at("attrs", a))))
    written = F.transform(kept, lambda a: F.concat(F.lit(" "), a, F.lit('="'), escape_attr(F.element_at("attrs", a)), F.lit('"')))
    return F.when(F.size("attrs") > 0, F.array_join(written, "")).otherwise(F.lit(""))


def _rendered(tokens: DataFrame, *keep: str) -> DataFrame:
    """What a token adds to the depth, the clean markup and the plain text, and
    the markup that ends it."""
    text, tag = F.col("text"), F.lower("name")
    steps = (tokens.withColumn("text", F.coalesce(decode_entities("value"), F.lit("")))
             .withColumn("allowed", (F.col("type") == "open") & F.col("name").isin(*ALLOWED_TAGS))
             .withColumn("start", F.when(F.col("allowed"), F.concat(F.lit("<"), tag, _attributes(), F.lit(">"))))
             .withColumn("end", F.when(F.col("allowed") & ~F.col("name").isin(*VOID_TAGS),
                                       F.concat(F.lit("</"), tag, F.lit(">"))).otherwise(F.lit(""))))
    return steps.select(
        *keep,
        F.when(F.col("type") == "close", -1).when(~F.col("self_close"), 1).otherwise(0).alias("step"),
        F.when(F.col("type") == "text", escape_html(text)).when(F.col("allowed"), F.concat(
            "start", F.when(F.col("self_close"), F.col("end")).otherwise(F.lit("")))).otherwise(F.lit("")).alias("markup"),
        "text", "end")


def sanitize_markup(pages: DataFrame) -> DataFrame:
    """page_id, clean_html and text of every page; both are null for a null page."""
    tokens = pages.select("page_id", F.col("html").isNull().alias("missing"),
                          F.posexplode_outer(raw_tokens(F.col("html"))).alias("pos", "_t"))
    rendered = _rendered(classified(tokens, "page_id", "missing", "pos"), "page_id", "missing", "pos")
    schema = StructType([rendered.schema["page_id"], StructField("clean_html", StringType()),
                         StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, held = None, []

        def ready(pages: list[tuple]) -> pa.RecordBatch:
            rows = [(key, None, None) if missing else (key, *joined(tokens)) for (key, missing), tokens in pages]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                              names=schema.names)

        for batch in batches:
            kinds = [batch.schema.field("page_id").type, pa.string(), pa.string()]
            done = []
            columns = [c.to_pylist() for c in batch.columns]
            for key, missing, pos, *token in zip(*columns):
                if not pos:  # the first token, or the only row of a page without any
                    if page:
                        done.append((page, held))
                    page, held = (key, missing), []
                held.append(token)
            yield ready(done)
        if page:
            yield ready([(page, held)])

    return rendered.mapInArrow(run, schema)
