"""Site suggestions turned into issue-tracker payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import form_encode, js_trim


def suggestion_payloads(suggestions: DataFrame, base: str, footer: str,
                        label: str) -> DataFrame:
    """Per suggestion with a non-blank title: '[Site] ' title, a body with an
    optional description section and the footer, the label, and a
    form-encoded link to open the issue."""
    t = js_trim("titre")
    d = js_trim("description")
    s = suggestions.where(t.isNotNull() & (t != "")).select(
        "id", F.concat(F.lit("[Site] "), t).alias("title"), d.alias("_d"))
    tail = F.lit("\n---\n" + footer)
    body = F.when(F.col("_d").isNotNull() & (F.col("_d") != ""),
                  F.concat(F.lit("### Description\n"), F.col("_d"), F.lit("\n"), tail)) \
        .otherwise(tail)
    s = s.withColumn("body", body).withColumn("label", F.lit(label))
    url = F.concat(F.lit(base + "?title="), form_encode("title"), F.lit("&body="),
                   form_encode("body"), F.lit("&labels="), form_encode("label"))
    return s.select("id", "title", "body", "label", url.alias("url"))
