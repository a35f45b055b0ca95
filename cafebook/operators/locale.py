"""Interface language per browser session and message lookup.

The language comes from the URL 'lang' value, then the stored choice, then the
browser language list, then French. Everything is a native projection over
the visits table: URL query parsing uses split, filter and url_decode on
arrays, not Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import local_date
from ..functions.text import non_empty
from .calendar import PARIS

SUPPORTED = ("fr", "en")
DEFAULT_LOCALE = "fr"


def url_param(url: Column, name: str) -> Column:
    """First value of query parameter `name`: the query is the text after the
    first '?' up to any '#', split on '&', each pair split at its first '=',
    names and values percent-decoded with '+' as space. Null when absent."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    pairs = F.when(F.instr(url, "?") > 0, F.split(query, "&"))

    def pair_name(p: Column) -> Column:
        return F.try_url_decode(F.substring_index(p, "=", 1))

    def pair_value(p: Column) -> Column:
        after_eq = F.regexp_extract(p, r"(?s)^[^=]*=(.*)\z", 1)
        return (F.when(p.isNull(), F.lit(None).cast("string"))
                .when(F.instr(p, "=") > 0, F.try_url_decode(after_eq))
                .otherwise(F.lit("")))

    hits = F.filter(pairs, lambda p: pair_name(p) == F.lit(name))
    return pair_value(F.get(hits, 0))


def resolve_locale(visits: DataFrame) -> DataFrame:
    """Per session: the interface language and where it came from ('url',
    'stored', 'browser' or 'default')."""
    return visits.select("session_id", *locale_columns(visits))


def locale_columns(visits: DataFrame) -> list[Column]:
    p = url_param(F.col("url"), "lang")
    stored = F.col("stored_lang")
    langs = F.when(F.size(F.coalesce(F.col("languages"), F.array().cast("array<string>"))) > 0,
                   F.col("languages")) \
        .otherwise(F.array(F.coalesce(F.col("language"), F.lit(""))))
    tags = F.transform(langs, lambda x: F.substring_index(F.lower(x), "-", 1))
    browser = F.get(F.filter(tags, lambda x: x.isin(*SUPPORTED)), 0)
    p_ok = p.isNotNull() & p.isin(*SUPPORTED)
    stored_ok = ~F.coalesce(p == F.lit("auto"), F.lit(False)) & stored.isin(*SUPPORTED)
    stored_ok = F.coalesce(stored_ok, F.lit(False))
    locale = (F.when(p_ok, p).when(stored_ok, stored).when(browser.isNotNull(), browser)
              .otherwise(F.lit(DEFAULT_LOCALE)))
    source = (F.when(p_ok, F.lit("url")).when(stored_ok, F.lit("stored"))
              .when(browser.isNotNull(), F.lit("browser")).otherwise(F.lit("default")))
    return [locale.alias("locale"), source.alias("source")]


def locale_mix_by_site(visits: DataFrame, tz: str = PARIS) -> DataFrame:
    v = visits.select("site_id", F.trunc(local_date("started_at", tz), "month").alias("month"),
                      *locale_columns(visits))
    return v.groupBy("site_id", "month", "locale", "source").agg(
        F.count(F.lit(1)).alias("sessions"))


def translate_keys(visits: DataFrame, messages: DataFrame) -> DataFrame:
    """Every message key for every session, in the session's language: the
    English text when the session's stored choice is exactly 'en' and the text
    is not empty, else the French text when not empty, else the key itself.

    The result is sessions x keys by definition, so every visit meets every
    message; Spark sends the smaller table to the other."""
    locale = F.when(F.col("stored_lang") == F.lit("en"), F.lit("en")).otherwise(F.lit("fr"))
    v = visits.select("session_id", F.coalesce(locale, F.lit("fr")).alias("locale")).join(
        messages.select(F.struct("key", "fr", "en").alias("m")))
    en, fr, key = F.col("m.en"), F.col("m.fr"), F.col("m.key")
    text = (F.when((F.col("locale") == "en") & non_empty(en), en)
            .when(non_empty(fr), fr).otherwise(key))
    return v.select("session_id", key.alias("key"), "locale", text.alias("text"))
