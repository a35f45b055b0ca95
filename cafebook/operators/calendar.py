"""Calendar operators: typed dates, upcoming/past split, horizon, ordering,
localized text, URL screening, cards and data-quality reports.

All of them are projections, filters and aggregations over the calendar table,
so each runs as one scan with pushed-down column pruning; the only shuffles are
the per-site ranks and the per-site reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (local_today, long_date, parse_event_date, parse_real_date,
                               short_month_fr)
from ..functions.text import is_blank, non_empty
from ..functions.urls import is_link_url, is_media_url
from .lookups import message_texts
from .ranking import rank_by_steps

PARIS = "Europe/Paris"
HORIZON_DAYS = 21


def with_event_date(cal: DataFrame, src: str = "date", out: str = "event_date") -> DataFrame:
    """Add the typed event date parsed from the date text (see
    parse_event_date). A calendar that already carries a typed event_date (the
    table written by calendar ingestion) is used as it is, so range filters on
    the date reach the Parquet scan."""
    if out in cal.columns and dict(cal.dtypes)[out] == "date":
        return cal
    return cal.withColumn(out, parse_event_date(F.col(src)))


def parse_event_dates(cal: DataFrame) -> DataFrame:
    return with_event_date(cal).select("src_file", "src_pos", "date", "event_date")


def split_events(cal: DataFrame, as_of: str, tz: str = PARIS) -> DataFrame:
    """Rows with a readable date, labelled 'upcoming' (the local day of as_of or
    later) or 'past', with the signed day distance."""
    today = local_today(as_of, tz)
    d = with_event_date(cal).where(F.col("event_date").isNotNull())
    return (d.withColumn("days_until", F.datediff("event_date", today))
            .withColumn("bucket", F.when(F.col("days_until") >= 0, F.lit("upcoming"))
                        .otherwise(F.lit("past"))))


def events_in_horizon(cal: DataFrame, as_of: str, tz: str = PARIS,
                      days: int = HORIZON_DAYS) -> DataFrame:
    """Events from today to today + days, both ends included. The bound is a
    range on the date column itself, which Catalyst can push to a typed scan."""
    today = local_today(as_of, tz)
    d = with_event_date(cal)
    return (d.where(F.col("event_date").between(today, F.date_add(today, days)))
            .withColumn("days_until", F.datediff("event_date", today)))


def order_events(cal: DataFrame, as_of: str, tz: str = PARIS) -> DataFrame:
    """Rank per (site_id, bucket): upcoming by ascending date, past by
    descending date, equal dates in input order (src_file, src_pos)."""
    s = split_events(cal, as_of, tz)
    # |days_until| grows away from today in both buckets.
    return rank_by_steps(s, ["site_id", "bucket"], F.abs(F.col("days_until")),
                         [F.col("src_file"), F.col("src_pos")])


def format_long_dates(cal: DataFrame) -> DataFrame:
    d = with_event_date(cal)
    return d.select("src_file", "src_pos", "event_date",
                    long_date(F.col("event_date"), "fr").alias("date_fr"),
                    long_date(F.col("event_date"), "en").alias("date_en"))


def localized(fr: Column, en: Column, locale: str, policy: str) -> Column:
    """Choose the English or French text of one field.

    English is used only when locale is exactly 'en', under one of three
    policies: 'non_blank' (English not null and not blank, returned untrimmed,
    else French, else ''), 'non_empty' (English not null and not '', spaces
    count, else French, else '') and 'defined' (English not null, even '', else
    French, which may stay null)."""
    if policy == "non_blank":
        use_en = ~is_blank(en)
        fallback = F.coalesce(fr, F.lit(""))
    elif policy == "non_empty":
        use_en = non_empty(en)
        fallback = F.coalesce(fr, F.lit(""))
    elif policy == "defined":
        use_en = en.isNotNull()
        fallback = fr
    else:
        raise ValueError(f"unknown policy {policy!r}")
    if locale != "en":
        return fallback
    return F.when(use_en, en).otherwise(fallback)


def localize_fields(cal: DataFrame, locale: str = "en", field: str = "titre") -> DataFrame:
    fr, en = F.col(field), F.col(f"{field}_en")
    return cal.select("src_file", "src_pos",
                      localized(fr, en, locale, "non_blank").alias("t_non_blank"),
                      localized(fr, en, locale, "non_empty").alias("t_non_empty"),
                      localized(fr, en, locale, "defined").alias("t_defined"))


def screen_urls(cal: DataFrame) -> DataFrame:
    """One row per photo URL with its verdict under both allowlists."""
    e = cal.select("src_file", "src_pos", F.posexplode("photos").alias("idx", "url"))
    return e.select("src_file", "src_pos", F.col("idx").cast("int").alias("idx"), "url",
                    is_media_url("url").alias("media"), is_link_url("url").alias("link"))


def hours_label(start: Column, end: Column, from_word: Column) -> Column:
    """'start – end' when both are non-empty, 'from_word start' with only a
    start, else ''."""
    return (F.when(non_empty(start) & non_empty(end), F.concat(start, F.lit(" – "), end))
            .when(non_empty(start), F.concat(from_word, F.lit(" "), start))
            .otherwise(F.lit("")))


def first_safe_photo(photos: Column) -> Column:
    """The first photo when it passes the media allowlist; later ones are never
    used."""
    first = F.get(photos, 0)
    return F.when(is_media_url(first), first)


def event_cards(cal: DataFrame, messages: DataFrame, locale: str = "fr") -> DataFrame:
    """Publishable card per calendar row: long date, title, hours label, place,
    description, first safe photo and its alt text."""
    t = message_texts(messages, ["event.from", "event.alt.prefix"], locale)
    from_word = F.lit(t["event.from"] or "")
    prefix = F.lit(t["event.alt.prefix"] or "")
    d = with_event_date(cal)
    title = localized(F.col("titre"), F.col("titre_en"), locale, "non_blank")
    d = d.withColumn("title", title)
    alt = (F.when(non_empty(F.col("photo_alt")), F.col("photo_alt"))
           .when(non_empty(F.col("title")), F.concat(prefix, F.lit(" : "), F.col("title")))
           .otherwise(prefix))
    return d.select(
        "src_file", "src_pos",
        long_date(F.col("event_date"), locale).alias("long_date"),
        "title",
        hours_label(F.col("heureDebut"), F.col("heureFin"), from_word).alias("hours"),
        localized(F.col("lieu"), F.col("lieu_en"), locale, "non_blank").alias("place"),
        localized(F.col("description"), F.col("description_en"), locale, "non_blank")
        .alias("description"),
        first_safe_photo(F.col("photos")).alias("photo"),
        alt.alias("alt"))


def upcoming_listing(cal: DataFrame, as_of: str, tz: str = PARIS,
                     locale: str = "en") -> DataFrame:
    """Each site's upcoming events as ordered, localized cards."""
    ranked = order_events(cal, as_of, tz).where(F.col("bucket") == "upcoming")
    from_word = F.lit("from" if locale == "en" else "dès")
    return ranked.select(
        "site_id", "rank", "src_file", "src_pos", "id", "event_date",
        long_date(F.col("event_date"), locale).alias("long_date"),
        localized(F.col("titre"), F.col("titre_en"), locale, "non_blank").alias("title"),
        hours_label(F.col("heureDebut"), F.col("heureFin"), from_word).alias("hours"),
        localized(F.col("lieu"), F.col("lieu_en"), locale, "non_blank").alias("place"))


def archive_cards(cal: DataFrame, as_of: str, lang: str = "fr") -> DataFrame:
    """Past events before the UTC date of as_of, newest first per site, as
    compact archive cards. Only real calendar dates are kept."""
    utc_today = local_today(as_of, "UTC")
    d = cal.withColumn("_d", parse_real_date(F.col("date"))) \
        .where(F.col("_d") < utc_today)
    ranked = rank_by_steps(d, ["site_id"], -F.unix_date(F.col("_d")),
                           [F.col("src_file"), F.col("src_pos")])
    start, end = F.col("heure_debut"), F.col("heure_fin")
    hours = (F.when(non_empty(start) & non_empty(end),
                    F.concat(F.substring(start, 1, 5), F.lit(" – "), F.substring(end, 1, 5)))
             .when(non_empty(start), F.substring(start, 1, 5))
             .otherwise(F.lit("")))
    meta = F.concat_ws(" · ", F.nullif(F.col("jour_semaine"), F.lit("")),
                       F.nullif(hours, F.lit("")), F.nullif(F.col("public"), F.lit("")))
    return ranked.select(
        "site_id", "rank", "src_file", "src_pos",
        F.dayofmonth("_d").alias("day"),
        short_month_fr(F.col("_d")).alias("month_short"),
        F.coalesce(F.col("categorie"), F.lit("")).alias("category"),
        localized(F.col("titre"), F.col("titre_en"), lang, "non_empty").alias("title"),
        meta.alias("meta"),
        localized(F.col("description"), F.col("description_en"), lang, "non_empty")
        .alias("description"),
        F.lit("past").alias("css_class"))


def quality_report(cal: DataFrame) -> DataFrame:
    """Per site: rows, unreadable dates, missing ids and titles, missing
    English, reused ids and unsafe first photos."""
    d = with_event_date(cal)
    per_site = d.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_date").isNull()).alias("bad_date"),
        F.count_if(F.col("id").isNull() | (F.col("id") == "")).alias("no_id"),
        F.count_if(is_blank("titre")).alias("no_title"),
        F.count_if(is_blank("titre_en")).alias("no_english"),
        F.count_if((F.size(F.coalesce(F.col("photos"), F.array())) > 0)
                   & ~is_media_url(F.get(F.col("photos"), 0))).alias("unsafe_photo"))
    reused = (d.where(F.col("id").isNotNull()).groupBy("site_id", "id")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .groupBy("site_id").agg(F.count(F.lit(1)).alias("reused_ids")))
    return (per_site.join(reused, "site_id", "left")
            .select("site_id", "rows", "bad_date", "no_id", "no_title", "no_english",
                    F.coalesce(F.col("reused_ids"), F.lit(0)).cast("bigint").alias("reused_ids"),
                    "unsafe_photo"))


def reused_ids(cal: DataFrame) -> DataFrame:
    """Ids used by two or more rows of one site, with whether the copies agree
    on every field and their distinct date texts."""
    payload = [c for c in cal.columns if c not in ("src_file", "src_pos", "site_id", "id")]
    rec = F.struct(*[F.col(c) for c in payload])
    g = cal.where(F.col("id").isNotNull()).groupBy("site_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(rec).alias("_lo"), F.max(rec).alias("_hi"),
        F.array_sort(F.collect_set("date")).alias("dates"))
    return g.where(F.col("copies") > 1).select(
        "site_id", "id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        "dates")


def weekday_profile(cal: DataFrame) -> DataFrame:
    """Per site and ISO weekday (1 Monday .. 7 Sunday) of readable event
    dates: events, distinct dates, events with a start time, and evening
    events (start at 18:00 or later)."""
    d = with_event_date(cal).where(F.col("event_date").isNotNull())
    start = F.col("heureDebut")
    has_start = start.rlike(r"^[0-9]{2}:[0-9]{2}")
    return d.groupBy("site_id", F.dayofweek("event_date").alias("_dow")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("dates"),
        F.count_if(has_start).alias("with_start"),
        F.count_if(has_start & (F.substring(start, 1, 5) >= F.lit("18:00"))).alias("evening")) \
        .select("site_id", (((F.col("_dow") + 5) % 7) + 1).alias("weekday"), "events", "dates",
                "with_start", "evening")
