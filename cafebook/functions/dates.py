"""Date column expressions: the strict event-date reader with roll-forward
overflow, local calendar dates of instants in a time zone, and long and short
French and English date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# Date text must be exactly four digits, '-', two digits, '-', two digits.
# \z anchors at the very end: Java's $ would also accept a trailing newline.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Month names, January to December.
MONTHS_FR = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
             "août", "septembre", "octobre", "novembre", "décembre"]
MONTHS_EN = ["January", "February", "March", "April", "May", "June", "July",
             "August", "September", "October", "November", "December"]
# Short French month labels of the archive cards, January to December.
MONTHS_FR_SHORT = ["Jan", "Fév", "Mar", "Avr", "Mai", "Juin", "Juil", "Août",
                   "Sep", "Oct", "Nov", "Déc"]

MICROS_PER_DAY = 86_400_000_000


def _parts(c: Column):
    y = F.substring(c, 1, 4).try_cast("int")
    m = F.substring(c, 6, 2).try_cast("int")
    d = F.substring(c, 9, 2).try_cast("int")
    return y, m, d


def parse_event_date(c: Column | str) -> Column:
    """Event date from its text, like a browser's Date(y, m - 1, d): years 0 to
    99 mean 1900 to 1999 and month or day overflow rolls forward (2026-02-30 is
    2026-03-02, 2026-13-01 is 2027-01-01, 2026-00-00 is 2025-11-30). Text of any
    other shape, and null, give null."""
    c = col_(c)
    y, m, d = _parts(c)
    year = F.when(y <= 99, y + 1900).otherwise(y)
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(c.rlike(DATE_SHAPE), rolled)


def parse_real_date(c: Column | str) -> Column:
    """Date from text of the strict shape that names a real calendar day, the
    year taken literally; anything else gives null."""
    c = col_(c)
    y, m, d = _parts(c)
    ok = c.rlike(DATE_SHAPE) & (y >= 1) & m.between(1, 12) & (d >= 1)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in the zone tz, independent of the session
    time zone: from_utc_timestamp shifts the instant by the zone's offset, and
    the shifted microseconds are read as UTC days."""
    shifted = F.unix_micros(F.from_utc_timestamp(col_(ts), tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(ts: Column | str, tz: str) -> Column:
    return F.trunc(local_date(ts, tz), "month")


def parse_instant(as_of: str | dt.datetime) -> dt.datetime:
    """An ISO-8601 instant such as '2026-05-29T22:30:00Z' as an aware datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    s = as_of.strip().replace("Z", "+00:00")
    v = dt.datetime.fromisoformat(s)
    return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)


def instant_lit(as_of: str | dt.datetime) -> Column:
    return F.lit(parse_instant(as_of)).cast("timestamp")


def instant_micros(as_of: str | dt.datetime) -> int:
    v = parse_instant(as_of)
    delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def local_today(as_of: str | dt.datetime, tz: str) -> Column:
    """The calendar date of as_of in tz, as a literal-folded column."""
    return local_date(instant_lit(as_of), tz)


def _month_name(d: Column, names: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def long_date(d: Column | str, lang: str) -> Column:
    """'1 août 2026' (lang 'fr') or '1 August 2026' (lang 'en'); '' for null.
    The day has no leading zero and years below 1000 are not padded."""
    d = col_(d)
    names = MONTHS_EN if lang == "en" else MONTHS_FR
    text = F.concat_ws(" ", F.dayofmonth(d).cast("string"), _month_name(d, names),
                       F.year(d).cast("string"))
    return F.when(d.isNull(), F.lit("")).otherwise(text)


def short_month_fr(d: Column | str) -> Column:
    return _month_name(col_(d), MONTHS_FR_SHORT)
